"""Conversations from reply trees.

Messages point at the message they answer.  Self-joins that double their reach
each round find every message's distance from the root and the total score on
the way, so a thread of a million replies takes twenty rounds.  Each leaf ends
one branch; the best branches by mean score are kept, their messages listed by
the same jumps, and each branch becomes one training conversation.

The chat template marks turns with control strings.  Texts that contain one get
a backslash after its first character; texts that already do get one more, so
``unescaped`` restores every text exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwheel.sinks import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: this template's, and common ones of other chat templates.
_CONTROL_REST = r"\||/?s>|</?SYS|/?INST\]"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL_REST})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_CONTROL_REST})", r"$1$2$3")


def _jumps(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """(jumps of 1, 2, 4, ... messages towards the root; every message's depth and total score)."""
    parents = nodes.select("tree", F.col("node").alias("up"))
    state = nodes.select("tree", "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth"), "score")
    # A parent that does not exist makes its message a root.
    state = state.join(parents.withColumn("exists", F.lit(True)), ["tree", "up"], "left").withColumn("up", F.when(F.col("exists"), F.col("up")))
    state = materialize(state.select("tree", "node", "up", "depth", "score"), "reply_jumps")
    total, jumps = state.count(), []
    while 2 ** len(jumps) <= total and not state.where("up is not null").isEmpty():
        jumps.append(state.where("up is not null").select("tree", "node", "up"))
        further = state.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("score").alias("gain"))
        joined = state.join(further, ["tree", "up"], "left")
        state = materialize(
            joined.select("tree", "node", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score")),
            "reply_jumps",
        )
    return jumps, state.where("up is null")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths with the highest mean score, one row per message on a path.

    ``messages`` has ``tree_id, node_id, parent_id, role, text, score``, with
    ``node_id`` unique within its tree.  Returns ``tree_id, branch, place, role,
    text`` with ``branch`` from 1 and ``place`` counted back from the leaf.  A
    null score counts as 0 and ties go to the smaller leaf.  Messages that
    reply to each other in a circle have no root and lie on no path.
    """
    nodes = messages.select(F.struct("tree_id").alias("tree"), F.col("node_id").alias("node"), F.col("parent_id").alias("parent"), "role", "text", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    nodes = materialize(nodes, "replies")
    jumps, reached = _jumps(nodes.select("tree", "node", "parent", "score"))
    answered = nodes.where("parent is not null").select("tree", F.col("parent").alias("node"))
    order = W.partitionBy("tree").orderBy((F.col("score") / F.col("depth")).desc(), "node")
    leaves = reached.join(answered, ["tree", "node"], "left_anti").withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    path = leaves.select("tree", "branch", "node", F.lit(0).cast("long").alias("place"))
    for level in reversed(range(len(jumps))):
        both = F.array(F.struct("node", "place"), F.struct(F.col("up").alias("node"), (F.col("place") + 2**level).alias("place")))
        path = path.join(jumps[level], ["tree", "node"], "left").select("tree", "branch", F.explode(both).alias("at")).where("at.node is not null").select("tree", "branch", "at.*")
    return path.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select("tree.tree_id", "branch", "place", "role", "text")


def formatted_conversations(paths: DataFrame) -> DataFrame:
    """One row per branch: ``tree_id, branch, segments, formatted``.

    ``segments`` are pieces of ``formatted`` in order, each with a flag
    ``loss`` that is true for the texts of assistant turns: the loss mask.
    Null roles and texts count as empty.
    """
    turn = F.struct((-F.col("place")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return turns.select("tree_id", "branch", F.flatten(F.transform("turns", segments)).alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    pieces = F.split(formatted, r"<\|end\|>")

    def turn(piece: Column) -> Column:
        middle = F.instr(piece, TEXT)
        role = F.substring(piece, F.lit(len(TURN) + 1), middle - len(TURN) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(piece, middle + len(TEXT), F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def chat_replies(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Messages of plain chats as reply trees: each turn answers the one before it.

    Turns are ordered by ``turn``, then role and text; repeated rows are turns
    of their own, and rows with a null id form one chat.
    """
    ordered = messages.groupBy(F.col(id_col).alias("tree_id")).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    place = F.col("place").cast("long")
    return ordered.select("tree_id", F.posexplode("turns").alias("place", "t")).select(
        "tree_id", place.alias("node_id"), F.when(place > 0, place - 1).alias("parent_id"), "t.role", "t.text", F.lit(1.0).alias("score")
    )


def conversation_digests(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format every chat and summarise what is read back from the result.

    Returns ``id_col, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.
    """
    chats = formatted_conversations(best_branches(chat_replies(messages, id_col)))
    read = chats.select("tree_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"), F.filter("segments", lambda s: s["loss"]).alias("masked"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform("masked", lambda s: unescaped(s["text"])), "")
    return read.withColumn("loss", loss).select(
        F.col("tree_id").alias(id_col),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
