"""Near-duplicate texts by an exact Jaccard join on word shingles.

Two texts link when their sets of 5-word shingles have a Jaccard similarity of
at least 0.75.  Shingles are ordered from rare to frequent, and a document is
found by its first ones only, its prefix.  The prefix may be lengthened: each
further shingle costs look-ups but raises by one the number of prefix shingles
that two similar documents must share.  Every document takes the length with
the lowest estimated cost, and a pair must share as many prefix shingles as the
less lengthened of its two documents demands.

Frequencies are exact.  They show how many shingles of a document occur nowhere
else, and a document with too few others is similar to none: most documents end
there, before any of their shingles is looked up.  Where a shingle stands in the
order of its document tells how many further ones a pair can share, so pairs of
too different documents are never formed.

Groups of near copies are joined through central documents.  Each document is
first checked against one document that shares its prefix shingles, the one
whose own shingles are the most widespread, which joins nearly all of a group
with one check a document.  Groups that still meet are checked once more, through one
pair each.  Only documents that are then still apart are all compared.  A large
group may have many near misses, so documents are first compared by a few bits
for each: the bits in which two documents differ show how many shingles they
differ in at least, and only pairs that may still be similar go on.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.batches import small_batches
from cartwheel.llm.components import connected_components
from cartwheel.llm.shared_shingles import with_shared_shingles
from cartwheel.llm.words import WORD_PATTERN, shingle_set, shingle_sets
from cartwheel.sinks import materialize

MIN_PERCENT = 75
MAX_SHARED = 6

#: 64-bit words of the bits that stand for a document's shared shingles.
MARK_WORDS = 4

#: ``place`` counts the shingles before this one in its document's order; ``spread`` says how widespread the document's shingles are.
#: ``marks`` is null in all but one row of a document.
TOKENS_DDL = "token long, node long, demand int, size int, place int, spread int, marks array<long>"


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a shingle set, as a signed number."""
    mixed = shingles ^ (shingles >> np.uint64(32))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    total = int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64)) ^ len(shingles)
    return total - (1 << 64) if total >= 1 << 63 else total


def shingle_class(text: Column) -> Column:
    """Struct of the number of distinct shingles and an id of their set (null without words)."""

    @F.pandas_udf("n_shingles long, node long")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [(len(s), _set_id(s) if len(s) else None) for s in shingle_sets(texts)]
            yield pd.DataFrame({"n_shingles": [size for size, _ in found], "node": pd.array([node for _, node in found], "Int64")})

    return described(text)


def _distinct_sets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
    """(node, shingles) of each shingle set when it first appears in a partition."""
    seen = set()
    for batch in batches:
        for shingles in shingle_sets(batch["text"]):
            node = _set_id(shingles) if len(shingles) else None
            if node is not None and node not in seen:
                seen.add(node)
                yield node, shingles


def _needed(size: int) -> int:
    """Fewest shingles that a similar set shares with one of this size."""
    return -(-MIN_PERCENT * size // 100)


def choose_prefix(size: int, counts: np.ndarray) -> tuple[int, int]:
    """(prefix length among the shared shingles, prefix shingles that a similar document must share).

    ``counts`` are the document frequencies of the shared shingles, rising; the
    other shingles of the document come before them.  A document with too few
    shared shingles has the prefix length 0.
    """
    if len(counts) < _needed(size):
        return 0, 1
    first = len(counts) - _needed(size) + 1
    demand = np.arange(1, min(MAX_SHARED, _needed(size)) + 1)
    cost = np.cumsum(counts[: first + len(demand) - 1])[first - 1 :] / demand
    best = int(cost.argmin()) + 1
    return first + best - 1, best


def shared_marks(tokens: np.ndarray) -> np.ndarray:
    """A bit for each value of a short hash: whether an odd number of ``tokens`` has it.

    Every bit in which two documents differ takes a shingle that only one of them has.
    """
    mixed = tokens.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    odd = np.bincount((mixed >> np.uint64(32)).astype(np.int64) % (64 * MARK_WORDS), minlength=64 * MARK_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefix_rows(nodes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    order = np.lexsort((tokens, counts, docs))
    tokens, docs, counts = tokens[order], docs[order], counts[order]
    ends = np.searchsorted(docs, np.arange(len(nodes) + 1))
    spread = np.bincount(docs, np.log2(counts), minlength=len(nodes)) / sizes
    parts = []
    for doc in np.flatnonzero(100 * np.diff(ends) >= MIN_PERCENT * sizes).tolist():
        size, start, end = int(sizes[doc]), int(ends[doc]), int(ends[doc + 1])
        length, demand = choose_prefix(size, counts[start:end])
        alone = size - (end - start)
        marks = np.full(length, None)
        marks[0] = [alone, *shared_marks(tokens[start:end]).tolist()]
        parts.append((tokens[start : start + length], nodes[doc], demand, size, np.arange(alone, alone + length), int(1000 * spread[doc]), marks))
    names = [field.split()[0] for field in TOKENS_DDL.split(", ")]
    if not parts:
        return pd.DataFrame(columns=names)
    lengths = [len(part[0]) for part in parts]
    columns = [np.concatenate(column) if isinstance(column[0], np.ndarray) else np.repeat(column, lengths) for column in zip(*parts)]
    return pd.DataFrame(dict(zip(names, columns)))


def prefix_tokens(texts: DataFrame, shingles: int) -> DataFrame:
    """The prefix shingles of the documents that may be similar to others; ``shingles`` is about the number of all."""
    return with_shared_shingles(texts, _distinct_sets, shingles, _prefix_rows, TOKENS_DDL)


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= MIN_PERCENT * (len(left) + len(right) - shared)


def _verify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    shingles = lru_cache(maxsize=64)(shingle_set)
    for left, right in batches:
        yield pd.Series([similar(shingles(a), shingles(b)) for a, b in zip(left, right)], dtype=bool)


def text_key(text: Column) -> Column:
    """Identifies a text, so that Spark can find it again without computing its shingles."""
    return F.md5(text.cast("binary"))


def verified_links(pairs: DataFrame, described: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of shingle sets that are similar, checked on their texts."""
    pairs = materialize(pairs, "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    # Texts with equal sets stand for each other: one is enough.
    keys = materialize(described.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")), "candidate_keys")
    found = texts.select(text_key(F.col("text")).alias("key"), "text").join(keys, "key")
    found = materialize(found.groupBy("node").agg(F.min("text").alias("text")), "candidate_texts")
    both = pairs.join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")
    verified = F.pandas_udf(_verify, "boolean")
    return materialize(both.where(verified("left", "right")).select("a", "b"), "verified")


def _can_share_enough(left: str, right: str) -> Column:
    """Whether this common shingle stands early enough in both documents to count for the pair."""

    def early(side: str) -> str:
        # After it, at least as many common shingles follow as the pair needs beyond those demanded.
        return f"{MIN_PERCENT} * (bigint({left}.size) + {right}.size) <= {100 + MIN_PERCENT} * ({side}.size - {side}.place - 1 + least({left}.demand, {right}.demand))"

    lengths = f"100 * bigint(least({left}.size, {right}.size)) >= {MIN_PERCENT} * bigint(greatest({left}.size, {right}.size))"
    return F.expr(f"{lengths} and {early(left)} and {early(right)}")


def _shared_tokens(texts: DataFrame, shingles: int) -> tuple[DataFrame, DataFrame]:
    """The prefix shingles of several documents, each with its most central document, and the documents' marks."""
    member = F.struct("spread", "node", "size", "demand", "place")
    tokens = materialize(prefix_tokens(texts, shingles).select("token", member.alias("own"), "marks"), "prefix_tokens")
    marks = tokens.where("marks is not null").groupBy("own.node").agg(F.any_value("marks").alias("marks"))
    # Both the sums and the join below read this one shuffle.
    dealt = tokens.select("token", "own").repartition("token")
    met = dealt.groupBy("token").agg(F.max("own").alias("hub"), F.min("own.node").alias("least"), F.max("own.node").alias("most"))
    shared = dealt.join(met.where("least < most").select("token", "hub"), "token")
    return materialize(shared.distinct(), "shared_tokens"), marks


def _may_be_similar(left: str, right: str) -> Column:
    """Whether the two documents' marks leave room for enough common shingles."""
    # First come the shingles that no other document has, then the bits.
    bits = " + ".join(f"bit_count({left}.marks[{at}] ^ {right}.marks[{at}])" for at in range(1, MARK_WORDS + 1))
    differing = f"({left}.marks[0] + {right}.marks[0] + {bits})"
    return F.expr(f"{100 + MIN_PERCENT} * {differing} <= {100 - MIN_PERCENT} * (bigint({left}.size) + {right}.size)")


def _central_pairs(shared: DataFrame) -> DataFrame:
    """For each document, the most central one that it may be similar to."""
    counted = (
        shared.where("own.node <> hub.node")
        .where(_can_share_enough("own", "hub"))
        .groupBy(F.col("own.node").alias("a"), F.col("hub.node").alias("b"))
        .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("own.demand", "hub.demand")).alias("demand"), F.max("hub.spread").alias("spread"))
        .where("common >= demand")
    )
    return counted.groupBy("a").agg(F.max(F.struct("spread", "common", "b")).alias("best")).select("a", F.col("best.b").alias("b"))


def _pairs_of_parts(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """One pair to check for every two parts that meet in the central document of a shingle."""
    component = parts.select("node", "component")
    placed = shared.join(component, F.col("own.node") == F.col("node"), "left").select("own", "hub", F.coalesce("component", "own.node").alias("part"))
    placed = placed.join(component.toDF("other", "main"), F.col("hub.node") == F.col("other"), "left").withColumn("main", F.coalesce("main", "hub.node"))
    met = placed.where("part <> main").where(_can_share_enough("own", "hub"))
    best = F.max(F.struct(F.col("own.spread") + F.col("hub.spread"), F.col("own.node").alias("a"), F.col("hub.node").alias("b"))).alias("best")
    return met.groupBy(F.least("part", "main"), F.greatest("part", "main")).agg(best).select("best.a", "best.b")


def _remaining_pairs(shared: DataFrame, parts: DataFrame, marks: DataFrame) -> DataFrame:
    """All pairs to check between documents that ``parts`` does not yet connect; ``marks`` has one row per document."""
    placed = shared.join(parts, F.col("own.node") == F.col("node"), "left").withColumn("part", F.coalesce("component", "own.node"))
    main = F.max(F.when(F.col("own.node") == F.col("hub.node"), F.col("part"))).alias("main")
    mixed = placed.groupBy("token").agg(main, F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    rows = placed.join(mixed.select("token", "main"), "token").select("token", "own.*", "part", "main")
    rows = materialize(rows.join(marks, "node"), "mixed_tokens")
    # One side lies outside the part of the token's central document, so a joined group meets only its strays.
    pairs = (
        rows.where("part <> main")
        .alias("l")
        .join(rows.alias("r"), "token")
        .where("l.part <> r.part and (r.part = r.main or l.node < r.node)")
        .where(_can_share_enough("l", "r"))
        .where(_may_be_similar("l", "r"))
        .groupBy(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
        .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("l.demand", "r.demand")).alias("demand"))
        .where("common >= demand")
    )
    return pairs.select("a", "b")


def _grouped(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Describe ``texts(id, text)`` and group their shingle sets.

    Returns one row per text (``id, key, n_shingles, node``) and one per shingle set
    (``node, component_id, keeper``).  The keeper is the set that holds the
    group's smallest id.
    """
    described = texts.select("id", text_key(F.col("text")).alias("key"), shingle_class(F.col("text")).alias("c"))
    described = materialize(described.select("id", "key", "c.*"), "shingle_classes")

    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    shared, marks = _shared_tokens(texts.select("text"), total)
    links = verified_links(_central_pairs(shared), described, texts)
    parts = connected_components(links)
    links = links.union(verified_links(_pairs_of_parts(shared, parts), described, texts))
    parts = connected_components(links)
    parts = connected_components(links.union(verified_links(_remaining_pairs(shared, parts, marks), described, texts)))

    lowest = described.where("node is not null").groupBy("node").agg(F.min("id").alias("lowest"))
    placed = materialize(lowest.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node")), "shingle_parts")
    first = F.min(F.struct(F.col("lowest").isNull(), "lowest", "node")).alias("first")
    found = placed.join(placed.groupBy("part").agg(first), "part")
    return described, materialize(found.select("node", F.col("first.lowest").alias("component_id"), (F.col("node") == F.col("first.node")).alias("keeper")), "shingle_groups")


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, n_shingles, component_id``.

    ``component_id`` is the smallest id reachable by links, the row's own
    included.  Equal shingle sets count as one document with several rows.
    Texts without words have no shingles and link with nothing; a null id is
    never the smallest while its group holds another.
    """
    with small_batches(docs.sparkSession):
        described, groups = _grouped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    joined = described.join(groups, "node", "left")
    return joined.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that remain when each group keeps one.

    The row with the group's smallest id stays.  Texts without words all stay.
    """
    with small_batches(docs.sparkSession):
        described, groups = _grouped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    lowest = (F.col("l.node") == F.col("g.node")) & F.col("l.id").eqNullSafe(F.col("g.component_id"))
    keepers = described.alias("l").join(groups.where("keeper").alias("g"), lowest).groupBy("l.node").agg(F.min(F.struct("l.key", "l.id")).alias("_keeper"))
    found = (text_key(F.col(text_col)) == F.col("_keeper.key")) & F.col(id_col).eqNullSafe(F.col("_keeper.id"))
    kept = docs.join(keepers.select("_keeper"), found).dropDuplicates(["_keeper"])
    wordless = docs.where(~F.coalesce(F.col(text_col).rlike(WORD_PATTERN), F.lit(False)))
    columns = [F.col(f"`{name}`") for name in docs.columns]
    return kept.select(columns).union(wordless.select(columns))
