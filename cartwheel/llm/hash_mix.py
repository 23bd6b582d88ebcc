"""Mixing sources to target weights with hash thresholds.

Each document has a fixed place in a hash range.  A source whose target is
``k`` times its size plus a remainder takes every document ``k`` times and,
once more, the documents whose hash lies below the source's threshold.  The
threshold is found from sums of sizes by source and hash bucket: the bucket in
which the budget runs out is split into finer buckets, and only its documents
are summed again.  Documents are never sorted, and reruns choose the same ones.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwheel.llm.words import WORD_PATTERN
from cartwheel.sinks import materialize

BUCKET_BITS = 12
LEVELS = 5
HASH_BITS = BUCKET_BITS * LEVELS
MAX_EPOCHS = 2


def text_size(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the given weights in turn.

    ``sizes`` holds one row per source, so ordering it whole is cheap.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(rank, F.lit(len(weights)))
    weight = reduce(lambda rest, i: F.when(turn == i, F.lit(float(weights[i]))).otherwise(rest), range(len(weights)), F.lit(None))
    return sizes.withColumn("weight", weight)


def source_targets(weighted: DataFrame, share: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share ``share`` times the total size among the sources by weight.

    A source takes at most ``max_epochs`` times its size; what it can't take is
    shared by weight among the others.  With sources ordered by how soon they
    fill up, the level at which the shares settle follows from running sums.
    ``weighted`` has ``source, source_size, weight``, one row per source.
    """
    fill = F.col("source_size") * F.lit(float(max_epochs)) / F.col("weight")
    order = W.orderBy("fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        weighted.withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill", fill)
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("level", level)
        .withColumn("settled", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "source", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.col("most"), F.coalesce(F.col("settled") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "target")
    )


def _bucket(place: Column, level: int) -> Column:
    return F.shiftright(place, HASH_BITS - BUCKET_BITS * (level + 1))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, and the hash below which documents are taken once more."""
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    state = materialize(
        targets.withColumn("epochs", epochs)
        .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mix_state",
    )
    for level in range(LEVELS):
        here = sized.alias("d").join(state.select("source", "prefix").alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        if level:
            here = here.where(_bucket(F.col("place"), level - 1) == F.col("prefix"))
        sums = here.groupBy(F.col("d.source").alias("source"), _bucket(F.col("place"), level).alias("bucket")).agg(
            F.sum("size").alias("bucket_size"), F.count(F.lit(1)).alias("docs")
        )
        running = W.partitionBy("source").orderBy("bucket")
        cut = (
            sums.withColumn("upto", F.sum("bucket_size").over(running))
            .alias("b")
            .join(state.select("source", "left").alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
            .where(F.col("upto") > F.col("left"))
            .groupBy(F.col("s.source").alias("source"))
            .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("bucket_size")).alias("taken"), "bucket_size", "docs")).alias("cut"))
        )
        state = materialize(
            state.alias("s")
            .join(cut.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left")
            .select(
                "s.source",
                "source_size",
                "target",
                "epochs",
                (F.col("left") - F.coalesce(F.col("cut.taken"), F.lit(0))).alias("left"),
                # Without a cut the whole bucket fits: the threshold is the next prefix.
                F.coalesce(F.col("cut.bucket"), F.shiftleft(F.col("prefix") + 1, BUCKET_BITS)).alias("prefix"),
                F.coalesce(F.col("cut.docs"), F.lit(0)).alias("docs"),
                F.coalesce(F.col("cut.bucket_size"), F.lit(0)).alias("bucket_size"),
            ),
            "mix_state",
        )
        if level + 1 == LEVELS or state.where("docs > 1").isEmpty():
            break
    # The documents of the last bucket go together; take them if that lands nearer the target.
    last = F.when(F.col("bucket_size") < 2 * F.col("left"), F.col("prefix") + 1).otherwise(F.col("prefix"))
    return materialize(
        state.select("source", "source_size", "target", "epochs", F.shiftleft(last, HASH_BITS - BUCKET_BITS * (level + 1)).alias("threshold")),
        "mix_thresholds",
    )


def mix_plan(docs: DataFrame, weights: tuple[float, ...], share: float, id_col: str = "doc_id") -> tuple[DataFrame, Column]:
    """(thresholds per source, place of a document in the hash range).

    A document's place depends on its id and text.  Identical rows have the
    same place and are taken together.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col("text")), 64 - HASH_BITS)
    sized = materialize(docs.select("source", text_size(F.col("text")).alias("size"), place.alias("place")), "mix_sizes")
    sizes = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_sources")
    return _thresholds(sized, source_targets(cyclic_weights(sizes, weights), share)), place


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], share: float, id_col: str = "doc_id", mix_col: str = "mix") -> DataFrame:
    """All rows of ``docs`` with a struct ``mix_col`` of ``size, source_size, target, copies, taken``.

    ``copies`` (0 to ``MAX_EPOCHS``) says how often the mix takes the document.
    Documents without words have size 0; a null source is a source of its own;
    an empty table gives no rows.
    """
    thresholds, place = mix_plan(docs, weights, share, id_col)
    plan = thresholds.select(F.struct("*").alias("_plan"))
    joined = docs.withColumn("_size", text_size(F.col("text"))).join(plan, F.col("source").eqNullSafe(F.col("_plan.source")))
    copies = F.col("_plan.epochs") + F.when(place < F.col("_plan.threshold"), 1).otherwise(0)
    mix = F.struct(
        F.col("_size").alias("size"), F.col("_plan.source_size"), F.col("_plan.target"), copies.alias("copies"), (copies * F.col("_size")).alias("taken")
    )
    return joined.select(*[F.col(f"`{name}`") for name in docs.columns], mix.alias(mix_col))
