"""Comparing two versions of a table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of both versions that are summed up together, on average per version.
BUCKET_ROWS = 1


def _digest(value: Column) -> Column:
    """A digest of any value; maps must be given as sorted entries.

    Hashed as JSON text, since a hash of an array passes over its nulls.
    Digests only tell apart the rows of one key, so 64 bits are enough.
    """
    return F.xxhash64(F.to_json(F.struct(value.alias("v"))))


def table_diff(before: DataFrame, after: DataFrame, key: str, fields: dict[str, Column]) -> DataFrame:
    """``key, RowsBefore, RowsAfter, ChangedFields`` for each key whose rows differ between two versions of a table.

    ``fields`` are the other columns, each as an expression that is equal for
    equal values.  ``ChangedFields`` names those whose set of values differs: none
    if only the number of copies does, null if the key is missing on one side.

    Keys are dealt into buckets of about one row each.  A bucket whose number and digests of
    rows add up to the same on both sides is left out, so unchanged parts of the
    table are read but not compared.  Both versions are read twice rather than
    written out; only keys and short digests are shuffled.
    """
    names = sorted(fields)
    sides = []
    for side, sign in ((before, 0), (after, 1)):
        values = [_digest(fields[name]).alias(name) for name in names]
        sides.append(side.select(F.col(key).alias("_key"), *values).withColumn("_after", F.lit(sign)))
    buckets = max(1, (before.count() + after.count()) // (2 * BUCKET_ROWS))
    rows = reduce(DataFrame.union, sides).withColumn("_row", F.xxhash64(*names))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(buckets)))

    # Two halves of a digest, each signed by side: equal sides cancel out, and sums of halves stay within a long.
    sign, digest = F.col("_after") * 2 - 1, F.xxhash64("_key", "_row")
    sums = rows.groupBy("_bucket").agg(
        F.sum(sign).alias("_rows"), F.sum(F.shiftright(digest, 32) * sign).alias("_high"), F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF)) * sign).alias("_low")
    )
    differing = sums.where("_rows <> 0 OR _high <> 0 OR _low <> 0").select("_bucket")

    values = [F.struct(F.lit(at).alias("field"), F.col(name).alias("value")) for at, name in enumerate(["_row", *names])]
    each = rows.join(differing, "_bucket", "left_semi").select("_key", "_after", F.explode(F.array(*values)).alias("_v"))
    counts = each.groupBy("_key", "_v.field", "_v.value").agg(F.count_if(F.col("_after") == 0).alias("old"), F.count_if(F.col("_after") == 1).alias("new"))
    whole = F.col("field") == 0
    one_sided = (F.col("old") == 0) != (F.col("new") == 0)
    changed = [F.when(F.bool_or((F.col("field") == at) & one_sided), F.lit(name)) for at, name in enumerate(names, 1)]
    found = counts.groupBy("_key").agg(
        F.sum(F.when(whole, F.col("old"))).alias("RowsBefore"),
        F.sum(F.when(whole, F.col("new"))).alias("RowsAfter"),
        F.bool_or(whole & (F.col("old") != F.col("new"))).alias("_differs"),
        F.array_compact(F.array(*changed)).alias("ChangedFields"),
    )
    on_both = (F.col("RowsBefore") > 0) & (F.col("RowsAfter") > 0)
    return found.where("_differs").select(F.col("_key").alias(key), "RowsBefore", "RowsAfter", F.when(on_both, F.col("ChangedFields")).alias("ChangedFields"))
