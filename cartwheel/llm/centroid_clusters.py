"""Exact k-means over whole numbers, with distance bounds that spare most comparisons.

The centroids of every round are kept.  A vector remembers its exact distances
to all centroids and the round in which it was last compared.  Until then and
now a centroid has moved by the straight line between its two positions, which
is at most as long as the path over all rounds between.  The distance to the own
centroid can have grown by that line, and the distance to any other can have
shrunk by it.  If the own centroid is still nearest, the vector stays where it
is; otherwise it is compared with all centroids again.

The sums behind the centroids are kept too, and each round adds only what the
vectors that changed their cluster bring or take away.  All of this is whole
numbers, so the result is the one of plain k-means, whatever the partitioning.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.integer_vectors import matrix, numbers, scaled, scaled_length
from cartwheel.sinks import StepTable

#: Vectors longer than this (squared, after scaling) take no part: a squared distance, at most four times as much, must fit 64 bits.
MAX_SQUARE = 2.0**60

#: Bounds are floating-point numbers; this share of them covers their rounding.
ROUNDING = 1e-12

STATE_DDL = "id long, vector array<long>, before int, cluster int, seen int, squares array<long>, distance long"
SUMS_DDL = "cluster int, n long, total array<long>"


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (row) to every centroid (column)."""
    found = np.empty((len(vectors), len(centroids)), np.int64)
    for at, centroid in enumerate(centroids):
        away = vectors - centroid
        found[:, at] = np.einsum("ij,ij->i", away, away)
    return found


def _doubtful(squares: np.ndarray, cluster: np.ndarray, seen: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Which vectors may have another nearest centroid than ``cluster``.

    ``squares`` are the distances found in round ``seen``; ``moves`` holds how
    far each centroid (column) is now from where it was in each round (row).
    """
    rows = np.arange(len(squares))
    then = np.sqrt(squares.astype(np.float64))
    moved = moves[seen]
    farthest = then[rows, cluster] + moved[rows, cluster]
    nearest = then - moved
    nearest[rows, cluster] = np.inf
    slack = ROUNDING * (then.max(axis=1) + moved.max(axis=1))
    return (seen < 0) | ~(farthest + slack < nearest.min(axis=1))


def assign(batches: Iterator[pa.RecordBatch], history: list[np.ndarray], measure: bool) -> Iterator[pa.RecordBatch]:
    """Every vector's nearest centroid of the last round in ``history``; ties go to the smaller number.

    With ``measure``, also its exact squared distance.
    """
    centroids, now = history[-1], len(history) - 1
    moves = np.sqrt(np.stack([((centroids - past) ** 2).sum(axis=1) for past in history]).astype(np.float64))
    for batch in batches:
        vectors = matrix(batch, "vector", centroids.shape[1])
        squares = matrix(batch, "squares", len(centroids)).copy()
        before, seen = numbers(batch, "cluster"), numbers(batch, "seen").copy()
        cluster = before.copy()
        redo = _doubtful(squares, np.maximum(cluster, 0), seen, moves)
        squares[redo] = _squares(vectors[redo], centroids)
        cluster[redo], seen[redo] = squares[redo].argmin(axis=1), now
        away = vectors - centroids[cluster] if measure else np.zeros((len(vectors), 1), np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("vector"),
                pa.array(before, pa.int32()),
                pa.array(cluster, pa.int32()),
                pa.array(seen, pa.int32()),
                pa.ListArray.from_arrays(np.arange(len(squares) + 1, dtype=np.int32) * len(centroids), squares.ravel()),
                pa.array(np.einsum("ij,ij->i", away, away)),
            ],
            ["id", "vector", "before", "cluster", "seen", "squares", "distance"],
        )


def _changes(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """What the vectors that changed their cluster add to each cluster's number and sum; one block a task."""
    count, total = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
    for batch in batches:
        vectors, before, cluster = matrix(batch, "vector", width), numbers(batch, "before"), numbers(batch, "cluster")
        for at in range(k):
            came, went = cluster == at, before == at
            count[at] += came.sum() - went.sum()
            total[at] += vectors[came].sum(axis=0) - vectors[went].sum(axis=0)
    lists = pa.ListArray.from_arrays(np.arange(k + 1, dtype=np.int32) * width, total.ravel())
    yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(count), lists], ["cluster", "n", "total"])


def _add_changes(state: DataFrame, counts: list[int], sums: list[list[int]]) -> None:
    """Bring the clusters' numbers and sums up to date with the last assignment."""
    k, width = len(sums), len(sums[0])
    moved = state.where("before <> cluster").select("vector", "before", "cluster")
    parts = moved.mapInArrow(lambda batches: _changes(batches, k, width), SUMS_DDL)
    whole = F.sum(F.col("value").cast("decimal(38,0)"))
    values = parts.select("cluster", F.posexplode(F.concat(F.array("n"), F.col("total"))).alias("at", "value"))
    for row in values.groupBy("cluster", "at").agg(whole.alias("value")).collect():
        if row["at"] == 0:
            counts[row.cluster] += int(row.value)
        else:
            sums[row.cluster][row["at"] - 1] += int(row.value)


def _report(clusters: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row a centroid: its vectors' summed distance, that of all vectors, and a digest of its position."""
    inertia = clusters.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    summed = {row.cluster: int(row["sum"]) for row in inertia}
    fitting = lambda value: value if value < 2**63 else None
    rows = [
        (at, fitting(summed.get(at, 0)), fitting(sum(summed.values())), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
        for at, centroid in enumerate(centroids)
    ]
    return clusters.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")


def clustered(
    vectors: DataFrame, start_order: Column, k: int, rounds: int, scale: int, width: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector that takes part.

    The first ``k`` vectors by ``start_order`` (ties: by their components) are
    the first centroids; with fewer vectors there are fewer.  A round assigns
    every vector to the nearest centroid and moves each centroid to its vectors'
    mean, rounded down; a centroid without vectors stays.  Rounds end early once
    no centroid moves, since further ones change nothing.  After the last round
    the vectors are assigned once more.

    Vectors that are null, hold null or non-finite components or are not
    ``width`` long take no part, nor do those beyond ``MAX_SQUARE``.  Repeated
    rows count as rows of their own.  Without vectors the result is empty.  A sum
    of distances beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    usable = (F.size(vector_col) == width) & (scaled_length(F.col(vector_col), scale) <= MAX_SQUARE)
    chosen = vectors.where(usable).select(F.col(id_col).alias("id"), scaled(F.col(vector_col), scale).alias("vector"), start_order.alias("first"))
    start = chosen.orderBy(F.col("first").asc_nulls_last(), "vector").limit(k).select("vector").collect()
    if not start:
        return spark.createDataFrame([], f"{id_col} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    history = [np.array([row.vector for row in start], np.int64)]
    counts, sums = [0] * len(start), [[0] * width for _ in start]
    unseen = F.lit(-1)
    steps = StepTable(spark, "clusters")
    state = chosen.select(
        "id", "vector", unseen.alias("cluster"), unseen.alias("seen"), F.array_repeat(F.lit(0).cast("long"), len(start)).alias("squares")
    )
    for _ in range(rounds):
        state = steps.write(state.mapInArrow(lambda batches, past=tuple(history): assign(batches, list(past), False), STATE_DDL))
        _add_changes(state, counts, sums)
        means = [[part // count for part in total] if count else old for total, count, old in zip(sums, counts, history[-1].tolist())]
        if means == history[-1].tolist():
            break
        history.append(np.array(means, np.int64))
    final = steps.write(state.mapInArrow(lambda batches: assign(batches, history, True), STATE_DDL).select("id", "cluster", "distance"))
    return final.join(F.broadcast(_report(final, history[-1])), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
