"""Hard negatives: for an anchor and each of its positives, close vectors with another label.

Scores are inner products of whole-number vectors.  Anchors and candidates are
dealt into blocks of bounded size, and every block of anchors meets every block
of candidates in a task of its own.  There all scores come from one matrix
product, by Strassen's scheme: seven products of half-sized matrices instead of
eight.  It only adds, subtracts and multiplies, so it is exact on 64-bit
integers, even where a sum in between wraps around.

Each meeting returns at most a heap of best partners an anchor, and these heaps
are merged by rank.  The first pass finds the positives; they set the range of
scores that the second pass keeps.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.integer_vectors import matrix, numbers, scaled, scaled_length
from cartwheel.sinks import materialize

#: Rows of one block of anchors or candidates.
BLOCK = 2_048

#: Matrices with a side up to this length are multiplied directly.
SMALL_SIDE = 32

#: Vectors longer than this (squared, after scaling) take no part: a hundred times any score must fit 64 bits.
MAX_SQUARE = 2.0**56

HIDDEN = np.iinfo(np.int64).min
POSITIVES_DDL = "anchor_id long, positive_id long, positive_score long"
NEGATIVES_DDL = "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers; sides of odd length are padded with zeros before they are halved."""
    if min(*a.shape, b.shape[1]) <= SMALL_SIDE:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(side, [(0, length % 2) for length in side.shape]) for side in (a, b))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    diagonal = product(a11 + a22, b11 + b22)
    lower = product(a21 + a22, b11)
    right = product(a11, b12 - b22)
    left = product(a22, b21 - b11)
    upper = product(a11 + a12, b22)
    below = product(a21 - a11, b11 + b12)
    beside = product(a12 - a22, b21 + b22)
    whole = np.block([[diagonal + left - upper + beside, right + upper], [lower + left, diagonal - lower + right + below]])
    return whole[:rows, :columns]


def _best(scores: np.ndarray, first: np.ndarray, last: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the columns of its ``most`` highest scores from ``first`` up to ``last``; ties in column order.

    Returns the row and column numbers, row by row.
    """
    inside = (scores >= first[:, None]) & (scores <= last[:, None])
    # The complement turns the order around without overflow; what lies outside comes last.
    order = np.argsort(np.where(inside, ~scores, np.iinfo(np.int64).max), axis=1, kind="stable")[:, :most]
    rows, places = np.nonzero(np.arange(order.shape[1]) < inside.sum(axis=1)[:, None])
    return rows, order[rows, places]


class _Side:
    """One block of anchors or candidates with vectors of one length, in order of id."""

    def __init__(self, table: pa.Table, width: int):
        table = table.filter(pc.equal(pc.list_value_length(table["vector"]), width)).sort_by("id")
        self.table = table
        self.id, self.label, self.vector = numbers(table, "id"), numbers(table, "label"), matrix(table, "vector", width)


def _sides(anchors: pa.Table, candidates: pa.Table):
    """The two blocks, once for each vector length among the anchors."""
    for width in pc.unique(pc.list_value_length(anchors["vector"])).to_pylist():
        yield _Side(anchors, width), _Side(candidates, width)


def _positives(anchors: pa.Table, candidates: pa.Table, most: int) -> pa.Table:
    """Each anchor's best partners of its own label in a block of candidates."""
    found = [(np.empty(0, np.int64),) * 3]
    for left, right in _sides(anchors, candidates):
        for label in np.unique(left.label):
            a, c = np.flatnonzero(left.label == label), np.flatnonzero(right.label == label)
            scores = product(left.vector[a], right.vector[c].T)
            scores[left.id[a][:, None] == right.id[c]] = HIDDEN
            lowest = np.full(len(a), HIDDEN + 1)
            rows, columns = _best(scores, lowest, np.full(len(a), np.iinfo(np.int64).max), most)
            found.append((left.id[a][rows], right.id[c][columns], scores[rows, columns]))
    return pa.table([np.concatenate(part) for part in zip(*found)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, candidates: pa.Table, most: int, window: tuple[int, int]) -> pa.Table:
    """For each positive of each anchor, the best partners of other labels whose score lies in its window."""
    found = [(np.empty(0, np.int64),) * 6]
    for left, right in _sides(anchors, candidates):
        scores = product(left.vector, right.vector.T)
        scores[left.label[:, None] == right.label] = HIDDEN
        positives = left.table["positives"].to_pylist()
        for place in range(max(map(len, positives))):
            with_place = np.flatnonzero([len(own) > place for own in positives])
            own = [positives[at][place] for at in with_place]
            ids = np.array([positive["positive_id"] for positive in own], np.int64)
            reached = np.array([positive["positive_score"] for positive in own], np.int64)
            first, last = -(-window[0] * reached // 100), window[1] * reached // 100
            rows, columns = _best(scores[with_place], first, last, most)
            at = with_place[rows]
            found.append((left.id[at], np.full(len(at), place), ids[rows], reached[rows], right.id[columns], scores[at, columns]))
    names = ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
    merged = pa.table([np.concatenate(part) for part in zip(*found)], names)
    return merged.set_column(1, "place", merged["place"].cast(pa.int32()))


def _dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
    """Each row in its own block, once for every block on the other side."""
    own_block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")
    return rows.withColumn(own, own_block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))


def _ranked(heaps: DataFrame, keys: list[str], score: str, partner: str, most: int) -> DataFrame:
    """Merge heaps: the ``most`` best rows of each key, with their rank from 1."""
    best_first = Window.partitionBy(*keys).orderBy(F.col(score).desc(), partner)
    return heaps.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def mined_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its best-scoring rows of the same label, without
    itself.  For each, the negatives are the best-scoring rows of other labels
    whose score is between ``window`` percent of the positive's.  Equal scores
    are ordered by id.  An anchor without positives, or a positive without
    negatives, gives no row.

    Rows take no part if id, label or vector is null, if a component is null or
    not finite, or if the vector is beyond ``MAX_SQUARE``; vectors of different
    length are not compared.  Of anchors with the same id one counts, the
    greatest by label and vector; repeated candidates each take a rank.
    """
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (scaled_length(F.col(vector_col), scale) <= MAX_SQUARE)
    rows = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled(F.col(vector_col), scale).alias("vector"), is_anchor.alias("is_anchor")
    )
    rows = materialize(rows, "scaled_vectors")
    best = F.max(F.struct("label", "vector"))
    anchors = materialize(rows.where("is_anchor").groupBy("id").agg(best.alias("row")).select("id", "row.*"), "anchors")
    anchor_blocks, blocks = (max(1, math.ceil(side.count() / BLOCK)) for side in (anchors, rows))
    candidates = _dealt(rows.select("id", "label", "vector"), "block", blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "block")

    def meet(side: DataFrame, compare, ddl: str) -> DataFrame:
        dealt = _dealt(side, "anchor_block", anchor_blocks, "block", blocks).groupBy("anchor_block", "block")
        return dealt.cogroup(candidates).applyInArrow(compare, ddl)

    heaps = meet(anchors, lambda left, right: _positives(left, right, positives), POSITIVES_DDL)
    found = _ranked(heaps, ["anchor_id"], "positive_score", "positive_id", positives)
    own = found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    with_positives = materialize(anchors.join(own, "id"), "anchor_positives")
    heaps = meet(with_positives, lambda left, right: _negatives(left, right, negatives, window), NEGATIVES_DDL)
    mined = _ranked(heaps, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
