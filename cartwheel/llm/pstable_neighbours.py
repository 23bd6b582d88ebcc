"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, so that near in cosine is near in Euclidean
distance.  Each hash table projects them on random Gaussian directions and cuts
the projections into steps of fixed width; vectors in the same cell of any
table are compared exactly, in double precision.

Equal vectors are compared once, as one vector with a number of copies.  A full
cell is cut into blocks, and every pair of blocks is compared on its own, so no
task holds a whole cell however many vectors share it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.sinks import materialize

MIN_COSINE = 0.95
TABLES = 20
PROJECTIONS = 10
STEP = 1.6
BLOCK = 1_024
SEED = 20_240_607

#: Cells up to this size are compared pair by pair for many cells at once, larger ones as matrices.
SMALL_CELL = 32
CELL_KEY = ["table", "cell", "first", "second"]
LINKS_DDL = "node long, other long, links long"


def _packed(vector) -> bytes | None:
    """The vector's components as bytes, or None when it is null, zero or holds null or non-finite values."""
    if vector is None or any(x is None for x in vector):
        return None
    values = np.asarray(vector, np.float64)
    return values.tobytes() if np.isfinite(values).all() and values.any() else None


def _units(packed: pd.Series) -> np.ndarray:
    """Vectors of one dimension, one per row, at length one."""
    values = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _cells(units: np.ndarray) -> np.ndarray:
    """Cell number of each vector (row) in each table (column)."""
    dimensions = units.shape[1]
    draw = np.random.default_rng([SEED, dimensions])
    directions = draw.standard_normal((dimensions, TABLES * PROJECTIONS))
    offsets = draw.uniform(0, STEP, TABLES * PROJECTIONS)
    steps = np.floor((units @ directions + offsets) / STEP).astype(np.int64).reshape(len(units), TABLES, PROJECTIONS)
    mixed = np.full((len(units), TABLES), dimensions, np.uint64)
    for projection in range(PROJECTIONS):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, projection].astype(np.uint64)
    return mixed.view(np.int64)


def _with_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, alike in batch.groupby(batch["packed"].str.len()):
            yield alike.assign(cells=list(_cells(_units(alike["packed"]))))


def _small_cells(rows: pd.DataFrame, key: np.ndarray) -> pd.DataFrame:
    """Every link inside the given small cells, in both directions; rows of a cell are adjacent."""
    units, cells = _units(rows["packed"]), np.stack(rows["cells"].to_numpy())
    nodes, copies, table = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["table"].to_numpy()
    found = []
    for offset in range(1, SMALL_CELL):
        a = np.flatnonzero(key[:-offset] == key[offset:])
        if not len(a):
            break
        b = a + offset
        near = np.einsum("ij,ij->i", units[a], units[b]) >= MIN_COSINE
        a, b = a[near], b[near]
        # A pair that shares a cell in an earlier table is counted there.
        first = (cells[a] == cells[b]).argmax(axis=1) == table[a]
        found.append((a[first], b[first]))
    a, b = (np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    here, there = np.concatenate([a, b]), np.concatenate([b, a])
    return pd.DataFrame({"node": nodes[here], "other": nodes[there], "links": copies[there]})


def _large_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Link counts between the two blocks of a large cell, and links that span each connected part."""
    table, first, second = (int(rows[name].iloc[0]) for name in ("table", "first", "second"))
    sides = [rows[rows["block"] == first], rows[rows["block"] == second]]
    if any(side.empty for side in sides):
        return pd.DataFrame({"node": [], "other": [], "links": []}, dtype=np.int64)
    units = [_units(side["packed"]) for side in sides]
    cells = [np.stack(side["cells"].to_numpy()) for side in sides]
    near = units[0] @ units[1].T >= MIN_COSINE
    for earlier in range(table):
        near &= cells[0][:, earlier, None] != cells[1][None, :, earlier]
    if first == second:
        np.fill_diagonal(near, False)
    nodes = [side["node"].to_numpy() for side in sides]
    copies = [side["copies"].to_numpy() for side in sides]
    none = np.iinfo(np.int64).max
    labels = [nodes[0].copy(), nodes[1].copy()]
    while True:
        left = np.minimum(labels[0], np.where(near, labels[1][None, :], none).min(axis=1))
        right = np.minimum(labels[1], np.where(near, left[:, None], none).min(axis=0))
        if (left == labels[0]).all() and (right == labels[1]).all():
            break
        labels = [left, right]
    found = [pd.DataFrame({"node": nodes[0], "other": labels[0], "links": near @ copies[1]})]
    if first != second:
        found.append(pd.DataFrame({"node": nodes[1], "other": labels[1], "links": copies[0] @ near}))
    found = pd.concat(found)
    return found[found["links"] > 0]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the vectors of each cell; rows come sorted by ``CELL_KEY``."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch])
        last = (rows[CELL_KEY] == rows[CELL_KEY].iloc[-1]).all(axis=1).to_numpy()
        waiting = rows[last]
        yield from _compare_whole(rows[~last])
    if waiting is not None:
        yield from _compare_whole(waiting)


def _compare_whole(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if rows.empty:
        return
    # Vectors of different length never share a cell, and only equally long ones fit into one matrix.
    for _, alike in rows.groupby(rows["packed"].str.len()):
        key = alike.groupby(CELL_KEY, sort=False).ngroup().to_numpy()
        sizes = np.bincount(key)
        small = (sizes <= SMALL_CELL)[key] & (alike["first"] == alike["second"]).to_numpy()
        if small.any():
            yield _small_cells(alike[small], key[small])
        for _, cell in alike[~small].groupby(key[~small]):
            yield _large_cell(cell)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: ``id_col, n_links, component_id, kept``.

    ``n_links`` counts the other rows with a cosine of at least ``MIN_COSINE``;
    ``component_id`` is the smallest id reachable by links.  Null, zero and
    non-finite vectors link with nothing, and so do vectors of different
    length.  Repeated rows count as rows of their own.
    """
    pack = F.pandas_udf(lambda batch: batch.map(_packed), "binary")
    rows = materialize(vectors.select(F.col(id_col).alias("id"), pack(F.col(vector_col)).alias("packed")).withColumn("node", F.when(F.col("packed").isNotNull(), F.xxhash64("packed"))), "vectors")
    classes = rows.where("node is not null").groupBy("node").agg(F.max("packed").alias("packed"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("lowest"))
    classes = materialize(classes.mapInPandas(_with_cells, "node long, packed binary, copies long, lowest long, cells array<long>"), "vector_cells")

    members = classes.select("node", F.posexplode("cells").alias("table", "cell"))
    shared = members.groupBy("table", "cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node", "table"), F.col("blocks")).cast("int")
    pairs = (
        members.join(shared, ["table", "cell"])
        .withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "table", "cell", "block", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
        .join(classes.select("node", "packed", "copies", "cells"), "node")
        .repartition(*CELL_KEY)
        .sortWithinPartitions(*CELL_KEY)
    )
    links = materialize(pairs.mapInPandas(_compare, LINKS_DDL), "vector_links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(links.select("node", "other"))
    labelled = materialize(classes.select("node", "copies", "lowest").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node")), "vector_parts")
    lowest = labelled.groupBy("part").agg(F.min("lowest").alias("component_id"))
    found = labelled.join(lowest, "part").join(counts, "node", "left").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (
        rows.select("id", "node")
        .join(found, "node", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
