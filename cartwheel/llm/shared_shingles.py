"""Which shingles of a document occur in other documents too, counted exactly.

The texts are read in batches.  A batch sends each of its distinct shingles once
to the bucket of the shingle's hash, packed into a few bytes, with the document
that holds it first.  A bucket adds up the counts and answers every batch with
those shingles that occur more than once; most do not, and nothing more is sent
of them.  Further holders of a shingle within the batch stay in the batch's own
row.  So a shingle that a third of all documents share costs its bucket one
entry a batch.

Shingles are told apart by the leading 40 bits of their hash, more for a larger
corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

BATCH_SHINGLES = 2_000_000
BATCH_DOCUMENTS = 60_000
BUCKET_SHINGLES = 2_000_000
LEAST_BUCKET_BITS = 8

#: A batch's own row has a negative bucket and fills ``nodes`` and ``sizes``.
PACKED_DDL = "bucket int, batch long, tokens binary, docs binary, counts binary, nodes binary, sizes binary"


def bucket_bits(shingles: int) -> int:
    """Leading hash bits that name a bucket, so that buckets keep their size as the corpus grows."""
    return max(LEAST_BUCKET_BITS, (shingles // BUCKET_SHINGLES).bit_length())


def _planes(values: np.ndarray, width: int = 2) -> bytes:
    """All lowest bytes first, then the next; the high ones are nearly all zero and compress well."""
    return values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _from_planes(data: bytes, width: int = 2) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(f"<u{width}").ravel().astype(np.int64)


def _packed(batch: int, members: list[tuple[int, np.ndarray]], bits: int) -> pd.DataFrame:
    sizes = np.array([len(shingles) for _, shingles in members])
    docs = np.repeat(np.arange(len(members)), sizes)
    tokens = (np.concatenate([shingles for _, shingles in members]) >> np.uint64(32 - bits)).astype(np.int64)
    distinct, first, counts = np.unique(tokens, return_index=True, return_counts=True)
    order = np.argsort((distinct >> 32 << 32) + first)
    distinct, first, counts = distinct[order], first[order], counts[order]
    buckets = distinct >> 32
    cuts = np.r_[np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]), len(buckets)]
    rows = [
        (int(buckets[a]), batch, distinct[a:b].astype(np.uint32).tobytes(), _planes(np.diff(docs[first[a:b]], prepend=0)), _planes(counts[a:b]), None, None)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())
    ]
    again = np.ones(len(tokens), bool)
    again[first] = False
    nodes = np.array([node for node, _ in members], np.int64)
    own = -1 - ((batch >> 32) + batch) % (1 << bits)
    rows.append((own, batch, _planes(tokens[again], 8), _planes(np.diff(docs[again], prepend=0)), None, nodes.tobytes(), sizes.tobytes()))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in PACKED_DDL.split(", ")])


def _answers(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles of one bucket that occur more than once, for each batch that sent them."""
    if key[0] < 0:
        yield from batches
        return
    rows = pd.concat(list(batches), ignore_index=True)
    ends = np.cumsum([len(tokens) // 4 for tokens in rows["tokens"]])
    tokens = np.frombuffer(b"".join(rows["tokens"]), np.uint32)
    counts = np.concatenate([_from_planes(data) for data in rows["counts"]])
    order = np.argsort(tokens, kind="stable")
    ordered = tokens[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.add.reduceat(counts[order], starts), np.diff(np.r_[starts, len(tokens)]))
    found = []
    for batch, docs, end in zip(rows["batch"], rows["docs"], ends.tolist()):
        docs = np.cumsum(_from_planes(docs))
        part = slice(end - len(docs), end)
        shared = totals[part] > 1
        if shared.any():
            found.append((key[0], batch, tokens[part][shared].tobytes(), _planes(np.diff(docs[shared], prepend=0)), _planes(totals[part][shared], 8), None, None))
    yield pd.DataFrame(found, columns=rows.columns)


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """(nodes, sizes, tokens, docs, counts) of a batch; the last three have one entry per document and shared shingle."""
    own = rows[rows["nodes"].notna()].iloc[0]
    answers = rows[rows["nodes"].isna()]
    tokens, docs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for bucket, packed, holders, totals in zip(answers["bucket"], answers["tokens"], answers["docs"], answers["counts"]):
        tokens.append(np.frombuffer(packed, np.uint32).astype(np.int64) + (int(bucket) << 32))
        docs.append(np.cumsum(_from_planes(holders)))
        counts.append(_from_planes(totals, 8))
    tokens, docs, counts = np.concatenate(tokens), np.concatenate(docs), np.concatenate(counts)
    again = _from_planes(own["tokens"], 8)
    if len(again):
        order = np.argsort(tokens)
        counts = np.r_[counts, counts[order[np.searchsorted(tokens, again, sorter=order)]]]
        tokens, docs = np.r_[tokens, again], np.r_[docs, np.cumsum(_from_planes(own["docs"]))]
    return np.frombuffer(own["nodes"], np.int64), np.frombuffer(own["sizes"], np.int64), tokens, docs, counts


def with_shared_shingles(texts: DataFrame, sets: Callable, shingles: int, use: Callable, schema: str) -> DataFrame:
    """Apply ``use(nodes, sizes, tokens, docs, counts)`` to every batch of documents.

    ``sets`` turns the rows of a partition into ``(node, shingles)`` pairs, and
    ``shingles`` is about how many there are in all.  ``counts`` says how many
    documents hold a shingle; copies that ``sets`` gives in several partitions
    count each.  ``texts`` must give the same rows in the same order when a task
    is repeated, as a written table does.
    """
    bits = bucket_bits(shingles)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = TaskContext.get().partitionId() << 32
        members, held = [], 0
        for member in sets(batches):
            members.append(member)
            held += len(member[1])
            if held >= BATCH_SHINGLES or len(members) >= BATCH_DOCUMENTS:
                yield _packed(batch, members, bits)
                batch, members, held = batch + 1, [], 0
        if members:
            yield _packed(batch, members, bits)

    def used(rows: pd.DataFrame) -> pd.DataFrame:
        return use(*_unpacked(rows))

    answers = texts.mapInPandas(packed, PACKED_DDL).groupBy("bucket").applyInPandas(_answers, PACKED_DDL)
    return answers.groupBy("batch").applyInPandas(used, schema)
