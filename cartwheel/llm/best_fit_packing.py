"""Packing documents into training sequences by best fit under conflicts.

A sequence never holds two documents of one source or of one group of
duplicates.  Each open sequence carries a bitmap of its sources and one of its
duplicate groups.  Sequences are kept by the room they have left: the search
starts at the smallest room that fits a document and moves on to larger rooms
until both bitmaps allow it.

Documents longer than a sequence are cut; their full pieces are sequences of
their own.  The rest is dealt out evenly to shards of bounded size, which are
packed independently, so the work grows in step with the input.
"""

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.hash_mix import text_size
from cartwheel.sinks import materialize

SEQUENCE_WORDS = 1_024
SHARD_PIECES = 4_096

PLACED_DDL = "doc_id long, source string, piece long, start long, n_words long, shard long, sequence long"


def pack(sizes: list[int], sources: list, groups: list, capacity: int) -> list[int]:
    """Sequence number of each piece, in the order given; sizes are 1 to ``capacity``."""
    source_bits, group_bits = {}, {}
    rooms = defaultdict(list)  # room left -> sequences
    open_rooms = 0  # bit r is set when rooms[r] is not empty
    held_sources, held_groups = [], []
    placed = []
    for size, source, group in zip(sizes, sources, groups):
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        group_bit = group_bits.setdefault(group, 1 << len(group_bits))
        fitting = open_rooms >> size
        room, found = size, None
        while fitting and found is None:
            step = (fitting & -fitting).bit_length() - 1
            room += step
            fitting >>= step
            for at, sequence in enumerate(rooms[room]):
                if not held_sources[sequence] & source_bit and not held_groups[sequence] & group_bit:
                    found = at
                    break
            else:
                fitting >>= 1
                room += 1
        if found is None:
            sequence, room = len(held_sources), capacity
            held_sources.append(0)
            held_groups.append(0)
        else:
            sequence = rooms[room].pop(found)
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        held_sources[sequence] |= source_bit
        held_groups[sequence] |= group_bit
        if room > size:
            rooms[room - size].append(sequence)
            open_rooms |= 1 << (room - size)
        placed.append(sequence)
    return placed


def packed_documents(docs: DataFrame, duplicate_group: Column | None = None, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Place every word of every row: one row per piece, with its sequence.

    Returns ``doc_id, source, piece, start, n_words, sequence_id``; a piece
    covers ``n_words`` words from word ``start`` of its document.  A row
    without words gives one row with a null ``sequence_id``.  Rows with a null
    source count as one source.  ``duplicate_group`` names what may not meet in
    one sequence; by default, equal texts.  Repeated rows are packed each.
    """
    group = F.xxhash64("text") if duplicate_group is None else duplicate_group
    pieces = (
        docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), group.alias("dup"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("size") - 1) / capacity)))))
        .withColumn("start", F.col("piece") * capacity)
        .withColumn("n_words", F.least(F.lit(capacity), F.col("size") - F.col("start")))
    )
    pieces = materialize(pieces, "pieces")
    partial = pieces.where((F.col("n_words") > 0) & (F.col("n_words") < capacity))
    shards = max(1, -(-partial.count() // SHARD_PIECES))

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["n_words", "row", "piece"], ascending=[False, True, True])
        sources = shard["source"].where(shard["source"].notna(), None)
        shard["sequence"] = pack(shard["n_words"].tolist(), sources.tolist(), shard["dup"].tolist(), capacity)
        return shard[[field.split()[0] for field in PLACED_DDL.split(", ")]]

    packed = (
        partial.withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(pack_shard, PLACED_DDL)
        .withColumn("sequence_id", F.concat_ws("-", F.lit("s"), "shard", "sequence"))
    )
    whole = pieces.where((F.col("n_words") <= 0) | (F.col("n_words") == capacity)).withColumn(
        "sequence_id", F.when(F.col("n_words") > 0, F.concat_ws("-", F.lit("w"), "row", "piece"))
    )
    columns = ["doc_id", "source", "piece", "start", "n_words", "sequence_id"]
    return packed.select(columns).unionByName(whole.select(columns))
