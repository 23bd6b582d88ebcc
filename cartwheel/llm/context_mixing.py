"""Language-model scores by logistic context mixing.

A text is coded bit by bit.  Five predictors each know the bit's chance under a
context of their own: the last two, three or five bytes, the word begun so far,
or that word and the text's latest character beyond ASCII, which tells languages
and scripts apart.  A mixer adds their log-odds with weights that depend on which
of the longer contexts are known.  Every text starts with equal weights, and they
are corrected after every ``STRIDE`` bytes by how well they predicted them.  The
bits' costs add up to the probability of the text.

What follows each context is counted over all training documents, under the
context's full hash, so the counts grow with the corpus.  They are spread over
buckets of bounded size.  Texts are read in chunks: a chunk sends each bucket its
distinct (context, byte) pairs and gets back the log-odds of the byte's bits.  The
words of the word model below travel along and get back how often they were seen.

Texts are scored as the word model reads them: A-Z lower-cased, words
parted by one space, and an end mark.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.batches import small_batches
from cartwheel.llm.words import running_hash, utf8, word_hashes, word_starts
from cartwheel.sinks import materialize

#: Contexts: two, three and five bytes, the word so far without and with the latest character beyond ASCII.
TABLES = 5

END = b"\n"
PAD = 5
CHUNK_BYTES = 1 << 21
#: Bytes of text for each bucket of a table.
BUCKET_BYTES = 1 << 23
STEP = 1 / 12  # log-odds are sent in steps of this size
KNOWN = (2, 3, 4)  # contexts that choose the weights by whether they are known
GATES = 1 << len(KNOWN)

STRIDE = 32
#: Texts that are read side by side; few enough for the processor's cache.
ABREAST = 128
#: The weight that every context starts with in a text.
START = 0.3
RATE = 0.08
#: Bytes whose contexts are hashed at a time, again for the cache.
BLOCK_BYTES = 1 << 15

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.uint64(255)
#: 48 bits for the context and 8 for the byte.
PAIR_BITS = 56
#: For each byte, 1 where a bit is set and -1 where not.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.int8) * np.int8(2) - np.int8(1)

#: The word that ends each text.
END_WORD = 0

#: ``weight`` is 1 for training texts, 0 for others.
CHUNKS_DDL = "chunk long, weight long, keys binary, lengths binary, data binary"
PAIRS_DDL = "bucket long, chunk long, weight long, pairs binary, times binary"
ANSWERS_DDL = "bucket long, chunk long, answers binary"
COSTS_DDL = "key long, cost double, n_known long, word_score double"


def normalized(text: str | None) -> bytes:
    return END * PAD + b" ".join(utf8(text).lower().split()) + END


def _latest_wide(codes: np.ndarray) -> np.ndarray:
    """Before each byte, the latest character beyond ASCII among the text's finished words; 0 if none."""
    places = np.arange(len(codes))
    # An end mark starts a new text; a character counts from the next space on.
    latest = np.maximum.accumulate(np.where((codes >= 0xC0) | (codes == 10), places, 0))
    latest = latest[np.maximum.accumulate(np.where((codes == 32) | (codes == 10), places, 0))]
    following = codes[np.minimum(latest + 1, len(codes) - 1)].astype(np.uint64)
    found = np.where(codes[latest] == 10, 0, (codes[latest].astype(np.uint64) << np.uint64(8)) | following).astype(np.uint64)
    # Each byte gets what was known after the one before it.
    return np.r_[np.zeros(1, np.uint64), found[:-1]]


def context_pairs(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each table, a hash of the context before every byte, with the byte itself in the lowest bits."""
    wide = np.zeros(len(codes) + PAD, np.uint64)
    wide[PAD:] = codes
    joined, keys = np.zeros(len(codes), np.uint64), []
    for back in range(1, PAD + 1):
        joined = (joined << np.uint64(8)) | wide[PAD - back : len(wide) - back]
        if back in (2, 3, 5):
            keys.append(joined)
    word = running_hash(codes, (codes == 32) | (codes == 10))
    keys += [word, word + _latest_wide(codes) * _MIX]
    for key in keys:
        mixed = (key ^ (key >> np.uint64(31))) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        yield (mixed >> np.uint64(72 - PAIR_BITS) << np.uint64(8)) | codes


def _text_pairs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``context_pairs`` of a chunk's texts, by table and byte."""
    found, ends = np.empty((TABLES, len(codes)), np.uint64), np.cumsum(lengths)
    cuts = ends[np.r_[np.diff(ends // BLOCK_BYTES) > 0, True]].tolist()
    for start, end in zip([0, *cuts], cuts):
        for table, pairs in enumerate(context_pairs(codes[start:end])):
            found[table, start:end] = pairs
    # The padding is not predicted, so it does not count.
    found[:, ((ends - lengths)[:, None] + np.arange(PAD)).ravel()] = 0
    return found


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first, made, waiting = TaskContext.get().partitionId() << 32, 0, {}

    def chunk(weight: int) -> pd.DataFrame:
        keys, texts = zip(*waiting.pop(weight)[1])
        lengths = np.array([len(text) for text in texts], np.int64)
        return pd.DataFrame({"chunk": [first + made], "weight": [weight], "keys": [np.array(keys, np.int64).tobytes()], "lengths": [lengths.tobytes()], "data": [b"".join(texts)]})

    for batch in batches:
        for key, text, weight in zip(batch["key"], batch["text"], batch["weight"]):
            held = waiting.setdefault(weight, [0, []])
            held[1].append((key, normalized(text)))
            held[0] += len(held[1][-1][1])
            if held[0] > CHUNK_BYTES:
                yield chunk(weight)
                made += 1
    for weight in list(waiting):
        yield chunk(weight)
        made += 1


def _packed(numbers: np.ndarray, pack: zstandard.ZstdCompressor) -> bytes:
    """Whole numbers, byte plane by byte plane: the high bytes of small numbers take no room."""
    return pack.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes())


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _text_words(data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a chunk's texts, each text's end included, and the place of the text that each is from."""
    words = word_hashes(data) >> np.uint64(64 - PAIR_BITS)
    texts = np.searchsorted(np.cumsum(lengths), word_starts(data), side="right")
    return np.append(words, np.full(len(lengths), END_WORD, np.uint64)), np.append(texts, np.arange(len(lengths)))


def _sent_pairs(bits: int):
    """Split each chunk's distinct pairs and words by bucket: the table, then the hash's first ``bits`` bits."""

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for chunk, weight, lengths, data in zip(batch["chunk"], batch["weight"], batch["lengths"], batch["data"]):
                lengths = np.frombuffer(lengths, np.int64)
                for table, pairs in enumerate([*_text_pairs(np.frombuffer(data, np.uint8), lengths), _text_words(data, lengths)[0]]):
                    pairs.sort()
                    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
                    times, pairs = np.diff(np.r_[first, len(pairs)]).astype(np.uint32), pairs[first]
                    edges = np.searchsorted(pairs, np.arange(1 << bits, dtype=np.uint64) << np.uint64(PAIR_BITS - bits)).tolist() + [len(pairs)]
                    rows = [(table << bits | at, _packed(np.diff(pairs[a:b], prepend=np.uint64(0)), pack), _packed(times[a:b], pack)) for at, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                    yield pd.DataFrame(rows, columns=["bucket", "pairs", "times"]).assign(chunk=chunk, weight=weight)[["bucket", "chunk", "weight", "pairs", "times"]]

    return sent


def _node_counts(pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each pair's context was followed by a byte with the same first 0 to 8 bits; pairs are sorted."""
    counts = np.empty((9, len(pairs)), np.int64)
    for depth in range(9):
        node = pairs >> np.uint64(8 - depth)
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        counts[depth] = np.repeat(np.add.reduceat(times, first), np.diff(np.r_[first, len(pairs)]))
    return counts


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds for the eight bits that each pair's byte has, in steps of ``STEP``; 0 where nothing was seen."""
    same, other = counts[1:], counts[:-1] - counts[1:]
    odds = np.log((same + np.float32(0.3)) / (other + np.float32(0.3))) / STEP
    odds = np.where(np.abs(odds) < 1, np.where(odds < 0, -1, 1), np.round(odds)).clip(-127, 127)
    return np.where(counts[:-1] > 0, odds, 0).astype(np.int8).T


def _answered(bits: int):
    """Answer each chunk's pairs with their log-odds, and its words with their counts, in the order sent."""

    def answered(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, pack = pd.concat(list(batches)), zstandard.ZstdCompressor(level=1)
        sent = [np.cumsum(_unpacked(pairs, np.uint64), dtype=np.uint64) for pairs in rows["pairs"]]
        pairs, places = np.unique(np.concatenate(sent), return_inverse=True)
        counted = np.concatenate([_unpacked(times, np.uint32) * np.float64(weight) for times, weight in zip(rows["times"], rows["weight"])])
        counts, end = np.bincount(places, counted, len(pairs)).astype(np.int64), 0
        found = _log_odds(_node_counts(pairs, counts)) if key[0] >> bits < TABLES else counts
        for chunk, own in zip(rows["chunk"], sent):
            at, end = places[end : end + len(own)], end + len(own)
            yield pd.DataFrame({"bucket": [key[0]], "chunk": [chunk], "answers": [_packed(found[at], pack)]})

    return answered


def _sorting_order(pairs: np.ndarray) -> np.ndarray:
    """The places of ``pairs`` in rising order.

    Sorting numbers is much faster than sorting places, so each place is put into the lowest
    bits of its number.  The second sort has only those few left to mend that these bits hid.
    """
    room = len(pairs).bit_length()
    hidden = np.uint64(max(0, PAIR_BITS + room - 64))
    high = (pairs >> (hidden + np.uint64(8))) << np.uint64(8) | (pairs & _BYTE)
    order = np.sort(high << np.uint64(room) | np.arange(len(pairs), dtype=np.uint64)) & np.uint64((1 << room) - 1)
    order = order.astype(np.int64)
    found = pairs[order]
    return order if (found[1:] >= found[:-1]).all() else order[np.argsort(found, kind="stable")]


def _placed(pairs: np.ndarray, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The answer to each of ``pairs``, from those to the distinct ones in rising order, and the answers left."""
    order = _sorting_order(pairs)
    ordered = pairs[order]
    distinct = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    placed = np.empty(len(pairs), answers.dtype)
    placed[order] = answers[distinct]
    return placed, answers[distinct[-1] + 1 :]


def _chunk_costs(bits: int):
    """Score the texts of a chunk from its row and its buckets' answers."""

    def costs(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("bucket")
        chunk, answers = rows.iloc[0], rows.iloc[1:]
        codes, lengths = np.frombuffer(chunk["data"], np.uint8), np.frombuffer(chunk["lengths"], np.int64)
        of_words = answers["bucket"].to_numpy() >> bits == TABLES

        seen = np.concatenate([_unpacked(packed, np.int64) for packed in answers["answers"][of_words]])
        words, texts = _text_words(chunk["data"], lengths)
        seen, _ = _placed(words, seen)
        known, word_score = (np.bincount(texts, values, len(lengths)) for values in (seen > 0, np.log10(seen + 1)))

        found = np.concatenate([_unpacked(packed, np.uint64) for packed in answers["answers"][~of_words]])
        # The eight log-odds of a byte take the room of its pair.
        odds = _text_pairs(codes, lengths)
        for pairs in odds:
            pairs[:], found = _placed(pairs, found)
        odds = odds.view(np.int8).reshape(TABLES, len(codes), 8)
        odds *= _SIGNS[codes]
        cost = text_costs(codes, odds, lengths, np.full((TABLES, GATES), START))
        yield pd.DataFrame({"key": np.frombuffer(chunk["keys"], np.int64), "cost": cost, "n_known": known.astype(np.int64), "word_score": word_score})

    return costs


def text_costs(codes: np.ndarray, odds: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural-log cost of each text; ``weights`` (by table and gate) are where every text starts."""
    odds = np.ascontiguousarray(odds).view(np.uint64)[:, :, 0]
    starts, sizes = np.cumsum(lengths) - lengths + PAD, lengths - PAD  # the padding is not part of a text
    costs, order = np.zeros(len(lengths)), np.argsort(-sizes, kind="stable")
    for group in np.split(order, range(ABREAST, len(order), ABREAST)):
        own = np.repeat(weights[:, None, :], len(group), axis=1).astype(np.float32)
        steepness = np.ones_like(own)
        for done in range(0, int(sizes[group].max(initial=0)), STRIDE):
            group = group[: np.count_nonzero(sizes[group] > done)]
            count = np.minimum(sizes[group] - done, STRIDE)
            first = np.cumsum(count) - count
            text = np.repeat(np.arange(len(group)), count)
            at = np.arange(len(text)) + np.repeat(starts[group] + done - first, count)
            # Log-odds of the bits that the text has.
            here = np.take(odds, at, axis=1).view(np.int8).reshape(TABLES, -1, 8) * _SIGNS[codes[at]]
            # The first bit has log-odds wherever the context was seen.
            gate = sum((here[table, :, 0] != 0) * np.int64(1 << place) for place, table in enumerate(KNOWN))
            row = gate + text * GATES
            values = here * np.float32(STEP)
            own, steepness = own[:, : len(group)], steepness[:, : len(group)]
            mixed = sum(np.take(own[table].ravel(), row)[:, None] * values[table] for table in range(TABLES))
            wrong = np.exp(np.clip(-mixed, -30, 30))
            costs[group] += np.add.reduceat(np.log(1 + wrong).ravel(), 8 * first)
            missed = np.einsum("tbk,bk->tb", values, wrong / (1 + wrong))
            slope = np.stack([np.bincount(row, missed[table], len(group) * GATES) for table in range(TABLES)]).reshape(own.shape).astype(np.float32)
            steepness = steepness + slope**2
            own = own + np.float32(RATE) * slope / np.sqrt(steepness)
    return costs


def model_costs(rows: DataFrame) -> DataFrame:
    """``key, cost, n_known, word_score`` of all ``rows(key, text, held_out)``.

    ``cost`` is the natural-log cost, at least that of the end mark; ``word_score`` adds up
    ``log10(c + 1)`` over the words, each seen ``c`` times in training, and the end.
    """
    weighted = rows.select("key", "text", F.when(F.col("held_out"), 0).otherwise(1).cast("long").alias("weight"))
    chunks = materialize(weighted.mapInPandas(_chunks, CHUNKS_DDL), "text_chunks")
    size = chunks.agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0]
    bits = max(1, (size // BUCKET_BYTES).bit_length())
    answers = chunks.mapInPandas(_sent_pairs(bits), PAIRS_DDL).groupBy("bucket").applyInPandas(_answered(bits), ANSWERS_DDL)
    own = chunks.select("chunk", "keys", "lengths", "data", F.lit(-1).cast("long").alias("bucket")).unionByName(answers, allowMissingColumns=True)
    scored = own.groupBy("chunk").applyInPandas(_chunk_costs(bits), COSTS_DDL)
    # Repeated rows have one key and equal scores.
    return materialize(scored.groupBy("key").agg(*(F.min(name).alias(name) for name in ("cost", "n_known", "word_score"))), "model_costs")


# --- the word model that scores are compared with ---


def _partition_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not batch.empty:
            words = [np.append(word_hashes(utf8(text), fold_case=True), np.uint64(END_WORD)) for text in batch["text"]]
            found, times = np.unique(np.concatenate(words), return_counts=True)
            yield pd.DataFrame({"word": found.view(np.int64), "times": times})


def scored_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id") -> DataFrame:
    """Score every row by models learned from the rows where ``held_out`` is false.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte``.  ``base_score`` is that of single words with one
    added to every count.  Null texts count as empty: they hold the end mark
    only.  Repeated rows each count and get equal scores.
    """
    key = F.xxhash64(F.col(id_col), F.col("text"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"), key.alias("key"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = training.mapInPandas(_partition_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("seen"))
    with small_batches(docs.sparkSession):
        total, distinct = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.lit(1))).first()

    words = (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")
    described = rows.select("id", "held_out", "key", words.alias("n_tokens"), F.octet_length("text").alias("bytes"))
    with small_batches(docs.sparkSession):
        scored = described.join(model_costs(rows.select("key", "text", "held_out")), "key")
    return scored.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_score") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (-F.col("cost") / np.log(10)).alias("score"),
        (F.col("cost") / np.log(2) / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )
