"""Corpus operators on documents, against brute force and on odd rows. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import best_fit_packing, compression_bands, context_mixing, hash_mix, jobs, line_quality, prefix_join
from cartwheel.llm.words import word_hashes

DOCS = "doc_id long, text string, source string, size int"
ODD = [(1, None, None, 1), (2, "", "a", 1), (None, "one two", "a", 1), (3, " \n\t ", "b", None), (4, "one two", "b", 1), (4, "one two", "b", 1)]


def _prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone quiet lantern walk over under bright morning paper seldom green".split()) + str(draw.randrange(40)) for _ in range(words))


def _near_copies():
    base = _prose(1, 120).split()
    rows = [(10, " ".join(base), "a", 1), (11, " ".join(base).upper(), "a", 1)]
    for at in range(30):
        copy = list(base)
        copy[at * 3] = f"changed{at}"
        rows.append((20 + at, " ".join(copy), "b", 1))
    return rows + [(100 + at, _prose(at + 50, 60), "c", 1) for at in range(20)]


def test_words_hash_like_words():
    text = "The cat\tthe\x0bCAT \u00a0 caf\u00e9 the\x0c\r\n end".encode()
    words = text.split()
    assert len(set(zip(words, word_hashes(text).tolist()))) == len(set(words)) == len(set(word_hashes(text).tolist()))
    assert word_hashes(text, True).tolist() == word_hashes(text.lower()).tolist()
    assert len(word_hashes(b"")) == 0


def test_near_duplicates_match_brute_force(spark):
    rows = _near_copies() + ODD
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in prefix_join.near_duplicate_texts(spark.createDataFrame(rows, DOCS)).collect())
    sets = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=0) for g in group}
    assert got == sorted((r[0] or 0, len(s), lowest[g]) for r, s, g in zip(rows, sets, group))


def test_one_document_of_each_group_stays(spark):
    kept = prefix_join.one_of_each_group(spark.createDataFrame(_near_copies() + ODD, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "size"]
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[10] == 1 and not any(ids[i] for i in [11, *range(20, 50)])
    assert all(ids[i] == 1 for i in [1, 2, 3, 4, *range(100, 120)])


def test_mix_reaches_its_targets(spark):
    rows = [(i, _prose(i, 5 + i % 40), "abc"[i % 3], 7) for i in range(900)] + ODD
    mixed = hash_mix.mixed_documents(spark.createDataFrame(rows, DOCS), (3.0, 1.0, 2.0), 1.5).select("doc_id", "source", "mix.*").collect()
    assert len(mixed) == len(rows)
    total = sum(len((r[1] or "").split()) for r in rows)
    targets = {r.source: r.target for r in mixed}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r.taken for r in mixed if r.source == source) - target) <= 45
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)


def test_packing_places_every_word_without_conflicts(spark):
    rows = [(i, _prose(i % 150, 1 + (i * 37) % 300), "abcdefgh"[i % 8], 1) for i in range(400)] + ODD
    placed = best_fit_packing.packed_documents(spark.createDataFrame(rows, DOCS), capacity=100).collect()
    assert sum(r.n_words for r in placed) == sum(len((r[1] or "").split()) for r in rows)
    bins = {}
    for row in placed:
        if row.sequence_id is not None:
            bins.setdefault(row.sequence_id, []).append(row)
    assert all(sum(r.n_words for r in held) <= 100 and len({r.source for r in held}) == len(held) for held in bins.values())


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    rows = [(doc_id, text, f"s{at}", 1) for at, (doc_id, text, *_) in enumerate(_near_copies()[:12] + ODD)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    placed = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert len(placed) == len(rows)
    sequences = [r.sequence_id for r in placed if r.doc_id is not None and r.doc_id >= 10]
    assert len(set(sequences)) == len(sequences) == 12


def test_best_fit_takes_the_tightest_compatible_sequence():
    assert best_fit_packing.pack([6, 7, 3, 3, 4], list("abacd"), [1, 2, 3, 4, 5], 10) == [0, 1, 1, 0, 2]
    assert best_fit_packing.pack([5, 5], ["a", "b"], [1, 1], 10) == [0, 1]


def test_quality_rules(spark):
    prose = _prose(3, 400)
    rng = np.random.default_rng(1)
    noise = " ".join("".join(chr(c) for c in rng.integers(33, 126, 60)) for _ in range(60))
    rows = [(1, prose, "a", 1), (2, "buy this now " * 300, "a", 1), (3, noise, "a", 1), (4, None, "a", 1), (5, "few words", "a", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.v for r in docs.select("doc_id", compression_bands.text_verdict(F.col("text")).alias("v")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert found[2].n_repeat_words == 900 and found[4].n_words == 0 and not found[3].base_failed
    assert [r.doc_id for r in compression_bands.accepted_documents(docs).collect()] == [1]


def test_line_classifier_on_held_out_documents(spark):
    def shout(i):
        return "\n".join(_prose(i * 7 + k, 12).upper() + " !!" for k in range(4))

    def calm(i):
        return "\n".join(_prose(i * 7 + k, 12).capitalize() + "." for k in range(4))

    rows = [(i, shout(i) if i % 4 == 0 else calm(i), "a", 1) for i in range(240)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(160)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = line_quality.train_line_model(docs, labels)
    scores = docs.select("doc_id", line_quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores) and len(scores) == len(rows) + len(ODD)
    held = [(r.s >= 0.3) == (r.doc_id % 4 != 0) for r in scores if r.doc_id is not None and r.doc_id >= 160]
    assert np.mean(held) > 0.95
    untrained = line_quality.train_line_model(docs, labels.limit(0))
    assert docs.select(line_quality.quality_score(F.col("text"), untrained).alias("s")).distinct().collect()[0].s == 0.5


def test_language_model_scores(spark):
    rows = [(i, _prose(i, 80), "a", 1) for i in range(60)] + [(900, "zq9 xx! 7%% jjj kkq", "a", 1)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    scored = context_mixing.scored_documents(docs, F.col("doc_id") >= 50).collect()
    assert len(scored) == len(rows)
    by_id = {r.doc_id: r for r in scored}
    training = Counter(w for r in rows if r[0] is None or r[0] < 50 for w in [*(r[1] or "").lower().split(), "\n"])
    total, distinct = sum(training.values()), len(training)
    words = [*rows[55][1].split(), "\n"]
    assert by_id[55].train_tokens == total and by_id[55].n_known == sum(w in training for w in words)
    assert abs(by_id[55].base_score - sum(np.log10((training[w] + 1) / (total + distinct + 1)) for w in words)) < 1e-6
    assert by_id[1].n_tokens == 81 or by_id[1].n_tokens == 1
    assert by_id[55].bits_per_byte < 0.7 * by_id[900].bits_per_byte
    assert all(r.score <= 0 for r in scored)


def test_contexts_keep_counts_of_their_own():
    codes = np.random.default_rng(2).integers(97, 123, 1_500_000).astype(np.uint8)
    five = np.zeros(len(codes), np.int64)
    for back in range(1, 6):
        five[5:] = five[5:] * 256 + codes[5 - back : len(codes) - back]
    pairs = list(context_mixing.context_pairs(codes))[2][5:]
    assert len(np.unique(pairs >> np.uint64(8))) == len(np.unique(five[5:]))


def test_weights_adapt_while_a_text_is_read():
    codes = np.tile(np.frombuffer(b"abcdefgh", np.uint8), 500)
    odds = np.zeros((context_mixing.TABLES, len(codes), 8), np.int8)
    odds[0] = np.where(np.unpackbits(codes[:, None], axis=1), 12, -12)  # always right
    odds[1] = -odds[0]  # always wrong
    start = np.full((context_mixing.TABLES, context_mixing.GATES), 0.3)
    third, two, whole = (context_mixing.text_costs(codes[:size], odds[:, :size], np.array([size]), start)[0] for size in (1305, 2605, 3905))
    assert whole - two < two - third < third < 1300 * 8 * np.log(2)


def test_mixer_sample_holds_each_text_once(spark):
    texts = spark.createDataFrame([(f"text {i % 3000}",) for i in range(6000)] + [(f"text {i}",) for i in range(3000) for _ in range(3)], "text string")
    # Every copy of every text is learned from, and none only to choose the mixer's weights.
    rows = texts.select(F.xxhash64("text").alias("key"), "text", F.lit(False).alias("held_out"))
    costs = {r.key: r.cost for r in context_mixing.model_costs(rows).collect()}
    distinct = {r.key: context_mixing.normalized(r.text) for r in rows.distinct().collect()}
    codes, lengths = np.frombuffer(b"".join(distinct.values()), np.uint8), np.array([len(text) for text in distinct.values()])
    odds = np.zeros((context_mixing.TABLES, len(codes), 8), np.int8)
    ends, starts = np.cumsum(lengths), np.cumsum(lengths) - lengths
    seen = [Counter() for _ in range(context_mixing.TABLES)]
    contexts = [[pairs.tolist() for pairs in context_mixing.context_pairs(codes[start:end])] for start, end in zip(starts, ends)]
    for text in contexts:
        for table, pairs in enumerate(text):
            for pair in pairs[context_mixing.PAD :]:
                for depth in range(9):
                    seen[table][depth, pair >> (8 - depth)] += 5
    for start, text in zip(starts.tolist(), contexts):
        for table, pairs in enumerate(text):
            for at, pair in enumerate(pairs[context_mixing.PAD :], start + context_mixing.PAD):
                for bit in range(8):
                    same = seen[table][bit + 1, pair >> (7 - bit)]
                    step = np.log((same + 0.3) / (seen[table][bit, pair >> (8 - bit)] - same + 0.3)) * 12
                    step = (-1 if step < 0 else 1) if abs(step) < 1 else np.clip(np.round(step), -127, 127)
                    odds[table, at, bit] = step if pair >> (7 - bit) & 1 else -step
    start = np.full((context_mixing.TABLES, context_mixing.GATES), context_mixing.START)
    expected = dict(zip(distinct, context_mixing.text_costs(codes, odds, lengths, start)))
    assert len(costs) == 3000 and all(abs(costs[key] - expected[key]) < 1e-3 for key in costs)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert prefix_join.near_duplicate_texts(empty).count() == 0
    assert hash_mix.mixed_documents(empty, (1.0,), 1.5).count() == 0
    assert best_fit_packing.packed_documents(empty).count() == 0
    assert context_mixing.scored_documents(empty, F.lit(False)).count() == 0


def test_no_context_depends_on_the_byte_to_come():
    # Made-up text with characters beyond ASCII.
    text = context_mixing.normalized("über café naïve x é é y déjà vu")
    whole = list(context_mixing.context_pairs(np.frombuffer(text, np.uint8)))
    for at in range(context_mixing.PAD, len(text)):
        for other in b" \na":
            changed = np.frombuffer(text[:at] + bytes([other]), np.uint8)
            for pairs, own in zip(whole, context_mixing.context_pairs(changed)):
                assert pairs[at] >> np.uint64(8) == own[at] >> np.uint64(8)
