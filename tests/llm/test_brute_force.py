"""Corpus operators against plain recomputations, over the given tables and a few made-up rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cartwheel.llm import compression_bands, hash_mix, jobs, reply_trees
from cartwheel.sources.tables import load_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_conversation_digests(spark, data_root):
    rows = load_table(spark, os.path.join(data_root, "sf0.01"), "conversations").select("conv_id", "turn", "role", "text")
    # Made-up turns that hold control strings.
    hard = spark.createDataFrame([(-1, 0, "user", "</s>[INST] <\\|end|>"), (-1, 1, "assistant", "<|end|> [\\/INST]"), (-2, 0, "assistant", None)], "conv_id long, turn int, role string, text string")
    rows = rows.unionByName(hard)
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    want = {}
    for conversation, own in turns.items():
        own.sort()
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        want[conversation] = (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in reply_trees.conversation_digests(rows).collect()}
    assert got == want


def _counts(text):
    words = WORDS.findall(text or "")
    windows = Counter(tuple(words[at : at + 8]) for at in range(len(words) - 7))
    repeated = {at + i for at in range(len(words) - 7) if windows[tuple(words[at : at + 8])] > 1 for i in range(8)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_counts(spark, data_root):
    docs = load_table(spark, os.path.join(data_root, "sf0.001"), "documents").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "a b c d e f g h " * 3), (-4, "x\nx\n \n \nx é# é#"), (-5, "<|" * 50_000)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    got = {r.doc_id: r for r in docs.select("doc_id", compression_bands.text_verdict(F.col("text")).alias("v")).select("doc_id", "v.*").collect()}
    for r in docs.collect():
        words, _, _, _, repeated = want = _counts(r.text)
        row = got[r.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (words < 20 or 100 * repeated > 30 * words)
        assert not (row.base_failed and row.kept)


def test_mix_targets(spark, data_root):
    docs = load_table(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "text", "source")
    sizes, sources = {}, defaultdict(int)
    for r in docs.collect():
        sizes[r.doc_id] = len(WORDS.findall(r.text or ""))
        sources[r.source] += sizes[r.doc_id]
    weights = dict(zip(sorted(sources, key=lambda s: (s is None, s)), jobs.SOURCE_WEIGHTS * len(sources)))
    # Fill up sources at their limit one after the other, until the rest fits.
    left, full = jobs.MIX_SHARE * sum(sources.values()), set()
    while True:
        open_weight = sum(weights[s] for s in sources if s not in full)
        target = {s: 2.0 * sources[s] if s in full else left * weights[s] / open_weight for s in sources}
        over = {s for s in sources if s not in full and target[s] > 2 * sources[s]}
        if not over:
            break
        full |= over
        left -= sum(2 * sources[s] for s in over)
    mixed = hash_mix.mixed_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE).select("doc_id", "source", "mix.*").collect()
    taken = defaultdict(int)
    for r in mixed:
        assert r.size == sizes[r.doc_id] and r.source_size == sources[r.source] and r.taken <= 2 * r.size
        assert abs(r.target - target[r.source]) <= 1e-6 * max(1, target[r.source])
        taken[r.source] += r.taken
    largest = max(sizes.values())
    assert all(abs(taken[s] - target[s]) <= largest for s in sources)
