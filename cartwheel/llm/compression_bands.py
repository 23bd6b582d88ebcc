"""Quality rules from compressibility.

A text that zstandard shrinks far more than prose of its length is repetitive;
one that it hardly shrinks is noise or encoded data.  Short texts compress
worse, so each length band has its own limits.  The whole document and its
fixed-size chunks are judged: the document's ratio finds repetition over long
distances, the chunks find a spoilt part that a long clean text would hide.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import utf8, window_hashes, word_hashes

#: (shortest length in bytes, lowest ratio, highest ratio) of accepted text.
BANDS = (
    (0, 0.30, float("inf")),
    (100, 0.40, 1.20),
    (300, 0.33, 0.90),
    (1_000, 0.28, 0.75),
    (3_000, 0.25, 0.70),
    (10_000, 0.22, 0.68),
)
CHUNK_BYTES = 4_096
MAX_BAD_CHUNK_SHARE = 0.34
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

VERDICT_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, bad_chunk_share double, kept boolean"
)


def _in_band(size: int, ratio: float) -> bool:
    low, high = next((low, high) for start, low, high in reversed(BANDS) if size >= start)
    return low <= ratio <= high


def _repeated_words(hashes: np.ndarray) -> int:
    """Words lying in an 8-word window that occurs at least twice in the text."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated = twice[np.searchsorted(twice, windows).clip(max=len(twice) - 1)] == windows
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[: len(windows)] += repeated
    edges[REPEAT_WINDOW : REPEAT_WINDOW + len(windows)] -= repeated
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def judge_text(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``VERDICT_DDL`` for one text."""
    text = text or ""
    data = utf8(text)
    words = word_hashes(data)
    word_chars = len(text) - sum(map(text.count, SPACES))
    repeated = _repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio = len(compressor.compress(data)) / max(1, len(data))
    bad_bytes = 0
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES]
        if not _in_band(len(chunk), len(compressor.compress(chunk)) / len(chunk)):
            bad_bytes += len(chunk)
    bad_share = bad_bytes / max(1, len(data))
    kept = not base_failed and _in_band(len(data), ratio) and bad_share <= MAX_BAD_CHUNK_SHARE
    counts = (len(words), word_chars, sum(map(text.count, SYMBOLS)), _repeated_lines(text), repeated)
    return *counts, base_failed, ratio, bad_share, kept


def text_verdict(text: Column) -> Column:
    """A struct of ``VERDICT_DDL`` for each text; a null or empty text has no words and is rejected."""

    @F.pandas_udf(VERDICT_DDL)
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [field.split()[0] for field in VERDICT_DDL.split(", ")]
        for texts in batches:
            yield pd.DataFrame([judge_text(text, compressor) for text in texts], columns=names)

    return verdict(text)


def accepted_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.

    Every row is judged by itself, so repeated rows share their fate and an
    empty table stays empty.
    """
    return docs.where(text_verdict(F.col(text_col))["kept"])
