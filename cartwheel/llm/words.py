"""Words, word hashes and word shingles of a text, for code running inside Python tasks.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All six are ASCII, so texts are
handled as UTF-8 bytes.

Word hashes come from running sums: with one random value per byte and a power
of an odd number per position, the sum over a word, divided by the power at its
start, depends on the word alone.  Array operations so hash all words at once.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SPACE_BYTES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PIECE = 1 << 20

_BASE = 0x5851F42D4C957F2D
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)

_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _VALUES.copy()
_FOLDED_VALUES[65:91] = _VALUES[97:123]


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "replace")


class _Powers:
    """Powers of ``_BASE`` and of its inverse modulo 2**64, as many as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            size = 1 << count.bit_length()
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return cls.up, cls.down


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word in order; with ``fold_case``, A-Z count as a-z."""
    if len(data) > _PIECE:
        cut = _SPACE.search(data, _PIECE)
        if cut:
            return np.concatenate([word_hashes(data[: cut.start()], fold_case), word_hashes(data[cut.end() :], fold_case)])
    codes = np.frombuffer(data, np.uint8)
    outside = np.ones(len(codes) + 2, bool)
    outside[1:-1] = _SPACE_BYTES[codes]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.of(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _VALUES)[codes] * up[: len(codes)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes ^= hashes >> _SHIFT
    return hashes * _MULTIPLIER + (ends - starts).astype(np.uint64)


def running_hash(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Before each byte, a hash of the bytes since the last break."""
    count = len(codes)
    up, down = _Powers.of(count + 1)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(_VALUES[codes] * up[:count], out=sums[1:])
    start = np.zeros(count + 1, np.int64)
    start[1:] = np.where(breaks, np.arange(1, count + 1), 0)
    start = np.maximum.accumulate(start)[:count]
    return (sums[:count] - sums[start]) * down[start]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words, depending on their order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = hashes[:count].copy()
    for offset in range(1, size):
        mixed ^= mixed >> _SHIFT
        mixed *= _MULTIPLIER
        mixed += hashes[offset : offset + count]
    mixed ^= mixed >> _SHIFT
    return mixed * _MULTIPLIER


def word_starts(data: bytes) -> np.ndarray:
    """Where each word begins."""
    inside = ~_SPACE_BYTES[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(inside & ~np.r_[False, inside[:-1]])


def _sets_of_some(texts: list[bytes]) -> Iterator[np.ndarray]:
    joined = b"\n".join(texts)
    words = word_hashes(joined, fold_case=True)
    shingles = window_hashes(words, SHINGLE_WORDS)
    starts = np.cumsum([0] + [len(text) + 1 for text in texts])
    bounds = np.searchsorted(word_starts(joined), starts)
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - first < SHINGLE_WORDS:
            yield window_hashes(words[first:end], end - first) if end > first else words[:0]
            continue
        found = np.sort(shingles[first : end - SHINGLE_WORDS + 1])
        yield found[np.r_[True, found[1:] != found[:-1]]]


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its 5-word shingles, with A-Z lower-cased.

    A text of one to four words has one shingle, its whole word sequence; a
    text without words has none.  Short texts are hashed many at a time.
    """
    waiting, held = [], 0
    for text in texts:
        waiting.append(utf8(text))
        held += len(waiting[-1])
        if held >= _PIECE // 4:
            yield from _sets_of_some(waiting)
            waiting, held = [], 0
    if waiting:
        yield from _sets_of_some(waiting)


def shingle_set(text: str | None) -> np.ndarray:
    return next(shingle_sets([text]))
