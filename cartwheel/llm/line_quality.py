"""Document quality from line labels of a linear-chain conditional random field.

Every line is labelled good or bad.  A line's features describe its own text
and its neighbours'; the chain makes neighbouring lines tend to share a label.
The marginal probability of each line being good comes from the
forward-backward recursions.  Averaged with the lines' lengths as weights, the
marginals give the document's quality.

Only documents carry labels, so the lines' are estimated: every line starts
with its document's label, and lines of bad documents that the fitted model
finds clearly good change sides before the next fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import utf8
from cartwheel.sinks import materialize

#: Labelled documents that a model is fitted on, about.
TRAINING_DOCUMENTS = 6_000
#: Documents below this score count as bad.
MIN_SCORE = 0.3

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_SENTENCE_MARKS = b".,;:!?'\"()-"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _SENTENCE_MARKS)
OWN_FEATURES = 13


def _line_features(line: bytes, times_seen: int) -> tuple:
    words = line.split()
    if not words:
        return (0.0,) * OWN_FEATURES
    count, size = len(words), len(line)
    letters = size - len(line.translate(None, _UPPER + _LOWER))
    upper = size - len(line.translate(None, _UPPER))
    repeated_pairs = 1 - len(set(zip(words, words[1:]))) / max(1, count - 1) if count > 1 else 0.0
    return (
        1.0,
        min(np.log1p(count), 6) / 6,
        upper / max(1, letters),
        min(1.0, 4 * (size - len(line.translate(None, _DIGITS))) / size),
        min(1.0, 4 * (size - len(line.translate(None, _SYMBOLS))) / size),
        min(1.0, 4 * line.count(b"!") / size),
        min(1.0, 2 * (line.count(b"|") / count)),
        1 - len(set(words)) / count,
        max(0.0, repeated_pairs),
        float(line.rstrip().endswith((b".", b"?", b"!", b'"', b":"))),
        float(line.lstrip()[:1].islower()),
        float(times_seen > 1),
        min(2.0, size / count / 10),
    )


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features of each line, length of each line); a text without words is one empty line."""
    lines = [line for line in utf8(text).split(b"\n") if line.strip()] or [b""]
    seen = {}
    for line in lines:
        seen[line] = seen.get(line, 0) + 1
    own = np.array([_line_features(line, seen[line]) for line in lines])
    edge = np.zeros((1, OWN_FEATURES))
    around = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), 1 - own[:, :1]])
    return around, np.array([max(1, len(line)) for line in lines], float)


class Chains:
    """Documents as rows of one padded grid, so that each step of a recursion runs over all of them."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.starts = starts[self.order]
        self.active = [int(np.searchsorted(-self.lengths, -step, side="left")) for step in range(int(self.lengths[0]) + 1)]

    def marginals(self, scores: np.ndarray, tie: float) -> tuple[np.ndarray, float]:
        """(log-odds of good for each line, expected number of equal neighbours); scores are log-odds by line."""

        def pass_on(odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(odds + tie, 0) - np.logaddexp(odds, tie)

        forward, backward = scores.copy(), np.zeros_like(scores)
        steps = int(self.lengths[0])
        for step in range(1, steps):
            at = self.starts[: self.active[step]] + step
            forward[at] += pass_on(forward[at - 1])
        equal = 0.0
        for step in range(steps - 2, -1, -1):
            at = self.starts[: self.active[step + 1]] + step
            after = scores[at + 1] + backward[at + 1]
            backward[at] = pass_on(after)
            same = np.logaddexp(forward[at] + after, 0) + tie
            equal += float(np.exp(same - np.logaddexp(same, np.logaddexp(forward[at], after))).sum())
        return forward + backward, equal


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, the bond between neighbours, and the final calibration."""

    weights: np.ndarray
    tie: float
    slope: float
    offset: float

    def document_odds(self, features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-odds of each document's length-weighted share of good lines."""
        good = _sigmoid(Chains(lengths).marginals(features @ self.weights, self.tie)[0])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        share = np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
        share = share.clip(1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def scores(self, features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.document_odds(features, sizes, lengths) + self.offset)


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with step sizes adapted to each coordinate (Adam)."""
    point, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(point)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        point += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return point


def fit_lines(features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, good: np.ndarray, rounds: int = 3) -> LineModel:
    """Fit on documents with ``lengths`` lines each and labels ``good`` (one per document)."""
    chains, document = Chains(lengths), np.repeat(np.arange(len(lengths)), lengths)
    labels = good[document].astype(float)
    neighbours = document[1:] == document[:-1]
    point = np.zeros(features.shape[1] + 1)
    for _ in range(rounds):
        equal = float((neighbours & (labels[1:] == labels[:-1])).sum())

        def gradient(point: np.ndarray) -> np.ndarray:
            odds, expected = chains.marginals(features @ point[:-1], point[-1])
            slope = np.append(features.T @ (labels - _sigmoid(odds)), equal - expected)
            return slope / len(lengths) - 1e-3 * point

        point = _ascend(gradient, point, 150, 0.1)
        odds, _ = chains.marginals(features @ point[:-1], 0.0)
        labels = np.where(good[document] == 1, 1.0, (odds > 1.5).astype(float))
    model = LineModel(point[:-1], float(point[-1]), 1.0, 0.0)
    odds = model.document_odds(features, sizes, lengths)

    def fit_gradient(line: np.ndarray) -> np.ndarray:
        missed = good - _sigmoid(line[0] * odds + line[1])
        return np.array([(missed * odds).mean(), missed.mean()]) - 1e-4 * line

    slope, offset = _ascend(fit_gradient, np.array([1.0, 0.0]), 400, 0.05)
    return LineModel(model.weights, model.tie, float(slope), float(offset))


def _stacked(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [text_features(text) for text in texts]
    return np.vstack([part[0] for part in parts]), np.concatenate([part[1] for part in parts]), np.array([len(part[1]) for part in parts])


def _packed_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not batch.empty:
            parts = [text_features(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"good": batch["good"], "features": [p[0].astype(np.float32).tobytes() for p in parts], "sizes": [p[1].tobytes() for p in parts]}
            )


def train_line_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on about ``most`` of the labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, quality``; contradictory labels of one id count as
    bad.  Without any usable label, every document scores one half.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = materialize(chosen, "training_labels")
    # Rows that repeat an id count once; shipping features, not texts, keeps the sample small.
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    sample = rows.mapInPandas(_packed_features, "good int, features binary, sizes binary").toPandas()
    if sample.empty:
        return LineModel(np.zeros(3 * OWN_FEATURES + 1), 0.0, 0.0, 0.0)
    sizes = [np.frombuffer(s) for s in sample["sizes"]]
    features = np.concatenate([np.frombuffer(f, np.float32) for f in sample["features"]]).reshape(-1, 3 * OWN_FEATURES + 1)
    return fit_lines(features.astype(float), np.concatenate(sizes), np.array([len(s) for s in sizes]), sample["good"].to_numpy())


def quality_score(text: Column, model: LineModel) -> Column:
    """Quality of each text from 0 to 1; null and empty texts score like one empty line."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.scores(*_stacked(texts.iloc[at : at + 500])) for at in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return F.pandas_udf(scores, "double")(text)


def good_documents(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns."""
    return docs.where(quality_score(F.col("text"), train_line_model(docs, labels)) >= min_score)
