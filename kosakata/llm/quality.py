"""Quality classifier: a linear support vector machine on naive-Bayes features.

Features are indicators of n-grams: single words, and runs of one to three word
shapes (case, digits, punctuation, whether the word repeats the one before). Each is
scaled by the log ratio of its smoothed counts in the two classes, and a hinge-loss
model is fitted by dual coordinate descent (Wang and Manning, "Baselines and Bigrams",
ACL 2012; Hsieh et al., "A Dual Coordinate Descent Method", ICML 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosakata.llm.texts import map_texts

FEATURES = 1 << 18
SAMPLE_ROWS = 8_000
CACHED_WORDS = 400_000
#: Case of letters, digits and white space kept apart; each punctuation mark stands for itself.
SHAPES = bytes(
    0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else b
    for b in range(256)
)
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_shape(word: bytes) -> bytes:
    """The word's classes of characters with repeats removed: ``Word!!`` gives ``Aa!``."""
    classes = word.translate(SHAPES)
    return bytes(c for i, c in enumerate(classes) if not i or c != classes[i - 1])


class NgramIndicators:
    """Numbers of the distinct n-grams of a text, hashed into FEATURES."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int]] = {}

    def _learn(self, word: bytes) -> tuple[int, int]:
        codes = xxhash.xxh3_64_intdigest(word.lower()), xxhash.xxh3_64_intdigest(word_shape(word), 1)
        self.known[word] = codes
        return codes

    def __call__(self, text: bytes) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = text.split()
        if not words:
            return np.zeros(0, np.int64)
        known = self.known
        codes = np.array([known.get(w) or self._learn(w) for w in words], np.uint64)
        word, shape = codes[:, 0], codes[:, 1].copy()
        shape[1:] += (word[1:] == word[:-1]).astype(np.uint64)
        grams = [word, shape * MIX[0]]
        grams.append(grams[1][:-1] * MIX[1] + shape[1:])
        grams.append(grams[2][:-1] * MIX[2] + shape[2:])
        return np.unique((np.concatenate(grams) * MIX[0]) >> np.uint64(64 - 18)).astype(np.int64)


@dataclass
class QualityModel:
    """``weights`` per feature, then a logistic curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        if not len(features):
            return self.bias
        return float(self.weights[features].sum()) / np.sqrt(len(features)) + self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def _log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for features, label in zip(rows, good):
        counts[int(label)][features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def _descend(rows: list[np.ndarray], good: np.ndarray, cost: float, rounds: int) -> QualityModel:
    """Dual coordinate descent for the hinge loss; both classes weigh the same in sum."""
    ratios = _log_count_ratios(rows, good)
    scaled = [ratios[f] / np.sqrt(max(1, len(f))) for f in rows]
    norms = np.array([x @ x + 1 for x in scaled])
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(rows) / (2 * np.where(good, max(1, good.sum()), max(1, (~good).sum())))
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * scaled[i]
                bias += step
                alpha[i] = new
    return QualityModel(weights * ratios, bias)


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of best likelihood (Newton's method, smoothed targets)."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fit on feature lists and labels; every fifth row is left out once to calibrate the probabilities.

    With no labels of one class the score is the share of good rows, 0.5 without any.
    """
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(rows)) % 5 == 0
    trial = _descend([r for r, a in zip(rows, aside) if not a], good[~aside], cost, rounds)
    margins = np.array([trial.margin(r) for r, a in zip(rows, aside) if a])
    model = _descend(rows, good, cost, rounds)
    model.slope, model.offset = _calibrate(margins, good[aside])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text", id_col: str = "doc_id",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the classifier on labelled documents.

    ``labels`` has the id and a label (1: good); ``usable`` says which of its rows may
    be learnt from. At most ``sample_rows`` of them, drawn by a hash of the id, are used.
    """
    chosen = (
        labels.where(usable & F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .select(id_col, F.col(label).alias("good_label"))
        .orderBy(F.xxhash64(F.col(id_col)), F.col(id_col))
        .limit(sample_rows)
    )

    def make():
        indicators = NgramIndicators()
        return lambda texts: [pa.array([indicators(t).astype("<i4").tobytes() for t in texts], pa.binary())]

    sample = docs.select(id_col, text).join(F.broadcast(chosen), id_col)
    rows = map_texts(sample, "features binary", make, text, [id_col, "good_label"]).collect()
    rows.sort(key=lambda r: xxhash.xxh3_64_intdigest(str(r[0])))
    return fit([np.frombuffer(r.features, "<i4") for r in rows], np.array([r.good_label == 1 for r in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that the text is good; a null text is scored as an empty one."""

    def make():
        indicators = NgramIndicators()
        return lambda texts: [pa.array([model.score(indicators(t)) for t in texts], pa.float64())]

    return map_texts(docs, "score double", make, text, keep)
