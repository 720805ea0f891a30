"""Quality of whole texts, learned from trusted good texts and unlabelled web text.

No bad examples are needed. The unlabelled texts are a mixture of good and bad ones;
with the share of good ones (the class prior) estimated from the data, the risk of
the bad class is the unlabelled risk minus the good texts' part of it. That
difference must not become negative: where it would, the step goes the other way,
which keeps a flexible model from fitting noise.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.folds import held_out, labelled_sample, sample_texts

#: Character classes whose neighbourhoods describe a text's form: one string each, all other ASCII characters, and other letters.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"()-"]
KINDS = len(CLASSES) + 2
#: Bytes looked at together, so that memory does not grow with the text.
BLOCK = 1 << 20


def _kinds() -> np.ndarray:
    kinds = np.full(256, KINDS - 1, np.uint8)
    kinds[:128] = KINDS - 2
    for k, chars in enumerate(CLASSES):
        kinds[list(chars.encode())] = k
    return kinds


def profile(text: bytes | None) -> np.ndarray:
    """Features of a text's form: shares of neighbouring character classes, repetition, word lengths, size."""
    text, kinds = text or b"", _kinds()
    pairs = np.zeros(KINDS * KINDS)
    for k in range(0, len(text), BLOCK):
        kind = kinds[np.frombuffer(text[k:k + BLOCK + 1], np.uint8)].astype(np.intp)
        pairs += np.bincount(kind[:-1] * KINDS + kind[1:], minlength=KINDS * KINDS)
    words, lines = text.split(), text.split(b"\n")
    n, packed = max(1, len(words)), len(zstandard.ZstdCompressor(level=1).compress(text))
    rest = [sum(map(eq, words, words[1:])) / n, len(set(words)) / n, len(set(lines)) / len(lines), packed / max(64, len(text)),
            len(text) / n / 10, np.log1p(len(words)) / 10, float(not words)]
    return np.concatenate([np.sqrt(pairs / max(1, len(text))), rest])


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 800, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic model by Adam: good against mixed texts, or under the non-negative unbiased risk if a prior is given."""
    w = np.zeros(good.shape[1] + 1)
    good, mixed = (np.hstack([x, np.ones((len(x), 1))]) for x in (good, mixed))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zg, zm = np.clip(good @ w, -30, 30), np.clip(mixed @ w, -30, 30)
        pg, pm = 1 / (1 + np.exp(-zg)), 1 / (1 + np.exp(-zm))
        as_good, good_as_bad, mixed_as_bad = ((pg - 1) @ good / len(good), pg @ good / len(good), pm @ mixed / len(mixed))
        if prior is None:
            slope = as_good + mixed_as_bad
        else:
            bad_risk = np.logaddexp(0, zm).mean() - prior * np.logaddexp(0, zg).mean()
            bad = mixed_as_bad - prior * good_as_bad
            slope = prior * as_good + bad if bad_risk >= 0 else -bad
        slope = slope + decay * np.r_[w[:-1], 0]
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w -= 0.03 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimated_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the mixed ones, from scores that rank good texts higher.

    Above any threshold the mixed texts hold at least the prior's share of the good
    ones; the tightest such bound over thresholds that keep a fair part of the good
    texts is the estimate.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.7, 69))
    share = [(mixed >= c).mean() / (good >= c).mean() for c in cuts]
    return float(np.clip(min(share), 0.05, 0.98))


def fit_quality(docs: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1, rows: int = 8_000) -> QualityModel:
    """Learn from at most ``rows`` trusted good texts and ``rows`` unlabelled ones, none from the held-out part.

    Of the labels only the good ones are used. Without any good text every score is 0.5.
    """
    good = labelled_sample(docs, labels.where("quality = 1"), "quality", parts, part, rows)
    free = docs.where(~held_out(F.col("doc_id"), parts, part)).select("doc_id", F.lit(0).alias("label"))
    features, width = {}, len(profile(b""))
    for name, sample in (("good", good), ("mixed", sample_texts(docs, free, rows))):
        found = sample.select(profile_column(F.col("text")).alias("features")).toPandas()["features"]
        features[name] = np.array(found.tolist()).reshape(len(found), width)
    good, mixed = features["good"], features["mixed"]
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 0.5)
    centre, scale = mixed.mean(axis=0), mixed.std(axis=0) + 0.01
    good, mixed = (np.clip((x - centre) / scale, -8, 8) for x in (good, mixed))
    w, b = _fit(good, mixed, None)
    prior = estimated_prior(good @ w + b, mixed @ w + b)
    w, b = _fit(good, mixed, prior)
    return QualityModel(centre, scale, w, b, prior)


def profile_column(text):
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([profile(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

    return features(text.cast("binary"))


def quality_column(text, model: QualityModel):
    """Score of a text column from 0 to 1; null texts count as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(model.score(profile(t.as_py()))) for t in texts], pa.float64())

    return score(text.cast("string").cast("binary"))
