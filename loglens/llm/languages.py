"""Languages of whole texts, also of texts in several languages.

A text is taken as a mixture: each of its words comes from one language, with the
likelihood of the word's letter trigrams there. Expectation-maximisation finds the share of
each language. Languages join the set that explains the text one by one, as long as the
likelihood grows by more than a penalty, so a few odd words make no second language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.folds import held_out

#: Runs of letters (and of the rare numerals that are not digits).
WORD = re.compile(r"[^\W\d_]+")
#: Words looked at together, so that memory does not grow with the text.
BLOCK = 1 << 14
#: Count that every trigram has in every language beforehand.
SMOOTHING = 0.5
#: Log-likelihood that a word loses at most in a wrong language, so that one word alone proves little.
LEAST = -8.0


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams around each letter as 63-bit numbers, and where each word's begin; a space stands around words."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    grams = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    letter = codes[1:-1] != 32
    return grams[letter], np.flatnonzero((codes[:-2] == 32)[letter])


@dataclass
class LanguageModel:
    """Sorted trigrams and their log-probability in each language, the last row for unknown ones (0: they tell nothing)."""

    languages: list[str]
    grams: np.ndarray
    logs: np.ndarray
    penalty: float

    def of_words(self, text: str) -> np.ndarray:
        """Log-likelihood of each word in each language, the best language of each word at 0."""
        words, parts = WORD.findall(text.lower()), []
        for start in range(0, len(words), BLOCK):
            grams, starts = trigrams(words[start:start + BLOCK])
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            likely = np.add.reduceat(self.logs[np.where(self.grams[at] == grams, at, len(self.grams))], starts, axis=0)
            parts.append(np.maximum(likely - likely.max(axis=1, keepdims=True), LEAST))
        return np.concatenate(parts)

    def shares(self, text: str | None) -> dict[str, float]:
        """Share of the words in each language of the set that explains the text; empty without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return {}
        words = self.of_words(text)
        total = words.sum(axis=0)
        chosen = [int(total.argmax())]
        best, share, penalty = total[chosen[0]], np.ones(1), self.penalty * np.log(1 + len(words))
        while len(chosen) < len(self.languages):
            # No mixture explains a word better than the best one of its parts.
            most = np.maximum(words, words[:, chosen].max(axis=1, keepdims=True)).sum(axis=0) - best
            tries = [(*mixture(words[:, [*chosen, k]]), k) for k in np.flatnonzero(most > penalty) if k not in chosen]
            found = max(tries, key=lambda t: t[0], default=None)
            if found is None or found[0] - best <= penalty:
                break
            best, share, k = found
            chosen.append(int(k))
        return {self.languages[k]: float(s) for k, s in zip(chosen, share)}


def mixture(words: np.ndarray, steps: int = 50) -> tuple[float, np.ndarray]:
    """(log-likelihood, shares) of the best mixture, by expectation-maximisation."""
    likely = np.exp(words)
    share = np.full(words.shape[1], 1 / words.shape[1])
    for _ in range(steps):
        each = likely * share
        now = (each / each.sum(axis=1, keepdims=True)).mean(axis=0)
        moved, share = np.abs(now - share).max(), now
        if moved < 1e-4:
            break
    return float(np.log(likely @ share).sum()), share


def _counted(batches):
    """Trigrams of (lang, text) rows as (lang, gram, n)."""
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = WORD.findall((text or "").lower())
            for start in range(0, len(words), BLOCK):
                grams, n = np.unique(trigrams(words[start:start + BLOCK])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def fit_languages(docs: DataFrame, parts: int = 3, part: int = 1, rows: int = 2_000, penalty: float = 4.0) -> LanguageModel:
    """Learn from about ``rows`` texts of each non-null ``lang``, none from the held-out part.

    The texts are chosen by a hash of their id; rows without an id are not learned from.
    Trigrams seen once are left out. Without any language every text is undetermined.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), parts, part))
    known = known.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
                         (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0 ** 53).alias("place"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    # The model has a column for each language, so one row for each is little to send.
    sample = known.join(F.broadcast(sizes), "lang").where(F.col("place") * F.col("size") < rows)
    counted = sample.select("lang", "text").mapInArrow(_counted, "lang string, gram bigint, n bigint")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    grams, at = np.unique(table["gram"].to_numpy(), return_inverse=True)
    counts = np.full((len(grams), len(languages)), SMOOTHING)
    counts[at, np.searchsorted(languages, table["lang"].to_pylist()) if languages else at] += table["n"].to_numpy()
    logs = np.log(counts / counts.sum(axis=0)) if len(grams) else counts
    return LanguageModel(languages, grams, np.vstack([logs, np.zeros((1, len(languages)))]), penalty)


def language_column(text: Column, model: LanguageModel) -> Column:
    """(lang, score, shares) of a text column: the language with most words, its share, and all shares.

    Null texts and texts without a letter have the language ``und`` and score 0.
    """
    shares_type = pa.map_(pa.string(), pa.float64())

    @F.arrow_udf("struct<lang:string,score:double,shares:map<string,double>>")
    def found(texts: pa.Array) -> pa.Array:
        shares = [model.shares(t.as_py()) for t in texts]
        top = [max(s.items(), key=lambda x: x[1]) if s else ("und", 0.0) for s in shares]
        return pa.StructArray.from_arrays([
            pa.array([t[0] for t in top], pa.string()), pa.array([min(1.0, t[1]) for t in top], pa.float64()),
            pa.array([list(s.items()) for s in shares], shares_type)], ["lang", "score", "shares"])

    return found(text.cast("string"))
