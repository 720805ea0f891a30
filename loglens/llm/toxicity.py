"""Toxicity of whole texts, scored after disguised words are restored.

Writers hide insults by look-alike characters (``1d10t``), spacing (``i d i o t``)
and repetition (``idiooot``). Each disguised word is a noisy reading of a plain one:
every character stands for itself or for the letters it looks like, a run of equal
letters for one or two of them, and a gap between single letters for nothing or a
word break. The most likely reading of this lattice under a character trigram model
is found by Viterbi decoding. Restored words are then looked up among telling terms:
words, or word beginnings that stand for all endings. Terms and character model are
learned from all labelled texts.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.folds import labelled_texts
from loglens.session import work_path

#: Letters that a character can stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "il", "|": "il", "+": "t", "(": "c"}
SYMBOLS = "@$!|+("
ALPHABET = " abcdefghijklmnopqrstuvwxyz"
WORDS = re.compile(rf"[\w{re.escape(SYMBOLS)}]+")
SPACED = re.compile(rf"(?<!\w)[\w{re.escape(SYMBOLS)}](?:[ .,*_-]{{1,2}}[\w{re.escape(SYMBOLS)}]){{2,}}(?!\w)")
#: Look-alikes of one another fall together here, so a reading can be a known word only if their skeletons are equal.
SKELETON = str.maketrans({**{k: v[0] for k, v in LOOKALIKES.items()}, "l": "i"})
REPEATED = re.compile(r"(.)\1+")
#: Lengths of the word beginnings that can be terms; they end in ``*``.
STEMS = (4, 5, 6)
#: Restored words remembered by one task.
REMEMBERED = 1 << 18


def terms_of(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in STEMS if len(word) > k)]


def starts_of(word):
    """The same beginnings of a word column, null where the word is too short."""
    return F.array(*(F.when(F.length(word) > k, F.concat(F.substr(word, F.lit(1), F.lit(k)), F.lit("*"))) for k in STEMS))


def skeleton(word: str) -> str:
    return REPEATED.sub(r"\1", word.translate(SKELETON))


@dataclass
class ToxicityModel:
    """Evidence of each term, a line from summed evidence to log-odds, and letter trigram counts (other letters: ``?``)."""

    terms: dict[str, float]
    line: tuple[float, float]
    trigrams: dict[str, int]
    skeletons: frozenset[str] = frozenset()
    longest: int = 0
    pairs: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.skeletons = frozenset(skeleton(t.rstrip("*")) for t in self.terms)
        self.longest = max(map(len, self.skeletons), default=0)
        for gram, n in self.trigrams.items():
            self.pairs[gram[:2]] = self.pairs.get(gram[:2], 0) + n

    def log_p(self, before: str, letter: str) -> float:
        return math.log((self.trigrams.get(before + letter, 0) + 0.05) / (self.pairs.get(before, 0) + 0.05 * 28))

    def restore(self, noisy: str) -> str:
        """The most likely plain reading of a disguised word or of spaced single letters."""
        # Each reading is a chain of (reading before, letters), so the work follows the length.
        best: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
        for char, run in groupby(noisy):
            if char == " ":
                options = [" ", ""]
            else:
                letters = [*LOOKALIKES.get(char, ""), *([char] if char.isalpha() else [])] or [char]
                options = letters + [letter * 2 for letter in letters if len(list(run)) > 1]
            following: dict[str, tuple[float, tuple | None]] = {}
            for before, (score, chain) in best.items():
                for option in options:
                    now, total = before, score
                    for letter in option:
                        letter = letter if letter in ALPHABET else "?"
                        total += self.log_p(now, letter)
                        now = now[1] + letter
                    if now not in following or total > following[now][0]:
                        following[now] = (total, (chain, option))
            best = following
        last = max(best, key=lambda before: best[before][0] + self.log_p(before, " "))
        chain, letters = best[last][1], []
        while chain:
            chain, option = chain
            letters.append(option)
        return "".join(reversed(letters))

    def known(self, word: str) -> str | None:
        """The word's strongest term."""
        return max((t for t in terms_of(word) if t in self.terms), key=self.terms.get, default=None)

    def can_be_known(self, noisy: str) -> bool:
        flat = skeleton(noisy)
        return any(flat[:k] in self.skeletons for k in range(2, min(len(flat), self.longest) + 1))

    def found(self, text: str, memory: dict[str, tuple[str, str] | None]) -> dict[str, str]:
        """Restored words with a term, and that term; ``memory`` keeps the findings for words seen before."""
        text, found = text.lower(), {}
        for word in set(WORDS.findall(text)):
            if word not in memory:
                if len(memory) >= REMEMBERED:
                    memory.clear()
                plain, memory[word] = word.strip(SYMBOLS + "_"), None
                readings = (w if w == plain and w.isalpha() and self.known(w) else self.restore(w) for w in dict.fromkeys(
                    (plain, word)) if self.known(w) or (not w.isalpha() or REPEATED.search(w)) and self.can_be_known(w))
                memory[word] = next(((w, self.known(w)) for w in readings if self.known(w)), None)
            if memory[word]:
                found.update([memory[word]])
        for spaced in SPACED.findall(text):
            letters = re.sub(r"[ .,*_-]+", "", spaced)
            flat = skeleton(letters)
            if any(s in flat for s in self.skeletons):
                found.update((w, self.known(w)) for w in self.restore(" ".join(letters)).split() if self.known(w))
        return found

    def score(self, text: str | None, memory: dict) -> float:
        evidence = sum(sorted(self.terms[t] for t in self.found(text or "", memory).values()))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.line[0] + self.line[1] * evidence))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, parts: int = 4, part: int = 2, least: float = 0.5) -> ToxicityModel:
    """Learn the terms and the character model from every labelled text outside the held-out part.

    A term counts if the chance that a text with it is toxic is surely above ``least``. Exact copies
    of a text count once. Without toxic examples every text gets the same low score. The driver
    receives the terms, the trigram counts and how many texts have which evidence, but no texts.
    """
    spark = docs.sparkSession
    path = work_path(spark, "labelled-words")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    labelled_texts(docs, labels, "toxic", parts, part).select(
        F.monotonically_increasing_id().alias("row"), "label", words.alias("words")).write.parquet(path)
    texts = spark.read.parquet(path)
    size, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    of_words = texts.select("row", "label", F.explode("words").alias("word")).where("word <> ''")
    words = of_words.groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("n")).checkpoint()
    plain = F.concat(F.lit("  "), F.regexp_replace("word", "[^a-z]", "?"), F.lit(" "))
    grams = words.select("n", F.explode(F.transform(F.sequence(F.lit(1), F.length(plain) - 2), lambda i: F.substr(plain, i, F.lit(3)))).alias("gram"))
    trigrams = {r.gram: r.n for r in grams.groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    # A beginning is judged by how many different words it starts are toxic, so one frequent word does not speak for others.
    stems = words.select((2 * F.col("bad") > F.col("n")).cast("int").alias("bad"), F.explode(starts_of(F.col("word"))).alias("term"))
    stems = stems.where("term is not null").groupBy("term").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    counts = words.withColumnRenamed("word", "term").select("term", "bad", "n").union(stems.select("term", "bad", "n"))
    count = {r.term: (r.bad, r.n) for r in counts.where("bad >= 3 and 2 * bad > n").collect() if sure(r.bad, r.n) > least}
    # The evidence of each text in hundredths, as if its own label had not been seen when the terms were counted.
    unseen = spark.createDataFrame([(t, *(round(100 * evidence(bad - label, n - 1)) for label in (0, 1))) for t, (bad, n) in count.items()],
                                   "term string, clean bigint, toxic bigint")
    terms = F.explode(F.concat(F.array("word"), starts_of(F.col("word")))).alias("term")
    known = words.select("word", terms).join(F.broadcast(unseen), "term").groupBy("word").agg(F.max("clean").alias("clean"), F.max("toxic").alias("toxic"))
    of_texts = of_words.join(F.broadcast(known), "word").groupBy("row", "label").agg(
        F.sum(F.when(F.col("label") == 1, F.col("toxic")).otherwise(F.col("clean"))).alias("evidence"))
    points = [(r.evidence / 100, r.label, r.n) for r in of_texts.groupBy("evidence", "label").agg(F.count("*").alias("n")).orderBy("evidence", "label").collect()]
    bad, good = (sum(n for _, label, n in points if label == k) for k in (1, 0))
    points += [(0.0, 1, toxic - bad), (0.0, 0, size - toxic - good)]
    return ToxicityModel({t: evidence(*c) for t, c in count.items()}, fitted_line(np.array(points)), trigrams)


def evidence(hits: int, n: int) -> float:
    """Log-odds of the share surely reached, 0 at least."""
    p = sure(min(hits, n), n) if n > 0 else 0.0
    return max(0.0, math.log(p / (1 - p))) if 0 < p < 1 else 0.0


def fitted_line(points: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic model of (value, label, weight) rows, by Newton's method with a weak prior."""
    x, y, weight = np.c_[np.ones(len(points)), points[:, 0]], points[:, 1], points[:, 2]
    line, prior = np.array([-3.0, 1.0]), 0.1
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (p - y)) + prior * (line - [-3.0, 1.0])
        line = line - np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + prior * np.eye(2), slope), -1, 1)
    return float(line[0]), max(0.0, float(line[1]))


def sure(hits: int, n: int, z: float = 1.64) -> float:
    """Lower bound of a share seen as ``hits`` of ``n`` (Wilson), so that rare terms count less."""
    p = hits / n
    return (p + z * z / 2 / n - z * math.sqrt(p * (1 - p) / n + z * z / 4 / n / n)) / (1 + z * z / n)


def toxicity_column(text, model: ToxicityModel):
    """Score of a text column from 0 to 1; null and empty texts get the score of a text without known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        memory: dict[str, tuple[str, str] | None] = {}
        return pa.array([model.score(t.as_py(), memory) for t in texts], pa.float64())

    return score(text.cast("string"))
