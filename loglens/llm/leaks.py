"""Benchmark passages inside training texts, found even when some of their words were replaced.

Spaced seeds: a mask looks at some token positions of a window and ignores the
others, so a replaced word under an ignored position does not disturb its hash. The
two masks below are enough to hit every stretch of 13 tokens with up to two replaced
ones. Seeds of the texts are joined with seeds of the benchmark, and the tokens
around each hit are compared position by position.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

#: Positions that each mask compares.
MASKS = [(0, 1, 3, 5, 6, 7), (0, 1, 2, 6, 7, 9)]
#: Tokens of a stretch that is compared, and how many of them must be equal.
STRETCH, EQUAL = 13, 11
#: Tokens kept around a seed: every stretch that covers it.
SHORT = min(max(m) for m in MASKS) + 1
AROUND = 2 * STRETCH - SHORT
#: Size in bits of the filter that keeps seeds absent from the benchmark out of the join; it never grows.
FILTER_BITS = 24
#: Tokens hashed together, so that memory does not grow with the text.
BLOCK = 1 << 16
#: For ASCII texts: letters in lower case, digits as they are, anything else a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c < 128 and chr(c).isalnum() else 32 for c in range(256))
#: Scripts that are written without spaces (Thai, Lao, Burmese, Khmer, kana and Han); each of their characters is a token.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
TOKEN = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")


def tokens_of(text: bytes) -> list[bytes]:
    """Runs of letters and digits in lower case; any other character, of any script, only separates them."""
    if text.isascii():
        return text.translate(FOLD).split()
    return [token.encode() for token in TOKEN.findall(text.decode("utf-8", "replace").lower())]


def seeds(text: bytes | None, edge: int):
    """(seeds, tokens around each) of a text, block by block; ``edge`` stands for tokens beyond its ends."""
    words = tokens_of(text or b"")
    before = STRETCH - SHORT
    tokens = np.fromiter(map(crc32, words), np.uint32, len(words))
    tokens = np.concatenate([np.full(before, edge, np.uint32), tokens, np.full(STRETCH, edge, np.uint32)])
    for start in range(0, len(words) - SHORT + 1, BLOCK):
        part = tokens[start:start + BLOCK + AROUND].astype(np.uint64)
        n = min(BLOCK, len(words) - SHORT + 1 - start)
        near = np.lib.stride_tricks.sliding_window_view(tokens[start:start + n + AROUND - 1], AROUND)
        for k, mask in enumerate(MASKS):
            seed = np.full(n, k + 1, np.uint64)
            for p in mask:
                seed = (seed ^ part[before + p:before + p + n]) * np.uint64(0x9E3779B97F4A7C15)
                seed ^= seed >> np.uint64(29)
            yield seed, near


def _rows(edge: int, present: np.ndarray | None):
    """Task that turns (id, key, text) rows into (seed, id, key, near) rows, without seeds that the filter excludes."""

    def per_task(batches):
        for batch in batches:
            ids, keys, texts = batch.columns
            for at in range(len(batch)):
                for seed, near in seeds(texts[at].as_py(), edge):
                    if present is not None:
                        seen = np.ones(len(seed), bool)
                        for shift in (64 - FILTER_BITS, 32 - FILTER_BITS):
                            slot = (seed >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
                            seen &= (present[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                        seed, near = seed[seen], near[seen]
                    if len(seed):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(seed.view(np.int64)), ids.take(pa.array([at] * len(seed))),
                            keys.take(pa.array([at] * len(seed))), pa.array([row.tobytes() for row in near], pa.binary())],
                            ["seed", "id", "key", "near"])

    return per_task


def _seeds_of(rows: DataFrame, id_col: str, edge: int, present: np.ndarray | None = None) -> DataFrame:
    text = F.col("text").cast("string")
    return rows.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("key"), text.cast("binary").alias(
        "text")).mapInArrow(_rows(edge, present), "seed bigint, id bigint, key bigint, near binary")


def _filter(known: DataFrame) -> np.ndarray:
    """Bits set for the seeds of the benchmark: at most 2**FILTER_BITS of them reach the driver, whatever its size."""
    slots = F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
                      for s in (64 - FILTER_BITS, 32 - FILTER_BITS)])
    chunks = known.select(F.explode(slots).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    present = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for chunk in chunks:
        bits = np.frombuffer(bytes(chunk.bits), np.uint8)
        present[(chunk.chunk - 1) * len(bits):][:len(bits)] = bits
    return present


@F.arrow_udf(IntegerType())
def _equal(a: pa.Array, b: pa.Array) -> pa.Array:
    """The most equal tokens in any stretch around a hit."""
    a, b = (np.array([np.frombuffer(x, np.uint32) for x in side.to_pylist()]).reshape(-1, AROUND) for side in (a, b))
    total = np.cumsum(np.pad(a == b, ((0, 0), (1, 0))), axis=1)
    return pa.array((total[:, STRETCH:] - total[:, :-STRETCH]).max(axis=1, initial=0).astype(np.int32))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, equal_words) for each document and benchmark item that share a passage.

    They share one if 13 tokens in a row are equal but for at most two; case and
    punctuation do not count, and in scripts without spaces each character is a token. ``equal_words`` is the best such count (11 to 13)
    and ``text_key`` the XXH64 of the text, which also names rows without an id.
    Repeated rows give one result. Tokens missing at either end of a text count as
    differing, so null texts and texts or items under 11 tokens never match. Other
    columns are not read.
    """
    known = _seeds_of(benchmark, "item_id", 1).select("seed", F.col("id").alias("item_id"), F.col("near").alias("item_near"))
    found = _seeds_of(docs, "doc_id", 0, _filter(known)).join(known.distinct(), "seed")
    return found.withColumn("equal_words", _equal("near", "item_near")).where(F.col("equal_words") >= EQUAL).groupBy(
        F.col("id").alias("doc_id"), F.col("key").alias("text_key"), "item_id").agg(F.max("equal_words").alias("equal_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("text_key").alias("leaked_text")).distinct()
    return docs.join(leaks, F.xxhash64(docs.text.cast("string")) == leaks.leaked_text, "left_anti")
