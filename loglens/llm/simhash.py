"""SimHash fingerprints of word shingles and the near-duplicate classes they form.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their 8 bytes. The inverted index therefore has one posting for
every choice of that many byte positions and their values: two fingerprints meet in
a posting exactly when their tally of shared positional bytes reaches the minimum.
Only those pairs are verified bit by bit, each once. With three differing bits a posting fixes
40 of 64 bits, so it holds 2**24 different fingerprints at the very most, however
many documents there are; copies share one fingerprint and enter the index once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected, forest
from loglens.session import checkpoint_root

#: Shingles hashed and counted at a time, so that memory does not grow with the text.
BLOCK = 1 << 15
#: Postings larger than this look up every fingerprint's possible neighbours instead of comparing all members.
DENSE = 4096
#: Verified links held before they are reduced to a forest.
HELD = 1 << 20


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of the text's lower-cased (A-Z) word shingles, repeats included.

    Words are separated by ASCII white space. Fewer words than ``shingle`` form one
    shingle; without words (null and empty texts too) the fingerprint is 0. A bit is
    set if it is set in more than half of the XXH64 hashes (seed 42) of the shingles.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    width = min(shingle, len(words))
    starts, ends, total = [0, *ends][: len(words) - width + 1], ends[width - 1:], np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), BLOCK):
        h = np.array([digest(line[i:j - 1], 42) for i, j in zip(starts[k:k + BLOCK], ends[k:k + BLOCK])], ">u8")
        total += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes(), "big")


def fingerprint_column(text, shingle: int = 3):
    """The fingerprint of a text column as a signed bigint."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of(text.cast("binary"))


def postings(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row for each fingerprint and choice of ``8 - max_bits`` byte positions: (positions, bytes, print)."""
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(range(8), 8 - max_bits)]
    signed = F.array(*[F.lit(m - (m >> 63 << 64)) for m in masks])
    shared = F.transform(signed, lambda m: m.bitwiseAND(F.col("print")))
    return prints.select("print", F.posexplode(shared).alias("positions", "bytes"))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints at most ``max_bits`` apart, enough to connect their classes.

    ``prints`` has one row (print) for each different fingerprint.
    """

    def per_task(batches):
        rest = None
        for batch in batches:
            cols = [batch.column(k).to_numpy() for k in range(3)]
            if rest is not None:
                cols = [np.concatenate(x) for x in zip(rest, cols)]
            fresh = np.flatnonzero((np.diff(cols[0]) != 0) | (np.diff(cols[1]) != 0)) + 1
            last = fresh[-1] if len(fresh) else 0
            rest = [c[last:] for c in cols]
            if last:
                yield from _out(_within(*(c[:last] for c in cols), max_bits))
        if rest is not None:
            yield from _out(_within(*rest, max_bits))

    keys = ["positions", "bytes"]
    found = postings(prints, max_bits).select(*keys, "print").repartition(*keys).sortWithinPartitions(*keys, "print")
    return found.mapInArrow(per_task, "a bigint, b bigint")


def _out(found):
    a, b = found
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _within(positions, shared, prints, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links inside sorted postings, reduced to a forest."""
    edges = np.flatnonzero(np.r_[True, (np.diff(positions) != 0) | (np.diff(shared) != 0), True])
    sizes = np.diff(edges)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def keep(a, b):
        held.append((a, b))
        if sum(len(x) for x, _ in held) > HELD:
            held[:] = [forest(*(np.concatenate(x) for x in zip(*held)))]

    for k in np.flatnonzero(sizes > DENSE):
        part = slice(edges[k], edges[k + 1])
        for i, j in _neighbours(prints[part], int(shared[edges[k]]), positions[edges[k]], max_bits):
            keep(prints[part][i], prints[part][j])
    end = np.repeat(np.where(sizes > DENSE, edges[:-1], edges[1:]), sizes)
    left, step, posting = np.arange(len(prints)), 1, _first_posting(8 - max_bits)
    while len(left := left[left + step < end[left]]):
        differing = prints[left] ^ prints[left + step]
        shared_bytes = np.packbits(differing.view(np.uint8).reshape(-1, 8) == 0, axis=1, bitorder="little")[:, 0]
        here = posting[shared_bytes] == positions[left]
        near = left[here][np.bitwise_count(differing[here].view(np.uint64)) <= max_bits]
        if len(near):
            keep(prints[near], prints[near + step])
        step += 1
    return forest(*(np.concatenate(x) for x in zip(*held))) if held else (prints[:0], prints[:0])


def _first_posting(least: int) -> np.ndarray:
    """For each set of byte positions that a pair shares (as bits), the posting in which it is verified.

    It is the one of the first ``least`` positions; -1 where the tally is below ``least``.
    """
    place = {chosen: k for k, chosen in enumerate(combinations(range(8), least))}
    shared = ([p for p in range(8) if bits >> p & 1] for bits in range(256))
    return np.array([place.get(tuple(s[:least]), -1) for s in shared])


def _neighbours(prints: np.ndarray, shared: int, chosen: int, max_bits: int):
    """Index pairs of sorted fingerprints at most ``max_bits`` apart, found by flipping the bits a posting leaves free."""
    fixed = list(combinations(range(8), 8 - max_bits))[chosen]
    free = [8 * p + k for p in range(8) if p not in fixed for k in range(8)]
    for n in range(1, max_bits + 1):
        for bits in combinations(free, n):
            flip = sum(1 << b for b in bits)
            other = prints ^ np.int64(flip - (flip >> 63 << 64))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            i = np.flatnonzero((prints[at] == other) & (other > prints))
            if len(i):
                yield i, at[i]


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_key) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``max_bits`` apart; ``fingerprint`` is 16 hex digits, ``text_key`` the text's XXH64.
    Texts without words, null ones too, share fingerprint 0. Repeated rows stay
    repeated. Rows without an id link others like any row; a class in which no row has
    an id has a null ``component_id``. Other columns of ``docs`` are not read, so their
    names cannot clash.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text").cast("string")
    marked = docs.select(F.col("doc_id").cast("bigint").alias("id"), fingerprint_column(text, shingle).alias("print"),
                         F.xxhash64(text).alias("text_key")).checkpoint()
    prints = marked.groupBy("print").agg(F.min("id").alias("id"))
    classes = connected(links(prints, max_bits))
    members = prints.join(classes, prints.print == classes.node, "left").select("print", "id", F.coalesce("component", "print").alias("class"))
    smallest = members.groupBy("class").agg(F.min("id").alias("component_id"))
    labelled = members.join(smallest, "class").select("print", "component_id").checkpoint()
    return marked.join(labelled, "print", "left").select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias(
        "fingerprint"), "component_id", "text_key")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row left of each near-duplicate class, the one with the smallest id; all columns are kept.

    Rows without an id stay only where no row of their class has one, and then one of
    them for each fingerprint.
    """
    classes = near_duplicates(docs, shingle, max_bits)
    group = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    kept = classes.groupBy(group.alias("group")).agg(first.alias("first")).select(
        F.coalesce("first.doc_id", F.lit(0)).alias("kept_id"), "first.no_id", F.col("first.text_key").alias("kept_key"))
    keys = ["kept_id", "no_id", "kept_key"]
    marked = docs.withColumns({"kept_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), "no_id": F.col("doc_id").isNull(),
                               "kept_key": F.xxhash64(F.col("text").cast("string"))})
    return marked.join(kept, keys, "left_semi").dropDuplicates(keys).select(docs.columns)
