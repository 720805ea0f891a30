"""How much a text resembles trusted texts: the cross-entropy difference of two language models.

Both models predict a byte from the bytes before it, share the vocabulary of 256
bytes, and are built alike: counts of byte sequences of all lengths up to ``order``,
each length smoothed by the next shorter one. The target model counts all trusted texts,
the background model all texts, scaled to the target's size so that both are smoothed
equally. A text scores the mean difference of their losses per byte: negative if the
target model predicts it better.

The counts are a table that grows with the corpus. Texts are dealt to blocks of about
``BLOCK`` bytes; each block joins its distinct sequences, not its texts, to that table,
so a sequence that every text has costs one row per block.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

#: Bytes of text in a block, and the most sequences of one text held at a time.
BLOCK = 1 << 22
#: Weight of the next shorter context in the smoothing.
SHORTER = 2.0


def sequences(text: bytes, order: int):
    """The ``order`` bytes that end at each byte of ``text`` as numbers, in parts; line ends stand before the text."""
    padded = b"\n" * (order - 1) + text
    for start in range(0, len(text), BLOCK):
        data = np.frombuffer(padded[start:start + BLOCK + order - 1], np.uint8)
        found = np.zeros(len(data) - order + 1, np.int64)
        for k in range(order):
            found = found << 8 | data[k:k + len(found)]
        yield found


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(order: int):
    def count(texts: pa.Table, trusted: pa.Table) -> pa.Table:
        known, held, size = set(trusted["known_id"].to_pylist()), [], 0
        done = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)

        def merged():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return _tally(np.concatenate([done[0], keys >> 1]), np.concatenate([done[1], np.stack([n * (keys & 1), n], 1)]))

        for doc_id, text in zip(texts["id"], texts["text"]):
            good = int(doc_id.as_py() in known)
            for part in sequences(text.as_py(), order):
                held.append(part << 1 | good)
                size += len(part)
                if size > 2 * BLOCK:
                    done, held, size = merged(), [], 0
        if held:
            done = merged()
        block = (texts if len(texts) else trusted)["block"][0].as_py()
        return pa.table({"block": pa.array(np.full(len(done[0]), block)), "seq": pa.array(done[0]),
                         "target": pa.array(done[1][:, 0]), "background": pa.array(done[1][:, 1])})

    return count


def sequence_losses(counts: DataFrame, order: int) -> DataFrame:
    """(seq, target_loss, background_loss): nats for the last byte of each sequence in ``counts`` (seq, target, background)."""
    models = ["target", "background"]
    sizes = counts.agg(*(F.sum(m).alias(m) for m in models)).first()
    scale = {"target": 1.0, "background": (sizes.target or 0) / max(1, sizes.background or 0)}
    lengths = [counts.groupBy("seq").agg(*(F.sum(m).alias(m) for m in models))]
    for n in range(order - 1, 0, -1):
        lengths.append(lengths[-1].groupBy((F.col("seq") % 256 ** n).alias("seq")).agg(*(F.sum(m).alias(m) for m in models)))
    shorter = None
    for n, rows in enumerate(reversed(lengths), 1):
        # At most 256 sequences differ only in their last byte.
        context = Window.partitionBy(F.shiftright("seq", 8))
        rows = rows.select("seq", *(F.col(m) * scale[m] for m in models), *(F.sum(m).over(context) * scale[m] for m in models)).toDF(
            "seq", *models, *(f"{m}_context" for m in models))
        if shorter is None:
            rows = rows.withColumns({f"{m}_shorter": F.lit(1 / 256) for m in models})
        else:
            rows = rows.join(shorter.toDF("end", *(f"{m}_shorter" for m in models)), F.col("seq") % 256 ** (n - 1) == F.col("end"))
        shorter = rows.select("seq", *((F.col(m) + SHORTER * F.col(f"{m}_shorter")) / (F.col(f"{m}_context") + SHORTER) for m in models)).toDF(
            "seq", *models)
    return shorter.select("seq", *((-F.log(m)).cast("float").alias(f"{m}_loss") for m in models))


def _scored(order: int):
    def score(texts: pa.Table, losses: pa.Table) -> pa.Table:
        seq = losses["seq"].to_numpy()
        place = np.argsort(seq)
        seq, each = seq[place], [losses[k].to_numpy()[place] for k in ("target_loss", "background_loss")]
        sums = np.zeros((2, len(texts)))
        sizes = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts["text"]):
            text = text.as_py()
            sizes[row] = len(text)
            for part in sequences(text, order):
                at = np.searchsorted(seq, part)
                sums[:, row] += [loss[at].sum(dtype=np.float64) for loss in each]
        sums /= np.maximum(1, sizes)
        return pa.table({"doc_id": texts["doc_id"], "bytes": pa.array(sizes), "target_loss": pa.array(sums[0]),
                         "background_loss": pa.array(sums[1])})

    return score


def domain_losses(docs: DataFrame, trusted: DataFrame, order: int = 5) -> DataFrame:
    """(doc_id, bytes, target_loss, background_loss) of each row of ``docs``, losses in nats per byte.

    All texts whose ids are in ``trusted`` (doc_id) make the target model, all texts the
    background model. ``order`` is at most 7. Null and empty texts have 0 everywhere.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0

    def block(key):
        return F.pmod(F.xxhash64(key), F.lit(max(1, ceil(size / BLOCK)))).cast("bigint").alias("block")

    name = F.col("doc_id").cast("string")
    texts = docs.select(block(F.coalesce(name, text)), "doc_id", name.alias("id"), text.cast("binary").alias("text")).groupBy("block")
    known = trusted.where("doc_id is not null").select(block(name), name.alias("known_id")).groupBy("block")
    counts = texts.cogroup(known).applyInArrow(_counted(order), "block bigint, seq bigint, target bigint, background bigint").checkpoint()
    losses = counts.select("block", "seq").join(sequence_losses(counts, order), "seq").groupBy("block")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(losses).applyInArrow(_scored(order), (
        f"doc_id {kind}, bytes bigint, target_loss double, background_loss double"))
