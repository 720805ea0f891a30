"""Mixing sources to target weights: exact quotas, dealt to output shards by a splitting tree.

Each source's documents are laid out in a random but repeatable order, a tape of
words, and the source gives the first ``target`` words of it, starting over at the
end. The tape is cut into equal blocks. Which shard gets how many blocks of each
source is decided without touching documents: the block counts of all shards are
split in halves again and again, each time as if that many blocks were drawn blindly
from the node's blocks (a multivariate hypergeometric draw), so every shard is a fair
sample of the whole mix and all quotas stay exact. Shards take disjoint runs of
blocks and shuffle their documents locally.

Everything is DataFrame operations; no task ever holds a whole source.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


#: Words of a shard, and the most blocks whose places are sent to every task.
SHARD_WORDS, SENT = 50_000_000, 100_000
#: Levels of the splitting tree that one task works out before the nodes are spread over all.
SPREAD = 8


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[int], ratio: float, most: float) -> DataFrame:
    """(source_key, source_size, target) from (source_key, source_size).

    Sources take the weights in turn, by code point with the null source last. They
    share ``ratio`` times all words by weight, but none gets more than ``most`` times
    its own size; what a full source cannot take is shared by the others. Ordered by
    size over weight, the full sources come first, so one running sum finds the level
    at which the others stop.
    """
    turn = F.pmod(F.row_number().over(W.orderBy("source_key")) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    by_level = W.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    level = (ratio * F.sum("source_size").over(W.partitionBy()) - most * F.coalesce(F.sum("source_size").over(
        by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))) / F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    full = most * F.col("source_size") / F.col("weight")
    levels = weighed.withColumn("level", level).withColumn("full", full)
    stop = F.max(F.when(F.col("full") > F.col("level"), F.col("level"))).over(W.partitionBy())
    return levels.withColumn("stop", stop).select(
        "source_key", "source_size", F.least(F.coalesce(F.col("stop") * F.col("weight"), most * F.col("source_size")),
                                             most * F.col("source_size")).alias("target"))


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_key, block, shard) for the blocks 0..n-1 of each source, from (source_key, blocks)."""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_key", "blocks"))).alias("sources")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("width"), F.transform("sources", lambda s: s.blocks).alias("quota"),
        F.transform("sources", lambda s: s.source_key).alias("keys"))
    # Walk through the node's blocks, source by source: each goes left with the chance (places left) / (blocks left).
    drawn = F.expr(f"""
        aggregate(quota, named_struct('blocks', total, 'places', places, 'taken', cast(array() as array<bigint>)),
          (node, n) -> aggregate(if(n > 0, sequence(1L, n), cast(array() as array<bigint>)),
              named_struct('blocks', node.blocks, 'places', node.places, 'mine', 0L),
              (s, i) -> if(pmod(xxhash64({seed}, shard, width, s.blocks), 1000000007L) / 1000000007D * s.blocks < s.places,
                           named_struct('blocks', s.blocks - 1, 'places', s.places - 1, 'mine', s.mine + 1),
                           named_struct('blocks', s.blocks - 1, 'places', s.places, 'mine', s.mine)),
              s -> named_struct('blocks', s.blocks, 'places', s.places, 'taken', array_append(node.taken, s.mine))),
          node -> node.taken)""")
    for level in range(ceil(log2(max(1, shards)))):
        if level == SPREAD:
            nodes = nodes.repartition("shard")
        half = F.ceil(F.col("width") / 2).cast("int")
        nodes = nodes.withColumn("half", half).withColumn("total", F.aggregate("quota", F.lit(0).cast("bigint"), lambda a, n: a + n))
        nodes = nodes.withColumn("places", F.round(F.col("total") * F.col("half") / F.col("width")).cast("bigint"))
        nodes = nodes.withColumn("left", F.when(F.col("width") > 1, drawn).otherwise(F.col("quota")))
        right = F.zip_with("quota", "left", lambda n, taken: n - taken)
        nodes = nodes.select("keys", F.explode(F.array(
            F.struct("shard", F.col("half").alias("width"), F.col("left").alias("quota")),
            F.struct((F.col("shard") + F.col("half")).alias("shard"), (F.col("width") - F.col("half")).alias("width"), right.alias("quota")),
        )).alias("node")).select("keys", "node.*").where("width > 0")
    leaves = nodes.select("shard", F.explode(F.arrays_zip("keys", "quota")).alias("part")).select(
        "shard", F.col("part.keys").alias("source_key"), F.col("part.quota").alias("n")).where("n > 0")
    end = F.sum("n").over(W.partitionBy("source_key").orderBy("shard"))
    return leaves.withColumn("end", end).select(
        "source_key", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("block"), "shard")


def mix(docs: DataFrame, weights: list[int], ratio: float, most: float, shards: int | None = None, blocks: int = 16_384,
        seed: int = 7) -> DataFrame:
    """One row per drawn document and pass, and one (words 0) for each document never drawn.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words); all its columns are kept,
    and these are added: ``source_size``, ``target`` (words the source gives),
    ``copy`` (pass over the source, from 0), ``words`` (what the mix takes of the
    document from its start; less than its size only for the last one of a source),
    ``shard`` and ``place`` (sort by it within a shard for the local shuffle). An added
    column replaces one of the same name. Sources without words give nothing.
    Repeated rows are documents of their own. The result depends on the rows and
    ``seed`` alone. Without ``shards`` there is one for ``SHARD_WORDS`` words, 64 at
    least. The mix has about ``blocks`` blocks, or 16 for each shard if that is more,
    and at most one more for each source; the table that deals them is broadcast if it
    has at most ``SENT`` rows, else joined by a shuffle, which equal blocks keep even.
    """
    docs = docs.drop("source_size", "target", "copy", "words", "shard", "place").withColumn(
        "source_key", F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")))
    order = F.xxhash64(F.lit(seed), "doc_id", "source_key")
    # Tape positions by two running sums of about the square root of all rows each.
    bits = max(1, round(log2(max(2, docs.count())) / 2))
    docs = docs.withColumn("order_", order).withColumn("stretch_", F.shiftrightunsigned("order_", 64 - bits))
    stretches = docs.groupBy("source_key", "stretch_").agg(F.sum("size").alias("size_")).checkpoint()
    sources = source_targets(stretches.groupBy("source_key").agg(F.sum("size_").alias("source_size")), weights, ratio, most)
    sources = sources.withColumn("gives_", F.round("target").cast("bigint")).checkpoint()
    given = sources.agg(F.sum("gives_")).first()[0] or 0
    shards = shards or max(64, ceil(given / SHARD_WORDS))
    block = max(1, ceil(given / max(blocks, 16 * shards)))
    dealt = deal_blocks(sources.select("source_key", F.ceil(F.col("gives_") / block).alias("blocks")), shards, seed)
    dealt = dealt.withColumnRenamed("source_key", "dealt_key").withColumnRenamed("block", "dealt_block").checkpoint()
    dealt = F.broadcast(dealt) if dealt.count() <= SENT else dealt
    before = F.sum("size_").over(W.partitionBy("source_key").orderBy("stretch_")) - F.col("size_")
    offsets = stretches.join(sources, "source_key").select("source_key", "stretch_", "source_size", "target", "gives_", before.alias("before_"))
    within = W.partitionBy("source_key", "stretch_").orderBy("order_", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = docs.withColumn("start_", F.sum("size").over(within) - F.col("size")).join(offsets, ["source_key", "stretch_"])
    first = F.col("start_") + F.col("before_")
    passes = F.transform(F.sequence(F.lit(0), F.lit(ceil(most))), lambda p: F.struct(
        p.alias("copy"), (first + p * F.col("source_size")).alias("at"),
        F.least(F.col("size"), F.col("gives_") - first - p * F.col("source_size")).alias("words")))
    drawn = placed.withColumn("draw_", F.explode_outer(F.filter(passes, lambda d: d.words > 0)))
    drawn = drawn.withColumn("block_", F.floor(F.col("draw_.at") / block))
    drawn = drawn.join(dealt, (F.col("source_key") == F.col("dealt_key")) & (F.col("block_") == F.col("dealt_block")), "left")
    return drawn.withColumns({"copy": F.col("draw_.copy"), "words": F.coalesce(F.when(
        F.col("dealt_block").isNotNull(), F.col("draw_.words")), F.lit(0)).cast("bigint"), "place": F.xxhash64(
        F.lit(seed), "order_", "draw_.copy")}).drop("source_key", "stretch_", "order_", "start_", "before_", "gives_", "draw_",
                                                    "block_", "dealt_key", "dealt_block")


def in_shards(mixed: DataFrame) -> DataFrame:
    """The drawn rows with what the mix takes of each ``text``, every shard in its shuffled order and in few files."""
    piece = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    taken = F.array_join(F.slice(piece, F.lit(1), F.col("words").cast("int")), "")
    cut = mixed.where("words > 0").withColumn("text", F.when(F.col("words") < F.col("size"), taken).otherwise(F.col("text")))
    return cut.repartition("shard").sortWithinPartitions("shard", "place")
