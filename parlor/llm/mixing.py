"""Mixing sources to target weights with exact quotas per output shard.

Sources share the corpus's words by weight; a source that would need more than
`most_passes` passes over its words stops there and the others share the rest.
Each source's documents stand in a random order fixed by the seed, cut into
blocks. A source gives whole passes over its blocks and then the first part of
one more, up to the document that reaches its target.

A splitting tree shares the drawn blocks out to output shards. Its root holds
how many blocks are drawn of every source. Each node gives half of its blocks to
either child: how many of each source is a multivariate hypergeometric draw, so
the quotas of all shards add up exactly. Then each source deals its blocks to
the shards in a random order, as many to each as its quota there says. Blocks
are disjoint, so shards are read and shuffled locally.

Blocks and shards have a bounded size: a larger corpus has more of them.

Sizes are numbers of words; a null text has none. Null is a source of its own,
the last. Repeated rows are documents of their own that are taken together.
Very long texts count whole, in one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parlor.functions.steps import written
from parlor.llm.columns import count_words, text_key

# A source has 2 ** 10 blocks and the mix 64 shards, or more where these would grow beyond so many words.
BLOCK_BITS, WORDS_A_BLOCK = 10, 2**22
SHARDS, WORDS_A_SHARD = 64, 2**26
SEED = 20


def cycled_weight(rank: Column) -> Column:
    """1, 2, 3 and again 1 for sources in the order of their names."""
    return (rank - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight=cycled_weight, most_passes: int = 3) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Filling up by weight: sources are capped in the order in which a common
    rising level reaches their caps, and the level that uses all words holds
    for the others.
    """
    by_name = W.orderBy(F.isnull("source"), "source")
    filling = W.orderBy("full_at", F.isnull("source"), "source")
    before, after = filling.rowsBetween(W.unboundedPreceding, -1), filling.rowsBetween(0, W.unboundedFollowing)
    ranked = (sizes.withColumn("weight", weight(F.row_number().over(by_name)).cast("double"))
              .withColumn("cap", F.col("source_size") * most_passes)
              .withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(W.partitionBy())
                                    - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(W.partitionBy())
    return ranked.select("source", "source_size",
                         F.least(F.col("cap").cast("double"), level * F.col("weight")).alias("target"))


def _place(docs: DataFrame, doc_id: str, text: str, seed: int) -> Column:
    """Where a document stands in the random order of its source."""
    return F.xxhash64(F.lit(seed), docs[doc_id], text_key(docs[text]))


def _block_bits(placed: DataFrame) -> int:
    words = placed.agg(F.sum("size")).first()[0] or 0
    return max(BLOCK_BITS, (words // WORDS_A_BLOCK).bit_length())


def _shard_count(bits: int) -> int:
    return max(SHARDS, 2**bits * WORDS_A_BLOCK // WORDS_A_SHARD if bits > BLOCK_BITS else 0)


def _block(place: Column, bits: int) -> Column:
    return F.shiftright(place, 64 - bits)


def _last_places(placed: DataFrame, targets: DataFrame, blocks: DataFrame) -> DataFrame:
    """(source, block, last_place): where each source's last, partial pass ends."""
    order = W.partitionBy("source").orderBy("block")
    start = F.sum("words").over(order) - F.col("words")
    rest = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    ends = (blocks.withColumn("start", start)
            .join(targets.where("source_size > 0").select(F.col("source").alias("of"), rest.alias("rest")),
                  F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("words")))
            .select("of", F.col("block").alias("end_block"), "start", "rest"))
    inside = placed.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("end_block")))
    # Documents at one place are copies of one row; they are taken or left together.
    at_place = inside.groupBy("of", "end_block", "place").agg(
        F.sum("size").alias("size"), F.first("start").alias("start"), F.first("rest").alias("rest"))
    running = F.sum("size").over(W.partitionBy("of", "end_block").orderBy("place"))
    fits = F.col("start") + running - F.col("size") / 2 <= F.col("rest")
    return (at_place.withColumn("fits", fits).groupBy("of", "end_block")
            .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("last_place")))


def _shuffled(rows: DataFrame, group: str, seed: int) -> DataFrame:
    """`rows` with their `rank`, from 0, in a random order of those with one `group`, and how many they are `among`.

    The order is cut into 1,024 cells, which are counted first, so many tasks
    share a large group.
    """
    keyed = rows.withColumn("key", F.xxhash64(F.lit(seed), *[x for name in rows.columns for x in (name, F.isnull(name))]))
    keyed = keyed.withColumn("cell", F.shiftright("key", 54))
    cells = keyed.groupBy(group, "cell").agg(F.count("*").alias("n"))
    starts = cells.select(
        F.struct(group, "cell").alias("at"), (F.sum("n").over(W.partitionBy(group).orderBy("cell")) - F.col("n")).alias("start"),
        F.sum("n").over(W.partitionBy(group)).alias("among"))
    within = F.row_number().over(W.partitionBy(group, "cell").orderBy("key", *rows.columns))
    return keyed.join(starts, F.struct(group, "cell") == F.col("at")).select(
        *rows.columns, (F.col("start") + within - 1).alias("rank"), "among")


def split_quotas(quotas: DataFrame, seed: int) -> DataFrame:
    """Quotas (node, source, quota) of the children 2 * node and 2 * node + 1 of every node.

    The left child gets half of the node's blocks, drawn without regard to
    their source, and the right child the others.
    """
    one = F.lit(1).cast("long")
    blocks = quotas.select("node", "source", F.explode(F.sequence(one, "quota")).alias("nth"))
    right = F.col("rank") >= F.floor((F.col("among") + 1) / 2)
    return (_shuffled(blocks, "node", seed).groupBy((F.col("node") * 2 + right.cast("int")).alias("node"), "source")
            .agg(F.count("*").alias("quota")))


def _shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Adds `shard` to drawn blocks: splits the sources' quotas down to the shards, then deals the blocks by them."""
    quotas = draws.groupBy(F.lit(0).alias("node"), "source").agg(F.count("*").alias("quota"))
    for level in range((shards - 1).bit_length()):
        quotas = written(split_quotas(quotas, seed + level + 1), "shard-quotas")
    until = F.sum("quota").over(W.partitionBy("source").orderBy("node"))
    dealt = (quotas.select("source", "node", F.sequence(until - F.col("quota"), until - 1).alias("ranks"))
             .select("source", F.col("node").alias("shard"), F.explode("ranks").alias("rank"))
             .select(F.struct("source", "rank").alias("turn"), "shard"))
    return (_shuffled(draws, "source", seed).join(dealt, F.struct("source", "rank") == F.col("turn"))
            .select(*draws.columns, "shard"))


def _drawn_blocks(placed: DataFrame, shards: int, seed: int) -> DataFrame:
    """(cell, source_size, target, whole, partial, last_place) of every block.

    `whole` has a shard for every whole pass over the block and `partial` that
    of the last pass, which takes documents up to `last_place`, or all if null.
    """
    blocks = written(placed.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = written(source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size"))), "targets")
    ends = _last_places(placed, targets, blocks)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    of_source = targets.select(F.col("source").alias("named"), "source_size", "target", passes.alias("passes"))
    quotas = written(blocks.join(of_source, F.col("source").eqNullSafe(F.col("named"))).join(
        ends, F.col("source").eqNullSafe(F.col("of")), "left"), "quotas")
    # The last pass takes all blocks before the one in which it ends.
    drawn = quotas.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes")))).where(
        (F.col("pass") < F.col("passes")) | (F.col("block") <= F.col("end_block")))
    last = F.col("pass") == F.col("passes")
    shard_of = (_shards(drawn.select("source", "block", "pass", "passes"), shards, seed)
                .groupBy(F.struct("source", "block").alias("cell"))
                .agg(F.array_sort(F.collect_list(F.when(~last, F.col("shard")))).alias("whole"),
                     F.max(F.when(last, F.col("shard"))).alias("partial")))
    ending = F.when(F.col("block") == F.col("end_block"), F.coalesce("last_place", F.lit(-2**63)))
    return written(quotas.select(F.struct("source", "block").alias("cell"), "source_size", "target",
                                 ending.alias("last_place")).join(shard_of, "cell", "left"), "draws")


def _shards_of(place: Column, draws: DataFrame) -> Column:
    none = F.array().cast("array<int>")
    last = draws["partial"].isNotNull() & F.coalesce(place <= draws["last_place"], F.lit(True))
    return F.concat(F.coalesce(draws["whole"], none), F.when(last, F.array(draws["partial"])).otherwise(none))


def _sized(docs: DataFrame, doc_id: str, text: str, source: str, seed: int) -> tuple[DataFrame, int]:
    """Every row's source, size, place and block, and the bits of a place that number its block."""
    sizes = written(docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"), count_words(docs[text]).alias("size"),
                                _place(docs, doc_id, text, seed).alias("place")), "sizes")
    bits = _block_bits(sizes)
    return sizes.withColumn("block", _block(F.col("place"), bits)), bits


def plan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
         shards: int | None = None, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, shards) of every row of `docs`.

    `shards` has one output shard for each time that the mix takes the
    document. Shards are numbered from 0; their number is rounded up to a power
    of two and follows from the words in `docs` if not given.
    """
    placed, bits = _sized(docs, doc_id, text, source, seed)
    draws = _drawn_blocks(placed, shards or _shard_count(bits), seed)
    return placed.join(draws, F.struct(placed["source"], placed["block"]) == draws["cell"]).select(
        "doc_id", "source", "size", "source_size", "target", _shards_of(placed["place"], draws).alias("shards"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        shards: int | None = None, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the columns of `docs`, each row as often as the mix takes it.

    Every output partition holds whole shards, each in a random order.
    """
    placed, bits = _sized(docs, doc_id, text, source, seed)
    shards = shards or _shard_count(bits)
    draws = _drawn_blocks(placed, shards, seed)
    place = _place(docs, doc_id, text, seed)
    taken = (docs.join(draws, F.struct(docs[source].alias("source"), _block(place, bits).alias("block")) == draws["cell"])
             .select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), place.alias("place"),
                     F.posexplode(_shards_of(place, draws)).alias("pass", "shard")))
    return (taken.repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64("place", "pass"))
            .select("row.*"))
