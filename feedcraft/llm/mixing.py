"""Mixing whole documents of several sources to target weights.

The documents of each source stand in a random order, as one line of words that starts again when it is
used up.  A source supplies its line up to its target, in blocks of equal size.  The document in which the
target lies is taken whole or left out, whichever comes nearer to the target.  A tree splits the output shards in halves again and again.  At each split the blocks of all sources
are dealt to both halves by a multivariate hypergeometric draw, as if all blocks had been shuffled
together; so every shard gets its exact number of blocks, and the sources' shares in it vary only as chance
would have it.  The shards then take disjoint blocks of each source, in permuted order, and shuffle what
they hold locally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcraft.llm.storage import ROW, by_row, numbered, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Times that a document may be used.
REPEATS = 3
#: Weights of the sources in order of their names, from the start again after the last.
WEIGHTS = (5, 2, 1)
#: Output shards, and words in a block.
SHARDS, BLOCK = 64, 10_000
SEED = 42
#: Bytes of text that one task writes of a shard, about.
PART_BYTES = 128 << 20

#: Parts of a source in which its documents are put in line, so that a large source is no single task.
_LINE_PARTS = 1024
#: Multipliers that permute a source's blocks; one of them has no common divisor with their number.
_STEPS = (1_000_003, 1_000_033)


def source_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``: shares of all words by ``weight``, at most ``repeats`` times the ``source_size``.

    What a source cannot supply goes to the others by weight, until none is above its limit.  Each step needs
    only three sums over the sources.
    """
    limit, rate, held = F.col("source_size") * repeats, 0.0, -1
    while True:
        full = limit <= F.col("weight") * rate
        total, supplied, weight, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count(F.when(full, 1)),
        ).first()
        if not weight or count == held:
            return sources.withColumn("target", F.least(limit, F.col("weight") * rate).cast("double"))
        rate, held = (total - supplied) / weight, count


def _log_factorial(n: str) -> str:
    """SQL for the natural logarithm of n!, by Stirling's series from 7 on."""
    m = f"({n} + 7D)"
    series = f"({m} + 0.5D) * ln({m}) - {m} + {0.5 * math.log(2 * math.pi)}D + 1 / (12 * {m}) - 1 / (360 * {m} * {m} * {m})"
    return f"({series} - ln({' * '.join(f'({n} + {i}D)' for i in range(1, 8))}))"


def _log_ways(n: str, k: str) -> str:
    return f"({_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'({n} - {k})')})"


def _hypergeometric(good: str, total: str, draws: str, chance: str) -> str:
    """SQL for how many of ``draws`` from ``total`` blocks are ``good`` ones; ``chance`` picks the quantile.

    The sum runs over ten standard deviations to both sides; what lies beyond is less than a double resolves.
    """
    share = f"({good} / greatest({total}, 1))"
    reach = f"(10 * sqrt(greatest({draws} * {share} * (1 - {share}), 0D)) + 10)"
    low = f"greatest(0L, {draws} - ({total} - {good}), bigint(floor({draws} * {share} - {reach})))"
    high = f"least({good}, {draws}, bigint(ceil({draws} * {share} + {reach})))"
    odds = f"exp({_log_ways(good, 'k')} + {_log_ways(f'({total} - {good})', f'({draws} - k)')} - all_ways)"
    return f"""aggregate(
        sequence({low}, {high}),
        named_struct('below', 0D, 'pick', {low}),
        (so_far, k) -> transform(array({_log_ways(total, draws)}), all_ways -> named_struct(
            'below', so_far.below + {odds}, 'pick', if(so_far.below < {chance}, k, so_far.pick)))[0],
        so_far -> so_far.pick)"""


def _dealt(seed: int) -> Column:
    """Blocks of each source that go to the lower half of a node's shards, source after source."""
    chance = f"(pmod(xxhash64({seed}, low, high, quota.source), {1 << 52}L) / {float(1 << 52)}D)"
    drawn = _hypergeometric("quota.blocks", "deal.total", "deal.draws", chance)
    return F.expr(f"""aggregate(
        quotas,
        named_struct('total', total, 'draws', bigint(total * (middle - low) div (high - low)), 'lower', cast(array() AS array<bigint>)),
        (deal, quota) -> transform(array({drawn}), drawn -> named_struct(
            'total', deal.total - quota.blocks, 'draws', deal.draws - drawn, 'lower', concat(deal.lower, array(drawn))))[0],
        deal -> deal.lower)""")


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column so that it is worked out once, however often later columns use it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def shard_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each ``source``, how many of its ``blocks`` the shards up to each one take in all, as array ``ends``."""
    nodes = sources.agg(F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("quotas"))
    nodes = nodes.selectExpr("0 AS low", f"{shards} AS high", "quotas")
    for _ in range(math.ceil(math.log2(shards))):
        nodes = nodes.withColumn("middle", F.expr("(low + high + 1) div 2").cast("int"))
        nodes = _once(nodes, "total", F.expr("aggregate(quotas, 0L, (n, quota) -> n + quota.blocks)"))
        # One shard alone is its own lower half; the upper half is empty then and goes.
        halves = F.expr("""array(
            named_struct('low', low, 'high', middle, 'quotas',
                zip_with(quotas, lower, (quota, n) -> named_struct('source', quota.source, 'blocks', n))),
            named_struct('low', middle, 'high', high, 'quotas',
                zip_with(quotas, lower, (quota, n) -> named_struct('source', quota.source, 'blocks', quota.blocks - n))))""")
        nodes = _once(nodes, "lower", _dealt(seed)).select(F.explode(halves).alias("node")).select("node.*").where("low < high")
    leaves = nodes.select("low", F.explode("quotas").alias("quota")).select("low", "quota.*")
    upto = F.sum("blocks").over(Window.partitionBy("source").orderBy("low"))
    return leaves.withColumn("end", upto).groupBy("source").agg(F.array_sort(F.collect_list("end")).alias("ends"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS, shards: int = SHARDS,
        block: int = BLOCK, seed: int = SEED) -> DataFrame:
    """Decide how often, and in which shards, each document is used.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  The null source is a
    source like any other, and rows that share an id count as one document.  Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``copies``: for each use the ``shard`` and the ``place`` in
    it.  Documents are used whole, so a source misses its target by up to half a document.  Documents without words have no copies; an empty table gives no rows.  The same table and
    seed give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = documents.select("doc_id", "source", size.alias("size")).groupBy("doc_id")
    sizes = sizes.agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(sizes.withColumn("place", place).withColumn("part", F.pmod(place, F.lit(_LINE_PARTS))), "document_sizes")

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    parts = stored(parts.withColumn("before", before), "source_parts")

    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[F.pmod(number, F.lit(len(weights)))]
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("weight", weight)
    sources = source_targets(stored(sources, "sources"), repeats)
    sources = stored(sources.withColumn("blocks", F.ceil(F.col("target") / block)), "source_targets")
    quotas = stored(shard_quotas(sources, shards, seed), "shard_quotas").withColumnRenamed("source", "s")
    sources = stored(sources.join(quotas, F.col("source").eqNullSafe(F.col("s"))).drop("s", "weight"), "source_shards")

    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("place", "doc_id")) - F.col("size")
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), "before")
    same_part = F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
    line = sized.withColumn("within", within).join(parts, same_part)
    line = line.select("doc_id", F.col("source").alias("own"), "size", "place", (F.col("within") + F.col("before")).alias("start"))
    line = stored(line, "source_lines").join(sources, F.col("own").eqNullSafe(F.col("source")))

    step = F.when(F.col("blocks") % _STEPS[0] != 0, _STEPS[0]).otherwise(_STEPS[1])

    def copy(use: Column) -> Column:
        start = use * F.col("source_size") + F.col("start")
        nearer = 2 * (F.round(F.col("target")).cast("long") - start) >= F.col("size")
        turn = F.pmod(F.floor(start / block) * step, F.greatest("blocks", F.lit(1)))
        return F.struct(nearer.alias("taken"), turn.alias("turn"), F.xxhash64("place", use).alias("place"))

    def in_shard(copy: Column) -> Column:
        shard = F.size(F.filter("ends", lambda end: end <= copy["turn"]))
        return F.struct(shard.alias("shard"), copy["place"].alias("place"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda c: c["taken"] & (F.col("size") > 0))
    copies = F.transform(copies, in_shard)
    return line.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    mixed = mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, shard by shard in random order; one that is used again comes again.

    A shard is written by as many tasks as its size calls for, each with a random part of it.
    """
    rows = numbered(docs)
    copies = mix(by_row(rows, "source", "text")).select(F.col("doc_id").alias(ROW), F.explode("copies").alias("_copy"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (SHARDS * PART_BYTES)
    place = [F.col("_copy.shard"), F.pmod("_copy.place", F.lit(parts)), F.col("_copy.place")]
    return rows.join(copies, ROW).repartition(SHARDS * parts, *place[:2]).sortWithinPartitions(*place).select(docs.columns)
