"""Mix sources to target weights by giving them blocks of equal size.

Sizes are word counts. Each source gets a target, and each shard of a source
its part of it. A fixed number of blocks is dealt to the shards of all sources by
the highest quotients (Sainte-Lague): the k-th block of a shard with the target v
has the quotient v / (2k - 1). A few aggregations find the least quotient that
still gets a block, so no list of quotients is made.
The blocks are laid along the shard's documents in a seeded order, and taken
from the start, around once more where the quota exceeds the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import WORD, n_words, read_table, stored


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """A row per source: ``source``, ``source_size`` and ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    size; what is over goes to the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    filled = Window.orderBy("full_at", F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    # Sources fill up in the order of limit / weight; the level is that of the first one that doesn't.
    level = ((share * F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight)
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct(
                "full_at", F.col("source").isNull().alias("last"), "source", "level")))
                        .over(Window.partitionBy())["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target")))


def deal_blocks(shards: DataFrame, blocks: int) -> DataFrame:
    """``shards`` with ``granted``, the blocks each gets of ``blocks`` by the highest quotients of its ``share``.

    Of equal quotients, the one whose source and shard come first wins.
    """
    def seats(quotient: float | Column) -> Column:
        return F.floor((F.col("share") / quotient + 1) / 2).cast("long")
    if not blocks:
        return shards.withColumn("granted", F.lit(0).cast("long"))
    # ``low`` grants at least all blocks and ``high`` too few; each pass narrows the span to a 32nd.
    low, high = 0.0, 2 * (shards.agg(F.max("share")).first()[0] or 0) + 1.0
    while True:
        tried = [x for x in (low + (high - low) * i / 32 for i in range(1, 32)) if low < x < high]
        if not tried:
            break
        sums = shards.agg(*[F.sum(seats(x)) for x in tried]).first()
        low = max([low, *[x for x, n in zip(tried, sums, strict=True) if n >= blocks]])
        high = min([high, *[x for x, n in zip(tried, sums, strict=True) if n < blocks]])
        if blocks in sums:
            return shards.withColumn("granted", seats(low))
    if low == 0:
        return shards.withColumn("granted", F.lit(0).cast("long"))
    left = blocks - shards.agg(F.sum(seats(high))).first()[0]
    tied = (shards.where(seats(low) > seats(high)).select("source", "shard")
            .orderBy(F.col("source").isNull(), "source", "shard").limit(left).withColumn("extra", F.lit(1)))
    return (shards.join(tied.toDF("of", "part", "extra"), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left")
            .withColumn("granted", seats(high) + F.coalesce("extra", F.lit(0))).drop("of", "part", "extra"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block: int = 32, shard_words: int = 2_000_000, seed: int = 7,
        columns: Sequence[str] = ("*",)) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns each row, or
    the named ``columns`` of it, as the struct ``doc`` with ``size``, ``source_size``, ``target`` and ``taken``, the
    words the mix takes: up to ``most`` times the size. Null text has size 0; a
    null source is a source of its own; repeated rows count as documents. An
    empty table gives no rows. Equal seeds give equal mixes. Blocks have
    ``block`` words, or fewer if a source's target is under eight times that.
    """
    rows = docs.select(
        F.struct(*columns).alias("doc"), F.col("source"),
        n_words("text").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text").alias("place"))
    targets = stored(source_targets(rows.select("source", "size"), weights, share, most))
    least = targets.where("target > 0").agg(F.min("target")).first()[0] or 1
    block = max(1, min(block, int(least / 8)))
    # A large source is cut into shards, so that no task has to order all of it.
    n_shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    placed = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("shard", F.pmod(F.xxhash64("place"), n_shards)))
    shards = stored(placed.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("words")).where("words > 0")
                    .withColumn("share", F.col("target") * F.col("words") / F.col("source_size")))
    total = shards.agg(F.sum("share")).first()[0] or 0
    quotas = stored(deal_blocks(shards, round(total / block)).select(
        F.col("source").alias("of"), F.col("shard").alias("part"), "words",
        F.least(F.col("granted") * block, most * F.col("words")).cast("long").alias("quota")))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left")
    shard = Window.partitionBy("source", "shard").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("size").over(shard) - F.col("size")
    rounds = F.floor(F.col("quota") / F.col("words"))
    rest = F.col("quota") - rounds * F.col("words") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.least(rest, F.col("size")), F.lit(0))
    return (placed.withColumn("before", before)
            .select("doc", "size", "source_size", "target",
                    F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken")))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its n-th word; white space between words stays as it is."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def take_mix(mixed: DataFrame) -> DataFrame:
    """The mixed documents in the columns of the input: a row for each time one is taken.

    The last time may take only the first words of a text.
    """
    n = F.least(F.col("size"), F.col("taken") - F.col("turn") * F.col("size"))
    turns = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    text = F.when(n < F.col("size"), first_words(F.col("doc.text"), n)).otherwise(F.col("doc.text"))
    return (mixed.where("taken > 0").withColumn("turn", F.explode(turns))
            .select(F.col("doc").withField("text", text).alias("doc")).select("doc.*"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document when the sources are mixed 3 : 1 : 2 to one and a half times the corpus."""
    mixed = mix(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")
