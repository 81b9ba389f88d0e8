"""How purchases follow views, and how buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.rounding import pct_half_up
from storelens.plans.views import last_touch
from storelens.session import materialize
from storelens.sources.tables import Tables

# Buyers of more goods than this are compared by groups of goods, not by pairs.
LARGE_BASKET = 200


def attribution_delay(orders: DataFrame, events: DataFrame, goods: DataFrame) -> DataFrame:
    """Time from the credited product view to the order per goods category: mean, median and 90th percentile in seconds.

    Orders are first counted per category and delay, so the exact percentiles
    come from running sums over distinct delays, not over orders. Orders
    without an earlier view and those of unknown goods are left out.
    """
    seconds = (F.col("timestamp") - F.col("view_timestamp")).cast("interval second").cast("decimal(24,6)")
    micros = (seconds * 1_000_000).cast("long")
    counts = (last_touch(orders, events).where("view_timestamp is not null")
              .join(goods.select("goods_id", "category"), "goods_id")
              .groupBy("category", micros.alias("delay")).agg(F.count("*").alias("n")))
    each = Window.partitionBy("category")
    up_to = F.sum("n").over(each.orderBy("delay"))
    total = F.sum("n").over(each)
    reached = counts.withColumn("up_to", up_to).withColumn("total", total)

    def least(percent: int) -> F.Column:
        return (F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("delay"))) / 1e6)
    return reached.groupBy("category").agg(
        F.sum("n").alias("attributed_orders"), (F.sum(F.col("delay") * F.col("n")) / F.sum("n") / 1e6).alias("avg_delay_seconds"),
        least(50).alias("median_delay_seconds"), least(90).alias("p90_delay_seconds"))


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Weekly cohorts of first-time buyers: how many buy again in each later week, and for how much.

    Orders are reduced to one row per user and week first. Weeks start on Monday.
    """
    weekly = (orders.groupBy("user_id", F.date_trunc("week", "timestamp").cast("date").alias("week"))
              .agg(F.sum("price").alias("revenue")))
    first = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = first.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_later", "cohort_size", "buyers",
                    pct_half_up(F.col("buyers"), F.col("cohort_size"), zero=0.0).alias("retention_pct"), "revenue"))


def pairs_of(rows: DataFrame, item: str, count: str) -> DataFrame:
    """How many users each two different items of ``rows`` share, one row per pair with the smaller as ``a``."""
    a, b = (rows.select("user_id", F.col(item).alias(side)) for side in "ab")
    return a.join(b, "user_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias(count))


def both_ways(pairs: DataFrame) -> DataFrame:
    """The pairs, each also with its two items swapped."""
    a, b, count = pairs.columns
    return pairs.union(pairs.select(b, a, count))


def with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the groups of ``a`` and ``b`` as ``ga`` and ``gb`` and with ``grouped``, which tells whether both have one.

    Otherwise the goods stand for their groups. Such pairs are many, and with
    nothing there, they would be a single key when joined by groups.
    """
    def group_of(side: str) -> DataFrame:
        return groups.select(F.col("goods_id").alias(side), F.col("group").alias(f"g{side}"))
    grouped = F.col("ga").isNotNull() & F.col("gb").isNotNull()
    return (pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left").withColumn("grouped", grouped)
            .withColumns({f"g{side}": F.when(F.col("grouped"), F.col(f"g{side}")).otherwise(F.col(side)) for side in "ab"}))


def also_bought(orders: DataFrame, goods: DataFrame, k: int = 10, large_basket: int = LARGE_BASKET) -> DataFrame:
    """For each goods the ``k`` others that most of its buyers also bought, from two common buyers on.

    A user with a large basket would alone make pairs of everything in it. Goods
    with exactly the same large-basket buyers form a group, and pairs of groups
    are counted instead. Between two goods without another common buyer, the
    groups alone decide, so only the best k + 1 goods near each group can reach
    the top; all other pairs share a buyer with a small basket. The result is
    that of comparing every pair of goods.
    """
    bought = materialize(orders.select("user_id", "goods_id").where("user_id is not null").distinct()
                         .join(goods.select("goods_id").distinct(), "goods_id"))
    large = bought.groupBy("user_id").count().where(F.col("count") > large_basket).select("user_id")
    small_pairs = both_ways(pairs_of(bought.join(large, "user_id", "left_anti"), "goods_id", "small"))

    by_large = materialize(bought.join(large, "user_id", "left_semi"))
    # Two independent sums of hashes and the count tell sets of buyers apart.
    same_buyers = [F.count("*").alias("n"), *[F.sum(F.xxhash64(F.lit(i), "user_id").cast("decimal(38,0)")).alias(f"h{i}") for i in (1, 2)]]
    sets = by_large.groupBy("goods_id").agg(*same_buyers)
    groups = materialize(sets.withColumn("group", F.min("goods_id").over(Window.partitionBy("n", "h1", "h2"))).select("goods_id", "group", "n"))
    # A group is named by one of its goods, whose buyers are those of all.
    between = both_ways(pairs_of(by_large.withColumnRenamed("goods_id", "group").join(groups.select("group").distinct(), "group", "left_semi"),
                                 "group", "large"))
    within = groups.groupBy("group").agg(F.max("n").alias("large")).select(F.col("group").alias("a"), F.col("group").alias("b"), "large")
    near = materialize(between.unionByName(within))

    def first(rows: DataFrame, by: str, order: list, n: int) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= n)
    leaders = first(groups, "group", ["goods_id"], k + 1).select(F.col("group").alias("b"), F.col("goods_id").alias("also_goods_id"))
    best = first(near.join(leaders, "b"), "a", [F.desc("large"), "also_goods_id"], k + 1)
    group_pairs = (groups.join(best.select(F.col("a").alias("group"), "also_goods_id", "large"), "group")
                   .where("goods_id <> also_goods_id").select("goods_id", "also_goods_id", F.col("large").alias("common_buyers")))

    known = (with_groups(small_pairs, groups)
             .join(near.select(F.col("a").alias("ga"), F.col("b").alias("gb"), F.lit(True).alias("grouped"), "large"), ["ga", "gb", "grouped"], "left")
             .select(F.col("a").alias("goods_id"), F.col("b").alias("also_goods_id"),
                     (F.col("small") + F.coalesce("large", F.lit(0))).alias("common_buyers")))
    # A pair that both ways found has its whole count in ``known``, which is the higher one.
    pairs = known.unionByName(group_pairs).groupBy("goods_id", "also_goods_id").agg(F.max("common_buyers").alias("common_buyers"))
    top = first(pairs.where("common_buyers >= 2"), "goods_id", [F.desc("common_buyers"), "also_goods_id"], k)
    return (top.join(bought.groupBy("goods_id").agg(F.count("*").alias("buyers")), "goods_id")
            .select("goods_id", "rank", "also_goods_id", "common_buyers", "buyers"))


def also_bought_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return also_bought(t.order_info, t.goods_info)


def attribution_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribution_delay(t.order_info, t.user_event_logs, t.goods_info)


def buyer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_retention(Tables(spark, tables_dir).order_info)


# Reference SQL (DuckDB): every two goods of every user are compared.
ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT user_id, goods_id FROM order_info JOIN (SELECT DISTINCT goods_id FROM goods_info) USING (goods_id)
           WHERE user_id IS NOT NULL),
p AS (SELECT x.goods_id, y.goods_id AS also_goods_id, count(*) AS common_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.goods_id <> y.goods_id GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY goods_id ORDER BY common_buyers DESC, also_goods_id) AS INT) AS rank FROM p)
SELECT goods_id, rank, also_goods_id, common_buyers, (SELECT count(*) FROM b WHERE b.goods_id = r.goods_id) AS buyers
FROM r WHERE rank <= 10
"""
# Every order looks for its latest view, and percentiles are taken from sorted delays.
ATTRIBUTION_DELAY_SQL = """
WITH d AS (
  SELECT g.category, epoch_us(o.timestamp) - epoch_us((
           SELECT max(e.timestamp) FROM user_event_logs e
           WHERE e.event_name = 'enter_browser' AND e.user_id = o.user_id AND e.event_goods_id = o.goods_id
             AND e.event_shop_id = o.shop_id AND e.timestamp < o.timestamp)) AS delay
  FROM order_info o JOIN goods_info g ON g.goods_id = o.goods_id)
SELECT category, count(*) AS attributed_orders, avg(delay) / 1e6 AS avg_delay_seconds,
       quantile_disc(delay, 0.5) / 1e6 AS median_delay_seconds, quantile_disc(delay, 0.9) / 1e6 AS p90_delay_seconds
FROM d WHERE delay IS NOT NULL GROUP BY category
"""
BUYER_RETENTION_SQL = """
WITH f AS (SELECT user_id, min(date_trunc('week', timestamp))::DATE AS cohort FROM order_info GROUP BY user_id),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT cohort AS cohort_week, CAST(date_diff('day', cohort, date_trunc('week', timestamp)::DATE) // 7 AS INT) AS weeks_later,
       size AS cohort_size, count(DISTINCT user_id) AS buyers,
       CAST((count(DISTINCT user_id) * 20000 + size) // (2 * size) AS DOUBLE) / 100 AS retention_pct, CAST(sum(price) AS BIGINT) AS revenue
FROM order_info JOIN f USING (user_id) JOIN s USING (cohort) GROUP BY cohort, weeks_later, size
"""
