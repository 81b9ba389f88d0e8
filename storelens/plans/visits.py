"""What users do over time: their visits, and what becomes of goods on their wish lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.bands import PRODUCT_VIEW
from storelens.functions.rounding import pct_half_up
from storelens.sources.tables import Tables

WISH, UNWISH = "add_my_goods", "remove_my_goods"
MEASURES = ["events", "product_views", "wishlist_adds", "orders", "revenue"]
# About the most events and orders whose visits one task works out.
TASK_ACTIVITY = 500_000


def user_sessions(events: DataFrame, orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: a new one starts after more than ``gap_minutes`` without an event or order.

    Activity within one time slot as long as the gap always belongs together,
    so it is summed up per user and slot first. Only these sums are put in
    order, a bounded number a day for each user, however active. The more
    activity there is, the more tasks share the users.
    """
    def ones(condition):
        return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")
    is_view = (F.col("event_name") == PRODUCT_VIEW) & F.col("event_goods_id").isNotNull() & F.col("event_shop_id").isNotNull()
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    activity = (events.select("user_id", "timestamp", one, ones(is_view), ones(F.col("event_name") == WISH), zero, zero)
                .union(orders.select("user_id", "timestamp", zero, zero, zero, one, F.coalesce("price", zero)))
                .toDF("user_id", "timestamp", *MEASURES))
    slots = (activity.groupBy("user_id", F.window("timestamp", f"{gap_minutes} minutes").alias("slot"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), *[F.sum(m).alias(m) for m in MEASURES]))
    slots = slots.repartition(max(1, math.ceil((events.count() + orders.count()) / TASK_ACTIVITY)), "user_id")
    in_order = Window.partitionBy("user_id").orderBy("first")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True))
    return (slots.withColumn("starts", starts).withColumn("visit", F.count_if("starts").over(in_order))
            .groupBy("user_id", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), *[F.sum(m).alias(m) for m in MEASURES])
            .drop("visit"))


def wishlist_conversion(events: DataFrame, orders: DataFrame, goods: DataFrame) -> DataFrame:
    """Per goods category, how many wishes are later taken back or bought.

    A wish is a user with a known goods id; it starts when first put on the
    list, and counts once in each column however often things repeat.
    """
    def time_of(name):
        return F.when(F.col("event_name") == name, F.col("timestamp"))
    never = F.lit(None).cast("timestamp_ntz")
    steps = (events.where(F.col("event_name").isin(WISH, UNWISH) & F.col("event_goods_id").isNotNull())
             .select("user_id", "event_goods_id", time_of(WISH), time_of(UNWISH), never)
             .union(orders.select("user_id", "goods_id", never, never, "timestamp"))
             .toDF("user_id", "goods_id", "added", "removed", "bought"))
    wishes = (steps.groupBy("user_id", "goods_id")
              .agg(F.min("added").alias("start"), F.max("removed").alias("removed"), F.max("bought").alias("bought"))
              .where(F.col("start").isNotNull())
              .groupBy("goods_id").agg(F.count("*").alias("wishes"), F.count_if(F.col("removed") > F.col("start")).alias("removed"),
                                       F.count_if(F.col("bought") > F.col("start")).alias("bought")))
    return (wishes.join(goods.select("goods_id", "category").distinct(), "goods_id").groupBy("category")
            .agg(*[F.sum(c).alias(c) for c in ("wishes", "removed", "bought")])
            .withColumn("buy_rate_pct", pct_half_up(F.col("bought"), F.col("wishes"), zero=0.0)))


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_sessions(t.user_event_logs, t.order_info)


def wishlist_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return wishlist_conversion(t.user_event_logs, t.order_info, t.goods_info)


# Reference SQL (DuckDB): visits by comparing each activity with the one before it.
USER_SESSIONS_SQL = """
WITH a AS (
  SELECT user_id, timestamp AS t, 1 AS e, CAST(event_name = 'enter_browser' AND event_goods_id IS NOT NULL
         AND event_shop_id IS NOT NULL AS INT) AS v, CAST(event_name = 'add_my_goods' AS INT) AS w, 0 AS o, 0 AS r
  FROM user_event_logs
  UNION ALL SELECT user_id, timestamp, 0, 0, 0, 1, price FROM order_info),
b AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS s FROM a),
c AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM b)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, CAST(sum(e) AS BIGINT) AS events,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS product_views, CAST(coalesce(sum(w), 0) AS BIGINT) AS wishlist_adds,
       CAST(sum(o) AS BIGINT) AS orders, CAST(coalesce(sum(r), 0) AS BIGINT) AS revenue
FROM c GROUP BY user_id, visit
"""
WISHLIST_CONVERSION_SQL = """
WITH w AS (SELECT user_id, event_goods_id AS g, min(timestamp) AS t FROM user_event_logs
           WHERE event_name = 'add_my_goods' AND event_goods_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT category,
        EXISTS (SELECT 1 FROM user_event_logs e WHERE e.event_name = 'remove_my_goods' AND e.user_id = w.user_id
                AND e.event_goods_id = w.g AND e.timestamp > w.t) AS removed,
        EXISTS (SELECT 1 FROM order_info o WHERE o.user_id = w.user_id AND o.goods_id = w.g AND o.timestamp > w.t) AS bought
      FROM w JOIN (SELECT DISTINCT goods_id, category FROM goods_info) i ON i.goods_id = w.g)
SELECT category, count(*) AS wishes, count(*) FILTER (WHERE removed) AS removed, count(*) FILTER (WHERE bought) AS bought,
       CAST(round(CAST(count(*) FILTER (WHERE bought) AS DECIMAL(38, 10)) * 100 / count(*), 2) AS DOUBLE) AS buy_rate_pct
FROM x GROUP BY category
"""
