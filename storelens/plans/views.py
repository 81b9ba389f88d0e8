"""Event views, enriched views and last-touch attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.bands import PRODUCT_VIEW, search_keyword
from storelens.operators.asof import latest_earlier_match
from storelens.sources.tables import Tables

ORDER_KEYS = ["user_id", "goods_id", "shop_id"]
VIEW_KEYS = ["user_id", "event_goods_id", "event_shop_id"]


def product_views(events: DataFrame) -> DataFrame:
    """Product views: ``enter_browser`` events (exact name) with goods and shop known.

    These rows are the denominator of every conversion rate.
    """
    return events.where((F.col("event_name") == PRODUCT_VIEW)
                        & F.col("event_goods_id").isNotNull()
                        & F.col("event_shop_id").isNotNull())


def search_views(events: DataFrame) -> DataFrame:
    """Product views that came from a search result page, with the keyword."""
    kw = search_keyword(F.col("event_origin"))
    return (product_views(events)
            .select("timestamp", "user_id", "event_goods_id", "event_shop_id", kw.alias("keyword"))
            .where(F.col("keyword").isNotNull()))


def event_enriched(events: DataFrame, users: DataFrame, goods: DataFrame,
                   shops: DataFrame) -> DataFrame:
    """Every event with its user's OS and age, goods category and price, own shop and keyword.

    Left joins keep every event; the shop comes from the event's own shop id.
    """
    u = users.select("user_id", "os", F.col("age").alias("user_age"))
    g = goods.select(F.col("goods_id").alias("event_goods_id"),
                     F.col("category").alias("goods_category"), F.col("price").alias("goods_price"))
    s = shops.select(F.col("shop_id").alias("event_shop_id"),
                     F.col("name").alias("shop_name"), F.col("style").alias("shop_style"))
    return (events.join(u, "user_id", "left")
            .join(g, "event_goods_id", "left")
            .join(s, "event_shop_id", "left")
            .select("timestamp", "user_id", "os", "user_age", "event_origin", "event_name",
                    "event_goods_id", "goods_category", "goods_price", "event_shop_id",
                    "shop_name", "shop_style",
                    search_keyword(F.col("event_origin")).alias("search_keyword")))


def order_enriched(orders: DataFrame, users: DataFrame, goods: DataFrame,
                   shops: DataFrame) -> DataFrame:
    """Every order with its buyer's OS and age, goods category and image, and shop."""
    u = users.select("user_id", "os", F.col("age").alias("user_age"))
    g = goods.select("goods_id", F.col("category").alias("goods_category"),
                     "image_type", "image_width", "image_height")
    s = shops.select("shop_id", F.col("name").alias("shop_name"), F.col("style").alias("shop_style"))
    return (orders.join(u, "user_id", "left")
            .join(g, "goods_id", "left")
            .join(s, "shop_id", "left")
            .select("timestamp", "user_id", "os", "user_age", "goods_id", "goods_category",
                    "image_type", "image_width", "image_height", "shop_id", "shop_name",
                    "shop_style", "price"))


def last_touch(orders: DataFrame, events: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Last-touch attribution of every order row.

    ``view_timestamp``/``view_origin`` describe the latest product view by the
    same user of the same goods and shop strictly before the order, with no
    look-back limit; ties on time go to the greatest origin. NULL without a
    view. One output row per order row.
    """
    matched = latest_earlier_match(
        orders.select("timestamp", *ORDER_KEYS, "price"), product_views(events),
        keys=ORDER_KEYS, right_keys=VIEW_KEYS, left_ts="timestamp", right_ts="timestamp",
        payload={"origin": F.col("event_origin")}, bucket_hours=bucket_hours)
    return matched.select("timestamp", *ORDER_KEYS, "price",
                          F.col("match.ts").alias("view_timestamp"),
                          F.col("match.origin").alias("view_origin"))


def converted_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders with at least one strictly earlier product view of the same user, goods and shop.

    The earliest view of each key decides, so views are reduced to one row per key before the join.
    """
    first = (product_views(events).groupBy(*[F.col(v).alias(k) for v, k in zip(VIEW_KEYS, ORDER_KEYS)])
             .agg(F.min("timestamp").alias("__first_view")))
    return (orders.join(first, list(ORDER_KEYS)).where(F.col("__first_view") < F.col("timestamp"))
            .select("timestamp", *ORDER_KEYS, "price"))


def search_credits(orders: DataFrame, events: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """``search_last_touch`` with the time of the credited view."""
    matched = latest_earlier_match(
        orders.select("timestamp", *ORDER_KEYS, "price"), search_views(events),
        keys=ORDER_KEYS, right_keys=VIEW_KEYS, left_ts="timestamp", right_ts="timestamp",
        payload={"keyword": F.col("keyword")}, bucket_hours=bucket_hours)
    return (matched.where(F.col("match").isNotNull())
            .select("timestamp", *ORDER_KEYS, "price", F.col("match.keyword").alias("keyword"),
                    F.col("match.ts").alias("view_timestamp")))


def search_last_touch(orders: DataFrame, events: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Orders credited to their latest strictly earlier search-result view, with its keyword.

    Only search views compete, so a later non-search view does not take the
    credit. Orders without such a view are absent.
    """
    return search_credits(orders, events, bucket_hours).drop("view_timestamp")


def product_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_views(Tables(spark, tables_dir).user_event_logs)


def search_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_views(Tables(spark, tables_dir).user_event_logs)


def event_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return event_enriched(t.user_event_logs, t.user_info, t.goods_info, t.shop_info)


def order_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_enriched(t.order_info, t.user_info, t.goods_info, t.shop_info)


def last_touch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return last_touch(t.order_info, t.user_event_logs)


def converted_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return converted_orders(t.order_info, t.user_event_logs)


def search_last_touch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return search_last_touch(t.order_info, t.user_event_logs)


# Reference SQL (DuckDB) for the views and attribution.
PRODUCT_VIEWS_SQL = """
SELECT timestamp, user_id, event_origin, event_name, event_goods_id, event_shop_id
FROM user_event_logs
WHERE event_name = 'enter_browser' AND event_goods_id IS NOT NULL AND event_shop_id IS NOT NULL
"""

SEARCH_VIEWS_SQL = """
SELECT timestamp, user_id, event_goods_id, event_shop_id, substr(event_origin, 21) AS keyword
FROM user_event_logs
WHERE event_name = 'enter_browser' AND event_goods_id IS NOT NULL AND event_shop_id IS NOT NULL
  AND length(event_origin) >= 20
  AND regexp_matches(substr(event_origin, 1, 20),
      '(?s)^[gG][oO][oO][dD][sS].[sS][eE][aA][rR][cC][hH].[rR][eE][sS][uU][lL][tT]/$')
"""

EVENT_ENRICHED_SQL = """
SELECT e.timestamp, e.user_id, u.os, u.age AS user_age, e.event_origin, e.event_name,
       e.event_goods_id, g.category AS goods_category, g.price AS goods_price, e.event_shop_id,
       s.name AS shop_name, s.style AS shop_style,
       CASE WHEN length(e.event_origin) >= 20 AND regexp_matches(substr(e.event_origin, 1, 20),
            '(?s)^[gG][oO][oO][dD][sS].[sS][eE][aA][rR][cC][hH].[rR][eE][sS][uU][lL][tT]/$')
            THEN substr(e.event_origin, 21) END AS search_keyword
FROM user_event_logs e
LEFT JOIN user_info u ON e.user_id = u.user_id
LEFT JOIN goods_info g ON e.event_goods_id = g.goods_id
LEFT JOIN shop_info s ON e.event_shop_id = s.shop_id
"""

ORDER_ENRICHED_SQL = """
SELECT o.timestamp, o.user_id, u.os, u.age AS user_age, o.goods_id, g.category AS goods_category,
       g.image_type, g.image_width, g.image_height, o.shop_id, s.name AS shop_name,
       s.style AS shop_style, o.price
FROM order_info o
LEFT JOIN user_info u ON o.user_id = u.user_id
LEFT JOIN goods_info g ON o.goods_id = g.goods_id
LEFT JOIN shop_info s ON o.shop_id = s.shop_id
"""

# Latest earlier view time by aggregation, then the greatest origin at that time.
LAST_TOUCH_SQL = """
WITH views AS (
  SELECT user_id, event_goods_id, event_shop_id, timestamp, event_origin FROM user_event_logs
  WHERE event_name = 'enter_browser' AND event_goods_id IS NOT NULL AND event_shop_id IS NOT NULL),
o AS (SELECT *, row_number() OVER () AS rid FROM order_info),
best AS (
  SELECT o.rid, max(v.timestamp) AS vts FROM o JOIN views v
    ON o.user_id = v.user_id AND o.goods_id = v.event_goods_id AND o.shop_id = v.event_shop_id
   AND v.timestamp < o.timestamp
  GROUP BY o.rid),
origin AS (
  SELECT b.rid, b.vts, max(v.event_origin) AS vorigin
  FROM best b JOIN o ON o.rid = b.rid JOIN views v
    ON o.user_id = v.user_id AND o.goods_id = v.event_goods_id AND o.shop_id = v.event_shop_id
   AND v.timestamp = b.vts
  GROUP BY b.rid, b.vts)
SELECT o.timestamp, o.user_id, o.goods_id, o.shop_id, o.price, origin.vts AS view_timestamp,
       origin.vorigin AS view_origin
FROM o LEFT JOIN origin ON o.rid = origin.rid
"""

CONVERTED_ORDERS_SQL = """
SELECT o.timestamp, o.user_id, o.goods_id, o.shop_id, o.price FROM order_info o
WHERE EXISTS (SELECT 1 FROM user_event_logs v
              WHERE v.event_name = 'enter_browser' AND v.user_id = o.user_id
                AND v.event_goods_id = o.goods_id AND v.event_shop_id = o.shop_id
                AND v.timestamp < o.timestamp)
"""

SEARCH_LAST_TOUCH_SQL = """
WITH sv AS (
  SELECT user_id, event_goods_id, event_shop_id, timestamp, substr(event_origin, 21) AS keyword
  FROM user_event_logs
  WHERE event_name = 'enter_browser' AND event_goods_id IS NOT NULL AND event_shop_id IS NOT NULL
    AND length(event_origin) >= 20
    AND regexp_matches(substr(event_origin, 1, 20),
        '(?s)^[gG][oO][oO][dD][sS].[sS][eE][aA][rR][cC][hH].[rR][eE][sS][uU][lL][tT]/$')),
o AS (SELECT *, row_number() OVER () AS rid FROM order_info),
best AS (
  SELECT o.rid, arg_max(sv.keyword, (sv.timestamp, sv.keyword)) AS keyword
  FROM o JOIN sv ON o.user_id = sv.user_id AND o.goods_id = sv.event_goods_id
   AND o.shop_id = sv.event_shop_id AND sv.timestamp < o.timestamp
  GROUP BY o.rid)
SELECT o.timestamp, o.user_id, o.goods_id, o.shop_id, o.price, best.keyword
FROM o JOIN best ON o.rid = best.rid
"""
