"""Search keyword analysis: search views, representative category, attributed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.rounding import mean_half_up, pct_half_up
from storelens.plans.summaries import zero_long
from storelens.plans.views import SEARCH_VIEWS_SQL, search_credits, search_last_touch, search_views
from storelens.sources.store import save_report
from storelens.sources.tables import Tables

def keyword_order():
    """Sort order of the report."""
    return [F.desc("search_events"), F.asc("keyword")]


def category_avg_price(goods: DataFrame) -> DataFrame:
    """Mean list price of all goods with a price, per category (NULL as one group)."""
    return (goods.where(F.col("price").isNotNull()).groupBy("category")
            .agg(F.avg("price").alias("category_avg_price")))


def _category_price_parts(goods: DataFrame) -> DataFrame:
    return (goods.where(F.col("price").isNotNull()).groupBy("category")
            .agg(F.sum("price").alias("__sum"), F.count(F.lit(1)).alias("__n")))


def keyword_top_category(views: DataFrame, goods: DataFrame) -> DataFrame:
    """Most viewed goods category per keyword from search views of known goods.

    Views are counted per keyword and goods before they meet the goods, so
    much-viewed goods are one row per keyword in the join.
    """
    counts = (views.groupBy("keyword", "event_goods_id").agg(F.count(F.lit(1)).alias("n"))
              .join(goods.select(F.col("goods_id").alias("event_goods_id"), "category"), "event_goods_id")
              .groupBy("keyword", "category").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("keyword").orderBy(F.desc("n"), F.asc_nulls_first("category"))
    return (counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select("keyword", F.col("category").alias("representative_category")))


def keyword_conversion(events: DataFrame, orders: DataFrame, goods: DataFrame,
                       bucket_hours: int = 24) -> DataFrame:
    """Search views, representative category and price, attributed orders, rate and revenue."""
    views = search_views(events)
    searches = views.groupBy("keyword").agg(F.count(F.lit(1)).alias("search_events"))
    rep = keyword_top_category(views, goods)
    prices = _category_price_parts(goods).withColumnRenamed("category", "representative_category")
    conv = (search_last_touch(orders, events, bucket_hours).groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("converted_orders"), F.sum("price").alias("converted_revenue")))
    joined = (searches.join(rep, "keyword", "left")
              .join(prices, "representative_category", "left")
              .join(conv, "keyword", "left"))
    return (joined.select(
        "keyword", "search_events",
        F.coalesce(F.col("representative_category"), F.lit("-")).alias("representative_category"),
        mean_half_up(F.col("__sum"), F.col("__n"), zero=0.0).alias("category_avg_price"),
        zero_long("converted_orders"),
        pct_half_up(F.coalesce(F.col("converted_orders"), F.lit(0)), F.col("search_events"),
                    zero=0.0).alias("conversion_rate_pct"),
        zero_long("converted_revenue"))
        .orderBy(*keyword_order()))


def keyword_daily_trend(events: DataFrame, orders: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Search views and attributed orders per keyword and day; an order counts on the day of its credited view."""
    searches = (search_views(events).groupBy("keyword", F.to_date("timestamp").alias("day"))
                .agg(F.count(F.lit(1)).alias("search_events")))
    conv = (search_credits(orders, events, bucket_hours).groupBy("keyword", F.to_date("view_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("converted_orders")))
    return (searches.join(conv, ["keyword", "day"], "left")
            .select("keyword", "day", "search_events", zero_long("converted_orders"))
            .withColumn("conversion_rate_pct", pct_half_up(F.col("converted_orders"), F.col("search_events"), zero=0.0)))


def keyword_leaders(conversion: DataFrame, top: int = 12, min_searches: int = 20) -> DataFrame:
    """Top keywords by search views, and by conversion rate among busy keywords."""
    by_search = Window.orderBy(*keyword_order())
    by_rate = Window.orderBy(F.desc("conversion_rate_pct"), *keyword_order())
    a = (conversion.withColumn("rank", F.row_number().over(by_search)).where(F.col("rank") <= top)
         .select(F.lit("search_events").alias("metric"), F.col("rank").cast("int"), "keyword",
                 F.col("search_events").cast("double").alias("value")))
    b = (conversion.where(F.col("search_events") >= min_searches)
         .withColumn("rank", F.row_number().over(by_rate)).where(F.col("rank") <= top)
         .select(F.lit("conversion_rate_pct").alias("metric"), F.col("rank").cast("int"), "keyword",
                 F.col("conversion_rate_pct").cast("double").alias("value")))
    return a.unionByName(b)


def underperforming_keywords(conversion: DataFrame, top: int = 12, min_searches: int = 20,
                             share_of_top: float = 0.25) -> DataFrame:
    """Busy keywords converting below the mean rounded rate of busy keywords."""
    stats = conversion.agg(
        F.coalesce(F.avg(F.when(F.col("search_events") >= min_searches, F.col("conversion_rate_pct"))),
                   F.lit(0.0)).alias("avg_conversion"),
        F.max("search_events").alias("__top"))
    return (conversion.crossJoin(stats)
            .where((F.col("search_events") >= min_searches)
                   & (F.col("search_events") >= F.col("__top") * share_of_top)
                   & (F.col("conversion_rate_pct") < F.col("avg_conversion")))
            .drop("__top")
            .orderBy(F.desc("search_events"), F.asc("conversion_rate_pct"), F.asc("keyword"))
            .limit(top))


def approx_keyword_reach(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact search counts and a mergeable-sketch estimate of distinct users per keyword.

    The HyperLogLog sketch keeps exact coupons while a group is small and
    estimates within a few percent beyond, with partial aggregation before
    the shuffle.
    """
    return (search_views(events).groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("search_events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double")
                 .alias("approx_users")))


def category_avg_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_avg_price(Tables(spark, tables_dir).goods_info)


def keyword_top_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keyword_top_category(search_views(t.user_event_logs), t.goods_info)


def keyword_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return save_report(keyword_conversion(t.user_event_logs, t.order_info, t.goods_info), "keyword_conversion", keyword_order())


def keyword_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keyword_daily_trend(t.user_event_logs, t.order_info)


def keyword_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_leaders(keyword_conversion_job(spark, tables_dir))


def underperforming_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return underperforming_keywords(keyword_conversion_job(spark, tables_dir))


def approx_keyword_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_keyword_reach(Tables(spark, tables_dir).user_event_logs)


# Reference SQL (DuckDB).
CATEGORY_AVG_PRICE_SQL = """
SELECT category, avg(price) AS category_avg_price FROM goods_info WHERE price IS NOT NULL GROUP BY category
"""

_SEARCH_VIEWS_CTE = """
sv AS (
  SELECT user_id, event_goods_id, event_shop_id, timestamp, substr(event_origin, 21) AS keyword
  FROM user_event_logs
  WHERE event_name = 'enter_browser' AND event_goods_id IS NOT NULL AND event_shop_id IS NOT NULL
    AND length(event_origin) >= 20
    AND regexp_matches(substr(event_origin, 1, 20),
        '(?s)^[gG][oO][oO][dD][sS].[sS][eE][aA][rR][cC][hH].[rR][eE][sS][uU][lL][tT]/$'))"""

KEYWORD_TOP_CATEGORY_SQL = f"""
WITH {_SEARCH_VIEWS_CTE},
c AS (SELECT sv.keyword, g.category, count(*) AS n FROM sv JOIN goods_info g ON sv.event_goods_id = g.goods_id
      GROUP BY sv.keyword, g.category)
SELECT keyword, category AS representative_category FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, category ASC NULLS FIRST) AS r FROM c)
WHERE r = 1
"""

KEYWORD_CONVERSION_SQL = f"""
WITH {_SEARCH_VIEWS_CTE},
s AS (SELECT keyword, count(*) AS n FROM sv GROUP BY keyword),
c AS (SELECT sv.keyword, g.category, count(*) AS n FROM sv JOIN goods_info g ON sv.event_goods_id = g.goods_id
      GROUP BY sv.keyword, g.category),
rep AS (SELECT keyword, category FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, category ASC NULLS FIRST) AS r FROM c)
  WHERE r = 1),
price AS (SELECT category, sum(price) AS total, count(*) AS n FROM goods_info WHERE price IS NOT NULL
          GROUP BY category),
o AS (SELECT *, row_number() OVER () AS rid FROM order_info),
credit AS (
  SELECT o.rid, any_value(o.price) AS price, arg_max(sv.keyword, (sv.timestamp, sv.keyword)) AS keyword
  FROM o JOIN sv ON o.user_id = sv.user_id AND o.goods_id = sv.event_goods_id
   AND o.shop_id = sv.event_shop_id AND sv.timestamp < o.timestamp
  GROUP BY o.rid),
conv AS (SELECT keyword, count(*) AS n, sum(price) AS revenue FROM credit GROUP BY keyword)
SELECT s.keyword, s.n AS search_events, coalesce(rep.category, '-') AS representative_category,
       CASE WHEN price.n > 0 THEN CAST((price.total * 200 + price.n) // (2 * price.n) AS DOUBLE) / 100
            ELSE 0.0 END AS category_avg_price,
       coalesce(conv.n, 0) AS converted_orders,
       CAST((coalesce(conv.n, 0) * 20000 + s.n) // (2 * s.n) AS DOUBLE) / 100 AS conversion_rate_pct,
       CAST(coalesce(conv.revenue, 0) AS BIGINT) AS converted_revenue
FROM s LEFT JOIN rep ON s.keyword = rep.keyword LEFT JOIN price ON rep.category = price.category
LEFT JOIN conv ON s.keyword = conv.keyword
ORDER BY search_events DESC, s.keyword
"""

KEYWORD_LEADERS_SQL = f"""
WITH k AS ({KEYWORD_CONVERSION_SQL.strip().replace("ORDER BY search_events DESC, s.keyword", "")}),
a AS (SELECT *, row_number() OVER (ORDER BY search_events DESC, keyword) AS r1 FROM k),
b AS (SELECT *, row_number() OVER (ORDER BY conversion_rate_pct DESC, search_events DESC, keyword) AS r2
      FROM k WHERE search_events >= 20)
SELECT 'search_events' AS metric, CAST(r1 AS INTEGER) AS rank, keyword, CAST(search_events AS DOUBLE) AS value
FROM a WHERE r1 <= 12
UNION ALL SELECT 'conversion_rate_pct', CAST(r2 AS INTEGER), keyword, conversion_rate_pct FROM b WHERE r2 <= 12
"""

UNDERPERFORMING_KEYWORDS_SQL = f"""
WITH k AS ({KEYWORD_CONVERSION_SQL.strip().replace("ORDER BY search_events DESC, s.keyword", "")}),
st AS (SELECT coalesce(avg(conversion_rate_pct) FILTER (WHERE search_events >= 20), 0.0) AS avg_conversion,
              max(search_events) AS top FROM k)
SELECT k.*, st.avg_conversion FROM k, st
WHERE k.search_events >= 20 AND k.search_events >= 0.25 * st.top AND k.conversion_rate_pct < st.avg_conversion
ORDER BY k.search_events DESC, k.conversion_rate_pct, k.keyword LIMIT 12
"""

KEYWORD_DAILY_TREND_SQL = f"""
WITH v AS ({SEARCH_VIEWS_SQL.strip()}),
s AS (SELECT keyword, CAST(timestamp AS DATE) AS day, count(*) AS n FROM v GROUP BY 1, 2),
best AS (SELECT o.rowid AS id, arg_max(v.keyword, (v.timestamp, v.keyword)) AS keyword, max(v.timestamp) AS t
         FROM (SELECT *, row_number() OVER () AS rowid FROM order_info) o
         JOIN v ON v.user_id = o.user_id AND v.event_goods_id = o.goods_id AND v.event_shop_id = o.shop_id AND v.timestamp < o.timestamp
         GROUP BY 1),
c AS (SELECT keyword, CAST(t AS DATE) AS day, count(*) AS n FROM best GROUP BY 1, 2)
SELECT keyword, day, s.n AS search_events, coalesce(c.n, 0) AS converted_orders,
       CAST(round(CAST(coalesce(c.n, 0) AS DECIMAL(38, 10)) * 100 / s.n, 2) AS DOUBLE) AS conversion_rate_pct
FROM s LEFT JOIN c USING (keyword, day)
"""
