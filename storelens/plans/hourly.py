"""Hour-of-day analysis: at what hour do product views turn into purchases?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.bands import PRODUCT_VIEW, all_hours, hour_of_day
from storelens.functions.rounding import pct_half_up
from storelens.plans.views import last_touch
from storelens.sources.store import save_report
from storelens.sources.tables import Tables

HOURLY_COLUMNS = ["hour", "total_events", "purchase_orders", "revenue", "enter_browser_events",
                  "purchase_conversions", "purchase_conversion_rate_pct"]


def hour_grid(spark: SparkSession) -> DataFrame:
    """The 24 hour labels ``00``-``23``."""
    return spark.range(1).select(F.explode(all_hours()).alias("hour"))


def hourly_counts(events: DataFrame, orders: DataFrame, attributed: DataFrame) -> DataFrame:
    """Sparse hourly measures: one aggregate per fact table, joined on the hour.

    ``attributed`` holds last-touch rows; a conversion counts in the hour of
    the credited view.
    """
    is_view = ((F.col("event_name") == PRODUCT_VIEW) & F.col("event_goods_id").isNotNull()
               & F.col("event_shop_id").isNotNull())
    ev = (events.groupBy(hour_of_day(F.col("timestamp")).alias("hour"))
          .agg(F.count(F.lit(1)).alias("total_events"),
               F.count_if(is_view).alias("enter_browser_events")))
    od = (orders.groupBy(hour_of_day(F.col("timestamp")).alias("hour"))
          .agg(F.count(F.lit(1)).alias("purchase_orders"), F.sum("price").alias("revenue")))
    cv = (attributed.where(F.col("view_timestamp").isNotNull())
          .groupBy(hour_of_day(F.col("view_timestamp")).alias("hour"))
          .agg(F.count(F.lit(1)).alias("purchase_conversions")))
    return ev.join(od, "hour", "full").join(cv, "hour", "full")


def finish_hourly(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Densify to 24 rows, zero-fill and add the view-to-purchase rate."""
    filled = hour_grid(spark).join(counts, "hour", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    out = filled.select("hour", zero("total_events"), zero("purchase_orders"), zero("revenue"),
                        zero("enter_browser_events"), zero("purchase_conversions"))
    return (out.withColumn("purchase_conversion_rate_pct",
                           pct_half_up(F.col("purchase_conversions"), F.col("enter_browser_events"),
                                       zero=0.0))
            .orderBy("hour"))


def hourly_funnel(spark: SparkSession, events: DataFrame, orders: DataFrame,
                  bucket_hours: int = 24) -> DataFrame:
    """Always 24 rows: events, orders, revenue, views, attributed conversions and rate per hour."""
    return finish_hourly(spark, hourly_counts(events, orders, last_touch(orders, events, bucket_hours)))


def best_rows(table: DataFrame, label: str, metrics: list[str], tie: list) -> DataFrame:
    """One row per metric: the ``label`` of the row with the largest metric.

    Ties go to the smallest ``tie`` key. All metrics are found in one
    aggregation pass over ``table``.
    """
    picks = []
    for m in metrics:
        value = F.col(m).cast("double")
        picks.append(F.min_by(F.struct(F.lit(m).alias("metric"), F.col(label).alias(label),
                                       value.alias("value")),
                              F.struct((-value).alias("k"), *tie)).alias(m))
    return (table.agg(*picks)
            .select(F.inline(F.array(*[F.col(m) for m in metrics]))))


def hourly_leaders(funnel: DataFrame) -> DataFrame:
    """Best hour by revenue, by conversions and by rate; ties go to the earliest hour."""
    return best_rows(funnel, "hour", ["revenue", "purchase_conversions",
                                      "purchase_conversion_rate_pct"], [F.col("hour")])


def hourly_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return save_report(hourly_funnel(spark, t.user_event_logs, t.order_info), "hourly_funnel", [F.col("hour")])


def hourly_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hourly_leaders(hourly_funnel(spark, t.user_event_logs, t.order_info))


# Reference SQL (DuckDB) for the hourly funnel over the raw tables; the
# attribution uses a strict as-of join instead of a window.
HOURLY_FUNNEL_SQL = """
WITH hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
views AS (
  SELECT * FROM user_event_logs
  WHERE event_name = 'enter_browser' AND event_goods_id IS NOT NULL AND event_shop_id IS NOT NULL),
attributed AS (
  SELECT v.timestamp AS view_ts
  FROM order_info o ASOF JOIN views v
    ON o.user_id = v.user_id AND o.goods_id = v.event_goods_id AND o.shop_id = v.event_shop_id
   AND o.timestamp > v.timestamp),
ev AS (SELECT strftime(timestamp, '%H') AS hour, count(*) AS n,
              count(*) FILTER (WHERE event_name = 'enter_browser' AND event_goods_id IS NOT NULL
                               AND event_shop_id IS NOT NULL) AS v
       FROM user_event_logs GROUP BY 1),
od AS (SELECT strftime(timestamp, '%H') AS hour, count(*) AS n, sum(price) AS rev
       FROM order_info GROUP BY 1),
cv AS (SELECT strftime(view_ts, '%H') AS hour, count(*) AS n FROM attributed GROUP BY 1)
SELECT h.hour,
       CAST(coalesce(ev.n, 0) AS BIGINT) AS total_events,
       CAST(coalesce(od.n, 0) AS BIGINT) AS purchase_orders,
       CAST(coalesce(od.rev, 0) AS BIGINT) AS revenue,
       CAST(coalesce(ev.v, 0) AS BIGINT) AS enter_browser_events,
       CAST(coalesce(cv.n, 0) AS BIGINT) AS purchase_conversions,
       CASE WHEN coalesce(ev.v, 0) = 0 THEN 0.0
            ELSE CAST(round(CAST(coalesce(cv.n, 0) AS DECIMAL(38, 10)) * 100 / ev.v, 2) AS DOUBLE)
       END AS purchase_conversion_rate_pct
FROM hours h LEFT JOIN ev USING (hour) LEFT JOIN od USING (hour) LEFT JOIN cv USING (hour)
ORDER BY h.hour
"""

HOURLY_LEADERS_SQL = f"""
WITH f AS ({HOURLY_FUNNEL_SQL.strip().replace("ORDER BY h.hour", "")})
SELECT 'revenue' AS metric, arg_min(hour, (-revenue, hour)) AS hour, CAST(max(revenue) AS DOUBLE) AS value FROM f
UNION ALL SELECT 'purchase_conversions', arg_min(hour, (-purchase_conversions, hour)),
                 CAST(max(purchase_conversions) AS DOUBLE) FROM f
UNION ALL SELECT 'purchase_conversion_rate_pct', arg_min(hour, (-purchase_conversion_rate_pct, hour)),
                 max(purchase_conversion_rate_pct) FROM f
"""
