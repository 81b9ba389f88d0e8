"""Age analysis: registered users, activity, buyers, hours, categories and price bands per age band.

Users are the only dimension here. Facts are reduced to one row per user
(or per user and hour, category or price band) before they are joined to
users, so the join input is bounded by the number of active users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.bands import (TARGET_BANDS, UNCATEGORISED, UNDETERMINED,
                                       all_hours, band_order, decade, half_decade_band, hour_of_day,
                                       interest_tenths, is_weighted_event, price_band,
                                       price_band_order, target_band)
from storelens.functions.rounding import mean_half_even, pct_half_even
from storelens.plans.summaries import zero_long
from storelens.session import materialize
from storelens.sources.store import save_report
from storelens.sources.tables import Tables


def user_age_bands(users: DataFrame) -> DataFrame:
    """Each user's age as target band, half-decade band and decade (unknown as 미상)."""
    age = F.col("age")
    return users.select("user_id", "age", target_band(age).alias("target_band"),
                        half_decade_band(age).alias("half_decade_band"), decade(age).alias("decade"))


def known_age_users(users: DataFrame) -> DataFrame:
    """Users of known age (non-NULL, not negative) with their target band."""
    return (users.where(F.col("age").isNotNull() & (F.col("age") >= 0))
            .select("user_id", target_band(F.col("age")).alias("age_band")))


def band_grid(spark: SparkSession) -> DataFrame:
    """The eight target bands with their age order."""
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(b) for b in TARGET_BANDS])).alias("__pos", "age_band"))


def age_distribution(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Users per target band plus 미정 for unknown ages, with each share of all users."""
    labels = TARGET_BANDS + [UNDETERMINED]
    grid = spark.range(1).select(F.posexplode(F.array(*[F.lit(x) for x in labels])).alias("__pos", "label"))
    age = F.col("age")
    label = F.when(age.isNull() | (age < 0), F.lit(UNDETERMINED)).otherwise(target_band(age))
    counts = users.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("count"))
    total = users.agg(F.count(F.lit(1)).alias("__total"))
    return (grid.join(counts, "label", "left").crossJoin(total)
            .select("label", zero_long("count"), "__pos", "__total")
            .withColumn("pct", F.when(F.col("__total") > 0, F.col("count") * 100.0 / F.col("__total"))
                        .otherwise(F.lit(0.0)))
            .orderBy("__pos").select("label", "count", "pct"))


def age_band_summary(spark: SparkSession, users: DataFrame, events: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """Eight rows: users, active users, buyers, orders, revenue, buyer rate and order value per band.

    ``events`` may be the log or its ``activity``.
    """
    known = known_age_users(users)
    visitors = known.groupBy("age_band").agg(F.count_distinct("user_id").alias("visitors"))
    active = (events.select("user_id").distinct().join(known, "user_id")
              .groupBy("age_band").agg(F.count(F.lit(1)).alias("active_users")))
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"))
    sales = (per_user.join(known, "user_id").groupBy("age_band")
             .agg(F.count(F.lit(1)).alias("buyers"), F.sum("n").alias("orders"),
                  F.sum("rev").alias("revenue")))
    out = (band_grid(spark).join(visitors, "age_band", "left").join(active, "age_band", "left")
           .join(sales, "age_band", "left")
           .select("__pos", "age_band", *[zero_long(c) for c in
                                          ("visitors", "active_users", "buyers", "orders", "revenue")]))
    return (out.withColumn("buyer_rate_pct", pct_half_even(F.col("buyers"), F.col("visitors"), zero=0.0))
            .withColumn("avg_order_value", mean_half_even(F.col("revenue"), F.col("orders"), zero=0.0))
            .orderBy("__pos").drop("__pos"))


def activity(events: DataFrame) -> DataFrame:
    """Events counted per user, hour of day and goods, with their interest in tenths (NULL if none carries any).

    Every event table of the age analysis follows from it, so the log is read once.
    """
    name = F.col("event_name")
    return (events.groupBy("user_id", hour_of_day(F.col("timestamp")).alias("hour"), F.col("event_goods_id").alias("goods_id"))
            .agg(F.count("*").alias("n"), F.sum(F.when(is_weighted_event(name), interest_tenths(name))).alias("tenths")))


def orders_by_user_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id", hour_of_day(F.col("timestamp")).alias("hour")).agg(F.count("*").alias("n"))


def _band_hour_counts(counted: DataFrame, known: DataFrame) -> DataFrame:
    per_user_hour = counted.groupBy("user_id", "hour").agg(F.sum("n").alias("n"))
    return (per_user_hour.join(known, "user_id").groupBy("age_band", "hour")
            .agg(F.sum("n").alias("n")))


def _band_hour_grid(spark: SparkSession) -> DataFrame:
    return band_grid(spark).select("__pos", "age_band", F.explode(all_hours()).alias("hour"))


def age_hour_heatmap(spark: SparkSession, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Order counts on the full 8 x 24 grid of target band and hour of day."""
    counts = _band_hour_counts(orders_by_user_hour(orders), known_age_users(users))
    return (_band_hour_grid(spark).join(counts, ["age_band", "hour"], "left")
            .select("__pos", "age_band", "hour", F.coalesce("n", F.lit(0)).cast("long").alias("orders"))
            .orderBy("__pos", "hour").drop("__pos"))


def age_peak_hours(spark: SparkSession, users: DataFrame, active: DataFrame,
                   orders: DataFrame) -> DataFrame:
    """Busiest event hour and order hour per band; ties and empty bands give the earliest hour."""
    known = known_age_users(users)
    grid = _band_hour_grid(spark)
    ev = _band_hour_counts(active, known).withColumnRenamed("n", "ne")
    od = _band_hour_counts(orders_by_user_hour(orders), known).withColumnRenamed("n", "no")
    dense = grid.join(ev, ["age_band", "hour"], "left").join(od, ["age_band", "hour"], "left")
    return (dense.groupBy("__pos", "age_band")
            .agg(_peak_hour("ne").alias("peak_activity_hour"), _peak_hour("no").alias("peak_order_hour"))
            .orderBy("__pos").drop("__pos"))


def _peak_hour(count_col: str) -> F.Column:
    """Hour with the largest count; ties and all-zero go to the earliest hour."""
    return F.min_by(F.col("hour"), F.struct(-F.coalesce(F.col(count_col), F.lit(0)), F.col("hour")))


def _display_score(tenths) -> F.Column:
    return F.format_number(tenths / 10.0, 1)


def age_top_categories(spark: SparkSession, users: DataFrame, active: DataFrame,
                       goods: DataFrame, top: int = 3) -> DataFrame:
    """Top three categories by weighted interest per band, as ``name (1,234.5)`` text."""
    known = known_age_users(users)
    per_pair = (active.where("tenths is not null and goods_id is not null")
                .groupBy("user_id", "goods_id").agg(F.sum("tenths").alias("tenths")))
    scored = (per_pair.join(known, "user_id")
              .join(goods.select("goods_id", "category"), "goods_id", "left")
              .groupBy("age_band", F.coalesce(F.col("category"), F.lit(UNCATEGORISED)).alias("category"))
              .agg(F.sum("tenths").alias("tenths")))
    w = Window.partitionBy("age_band").orderBy(F.desc("tenths"), F.asc("category"))
    ranked = (scored.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= top)
              .withColumn("text", F.concat(F.col("category"), F.lit(" ("),
                                           _display_score(F.col("tenths")), F.lit(")"))))
    wide = ranked.groupBy("age_band").pivot("__r", list(range(1, top + 1))).agg(F.first("text"))
    return (band_grid(spark).join(wide, "age_band", "left")
            .select("__pos", "age_band", *[F.coalesce(F.col(str(i)), F.lit("-")).alias(f"top_category_{i}")
                                           for i in range(1, top + 1)])
            .orderBy("__pos").drop("__pos"))


def age_top_price_band(spark: SparkSession, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Most frequent paid-price band per band; ties to the earliest order, then the cheaper band."""
    known = known_age_users(users)
    per_user = (orders.groupBy("user_id", price_band(F.col("price")).alias("price_band"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts")))
    counts = (per_user.join(known, "user_id").groupBy("age_band", "price_band")
              .agg(F.sum("n").alias("n"), F.min("first_ts").alias("first_ts")))
    best = counts.groupBy("age_band").agg(F.min_by(
        F.col("price_band"), F.struct(-F.col("n"), F.col("first_ts"),
                                      price_band_order(F.col("price_band")))).alias("top_price_band"))
    return (band_grid(spark).join(best, "age_band", "left")
            .select("__pos", "age_band", F.coalesce("top_price_band", F.lit("-")).alias("top_price_band"))
            .orderBy("__pos").drop("__pos"))


def age_leaders(summary: DataFrame) -> DataFrame:
    """Band with the best buyer rate, highest order value and most orders; ties to the youngest."""
    picks = []
    for m in ["buyer_rate_pct", "avg_order_value", "orders"]:
        value = F.col(m).cast("double")
        picks.append(F.min_by(F.struct(F.lit(m).alias("metric"), F.col("age_band"), value.alias("value")),
                              F.struct(-value, band_order(F.col("age_band")))).alias(m))
    return summary.agg(*picks).select(F.inline(F.array("buyer_rate_pct", "avg_order_value", "orders")))


def user_age_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_age_bands(Tables(spark, tables_dir).user_info)


def age_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_distribution(spark, Tables(spark, tables_dir).user_info)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return age_band_summary(spark, t.user_info, t.user_event_logs, t.order_info)


def _band_place() -> F.Column:
    return F.array_position(F.array(*[F.lit(b) for b in TARGET_BANDS]), F.col("age_band"))


def age_band_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    users, orders, active = t.user_info, t.order_info, materialize(activity(t.user_event_logs))
    summary = wide = age_band_summary(spark, users, active, orders)
    for details in (age_peak_hours(spark, users, active, orders), age_top_categories(spark, users, active, t.goods_info),
                    age_top_price_band(spark, users, orders)):
        wide = wide.join(details, "age_band", "left")
    save_report(age_hour_heatmap(spark, users, orders), "age_hour_heatmap")
    save_report(age_distribution(spark, users), "age_distribution")
    return save_report(wide, "age_band_summary").select(*summary.columns).orderBy(_band_place())


def age_hour_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return age_hour_heatmap(spark, t.user_info, t.order_info)


def age_peak_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return age_peak_hours(spark, t.user_info, activity(t.user_event_logs), t.order_info)


def age_top_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return age_top_categories(spark, t.user_info, activity(t.user_event_logs), t.goods_info)


def age_top_price_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return age_top_price_band(spark, t.user_info, t.order_info)


def age_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_leaders(_summary(spark, tables_dir))



# Reference SQL (DuckDB). Bands are spelled out as ranges of age.
_BAND_SQL = """CASE WHEN age < 20 THEN '10대'
  WHEN age < 24 THEN '20대 초반' WHEN age < 27 THEN '20대 중반' WHEN age < 30 THEN '20대 후반'
  WHEN age < 34 THEN '30대 초반' WHEN age < 37 THEN '30대 중반' WHEN age < 40 THEN '30대 후반'
  ELSE '40대 이상' END"""

_BANDS_CTE = """bands(pos, age_band) AS (VALUES (0, '10대'), (1, '20대 초반'), (2, '20대 중반'),
  (3, '20대 후반'), (4, '30대 초반'), (5, '30대 중반'), (6, '30대 후반'), (7, '40대 이상'))"""

AGE_DISTRIBUTION_SQL = f"""
WITH labels(pos, label) AS (VALUES (0, '10대'), (1, '20대 초반'), (2, '20대 중반'), (3, '20대 후반'),
  (4, '30대 초반'), (5, '30대 중반'), (6, '30대 후반'), (7, '40대 이상'), (8, '미정')),
c AS (SELECT CASE WHEN age IS NULL OR age < 0 THEN '미정' ELSE {_BAND_SQL} END AS label, count(*) AS n
      FROM user_info GROUP BY 1),
t AS (SELECT count(*) AS total FROM user_info)
SELECT l.label, coalesce(c.n, 0) AS count,
       CASE WHEN t.total > 0 THEN coalesce(c.n, 0) * 100.0 / t.total ELSE 0.0 END AS pct
FROM labels l LEFT JOIN c ON l.label = c.label CROSS JOIN t ORDER BY l.pos
"""

AGE_BAND_SUMMARY_SQL = f"""
WITH {_BANDS_CTE},
k AS (SELECT user_id, {_BAND_SQL} AS age_band FROM user_info WHERE age IS NOT NULL AND age >= 0),
v AS (SELECT age_band, count(DISTINCT user_id) AS visitors FROM k GROUP BY 1),
a AS (SELECT k.age_band, count(DISTINCT k.user_id) AS active FROM k
      WHERE k.user_id IN (SELECT user_id FROM user_event_logs) GROUP BY 1),
s AS (SELECT k.age_band, count(DISTINCT o.user_id) AS buyers, count(*) AS orders, sum(o.price) AS revenue
      FROM order_info o JOIN k ON o.user_id = k.user_id GROUP BY 1),
m AS (SELECT b.pos, b.age_band, coalesce(v.visitors, 0) AS visitors, coalesce(a.active, 0) AS active_users,
             coalesce(s.buyers, 0) AS buyers, coalesce(s.orders, 0) AS orders,
             CAST(coalesce(s.revenue, 0) AS BIGINT) AS revenue
      FROM bands b LEFT JOIN v USING (age_band) LEFT JOIN a USING (age_band) LEFT JOIN s USING (age_band))
SELECT age_band, visitors, active_users, buyers, orders, revenue,
       CASE WHEN visitors = 0 THEN 0.0 ELSE CAST(
         CASE WHEN 2 * (buyers * 10000 - (buyers * 10000 // visitors) * visitors) > visitors
                OR (2 * (buyers * 10000 - (buyers * 10000 // visitors) * visitors) = visitors
                    AND (buyers * 10000 // visitors) % 2 = 1)
              THEN buyers * 10000 // visitors + 1 ELSE buyers * 10000 // visitors END AS DOUBLE) / 100
       END AS buyer_rate_pct,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(
         CASE WHEN 2 * (revenue * 100 - (revenue * 100 // orders) * orders) > orders
                OR (2 * (revenue * 100 - (revenue * 100 // orders) * orders) = orders
                    AND (revenue * 100 // orders) % 2 = 1)
              THEN revenue * 100 // orders + 1 ELSE revenue * 100 // orders END AS DOUBLE) / 100
       END AS avg_order_value
FROM m ORDER BY pos
"""

AGE_HOUR_HEATMAP_SQL = f"""
WITH {_BANDS_CTE},
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
k AS (SELECT user_id, {_BAND_SQL} AS age_band FROM user_info WHERE age IS NOT NULL AND age >= 0),
c AS (SELECT k.age_band, strftime(o.timestamp, '%H') AS hour, count(*) AS n
      FROM order_info o JOIN k ON o.user_id = k.user_id GROUP BY 1, 2)
SELECT b.age_band, h.hour, coalesce(c.n, 0) AS orders
FROM bands b CROSS JOIN hours h LEFT JOIN c ON c.age_band = b.age_band AND c.hour = h.hour
ORDER BY b.pos, h.hour
"""

AGE_PEAK_HOURS_SQL = f"""
WITH {_BANDS_CTE},
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
k AS (SELECT user_id, {_BAND_SQL} AS age_band FROM user_info WHERE age IS NOT NULL AND age >= 0),
e AS (SELECT k.age_band, strftime(x.timestamp, '%H') AS hour, count(*) AS n
      FROM user_event_logs x JOIN k ON x.user_id = k.user_id GROUP BY 1, 2),
o AS (SELECT k.age_band, strftime(x.timestamp, '%H') AS hour, count(*) AS n
      FROM order_info x JOIN k ON x.user_id = k.user_id GROUP BY 1, 2),
g AS (SELECT b.pos, b.age_band, h.hour, coalesce(e.n, 0) AS ne, coalesce(o.n, 0) AS no
      FROM bands b CROSS JOIN hours h LEFT JOIN e ON e.age_band = b.age_band AND e.hour = h.hour
      LEFT JOIN o ON o.age_band = b.age_band AND o.hour = h.hour)
SELECT age_band, arg_min(hour, (-ne, hour)) AS peak_activity_hour, arg_min(hour, (-no, hour)) AS peak_order_hour
FROM g GROUP BY pos, age_band ORDER BY pos
"""

AGE_TOP_PRICE_BAND_SQL = f"""
WITH {_BANDS_CTE},
k AS (SELECT user_id, {_BAND_SQL} AS age_band FROM user_info WHERE age IS NOT NULL AND age >= 0),
c AS (SELECT k.age_band,
             CASE WHEN o.price < 10000 THEN 1 WHEN o.price < 20000 THEN 2 WHEN o.price < 30000 THEN 3
                  WHEN o.price < 50000 THEN 4 ELSE 5 END AS pb, count(*) AS n, min(o.timestamp) AS first_ts
      FROM order_info o JOIN k ON o.user_id = k.user_id GROUP BY 1, 2),
best AS (SELECT age_band, arg_min(pb, (-n, first_ts, pb)) AS pb FROM c GROUP BY age_band)
SELECT b.age_band, coalesce(['1만원 미만', '1만원대', '2만원대', '3~4만원대', '5만원 이상'][best.pb], '-')
         AS top_price_band
FROM bands b LEFT JOIN best ON best.age_band = b.age_band ORDER BY b.pos
"""

AGE_TOP_CATEGORIES_SQL = f"""
WITH {_BANDS_CTE},
k AS (SELECT user_id, {_BAND_SQL} AS age_band FROM user_info WHERE age IS NOT NULL AND age >= 0),
s AS (SELECT k.age_band, coalesce(g.category, '미분류') AS category,
             sum(CASE e.event_name WHEN 'enter_browser' THEN 1 WHEN 'add_my_goods' THEN 10 ELSE -10 END) AS tenths
      FROM user_event_logs e JOIN k ON e.user_id = k.user_id LEFT JOIN goods_info g ON e.event_goods_id = g.goods_id
      WHERE e.event_goods_id IS NOT NULL AND e.event_name IN ('enter_browser', 'add_my_goods', 'remove_my_goods')
      GROUP BY 1, 2),
r AS (SELECT age_band, category || ' (' || format('{{:,.1f}}', tenths / 10.0) || ')' AS txt,
             row_number() OVER (PARTITION BY age_band ORDER BY tenths DESC, category) AS rn FROM s)
SELECT b.age_band,
       coalesce(max(txt) FILTER (WHERE rn = 1), '-') AS top_category_1,
       coalesce(max(txt) FILTER (WHERE rn = 2), '-') AS top_category_2,
       coalesce(max(txt) FILTER (WHERE rn = 3), '-') AS top_category_3
FROM bands b LEFT JOIN r ON r.age_band = b.age_band GROUP BY b.pos, b.age_band ORDER BY b.pos
"""

USER_AGE_BANDS_SQL = """
SELECT user_id, age,
  CASE WHEN age IS NULL OR age < 0 THEN '미상' WHEN age < 20 THEN '10대'
       WHEN age < 24 THEN '20대 초반' WHEN age < 27 THEN '20대 중반' WHEN age < 30 THEN '20대 후반'
       WHEN age < 34 THEN '30대 초반' WHEN age < 37 THEN '30대 중반' WHEN age < 40 THEN '30대 후반'
       ELSE '40대 이상' END AS target_band,
  CASE WHEN age IS NULL OR age < 0 THEN '미상' WHEN age < 20 THEN '10대'
       WHEN age < 25 THEN '20대 초반' WHEN age < 30 THEN '20대 후반'
       WHEN age < 35 THEN '30대 초반' WHEN age < 40 THEN '30대 후반' ELSE '40대 이상' END AS half_decade_band,
  CASE WHEN age IS NULL OR age < 0 THEN '미상' WHEN age < 20 THEN '10대' WHEN age < 30 THEN '20대'
       WHEN age < 40 THEN '30대' ELSE '40대 이상' END AS decade
FROM user_info
"""

AGE_LEADERS_SQL = f"""
WITH {_BANDS_CTE}, s AS ({AGE_BAND_SUMMARY_SQL.strip().replace("FROM m ORDER BY pos", "FROM m")}),
r AS (SELECT s.*, b.pos FROM s JOIN bands b USING (age_band))
SELECT 'buyer_rate_pct' AS metric, arg_min(age_band, (-buyer_rate_pct, pos)) AS age_band, max(buyer_rate_pct) AS value FROM r
UNION ALL SELECT 'avg_order_value', arg_min(age_band, (-avg_order_value, pos)), max(avg_order_value) FROM r
UNION ALL SELECT 'orders', arg_min(age_band, (-orders, pos)), CAST(max(orders) AS DOUBLE) FROM r
"""
