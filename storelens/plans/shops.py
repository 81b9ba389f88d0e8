"""Shop targeting analysis: do shops sell to the age bands they target?

Groups are shop names, so namesakes merge; a name takes the target text of
its lowest shop id that has an order. Orders are reduced to one row per
(shop, buyer) before joining shops and users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.bands import TARGET_BANDS, UNKNOWN, band_order, target_band
from storelens.functions.rounding import mean_half_even, pct_half_even
from storelens.functions.text import strip
from storelens.sources.store import save_report
from storelens.sources.tables import Tables

# Prefixes of target tokens and the decade each maps to.
DECADE_PREFIXES = [("10대", "10대"), ("20대", "20대"), ("30대", "30대"), ("40대", "40대 이상")]

MATCH_COLUMNS = ["shop_name", "target_age_raw", "target_bands", "buyers", "orders", "revenue",
                 "avg_order_value", "match_rate_pct"]


def _tokens(raw: F.Column) -> F.Column:
    parts = F.split(F.coalesce(raw, F.lit("")), "/")
    return F.filter(F.transform(parts, lambda t: strip(t)), lambda t: t != F.lit(""))


def target_bands(raw: F.Column) -> F.Column:
    """Target bands named exactly in the ``/``-separated text, first-seen order, no repeats."""
    allowed = F.array(*[F.lit(b) for b in TARGET_BANDS])
    return F.array_distinct(F.filter(_tokens(raw), lambda t: F.array_contains(allowed, t)))


def target_decades(raw: F.Column) -> F.Column:
    """Decades of the tokens by prefix, first-seen order, no repeats."""
    def to_decade(t):
        expr = None
        for prefix, label in DECADE_PREFIXES:
            cond = t.startswith(prefix)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr
    return F.array_distinct(F.filter(F.transform(_tokens(raw), to_decade), lambda t: t.isNotNull()))


def shop_target_bands(shops: DataFrame) -> DataFrame:
    """Each shop's target text parsed into target bands and decades."""
    return shops.select("shop_id", F.col("age").alias("target_age_raw"),
                        target_bands(F.col("age")).alias("target_bands"),
                        target_decades(F.col("age")).alias("target_decades"))


def _name_band_facts(orders: DataFrame, shops: DataFrame, users: DataFrame, *by: str) -> DataFrame:
    """(shop_name, shop_id, user_id, age_band, n, rev) for orders of known shops, kept apart by the columns ``by``.

    ``age_band`` is NULL for buyers of unknown age.
    """
    per_pair = orders.groupBy("shop_id", "user_id", *by).agg(F.count(F.lit(1)).alias("n"),
                                                        F.sum("price").alias("rev"))
    known = (users.where(F.col("age").isNotNull() & (F.col("age") >= 0))
             .select("user_id", target_band(F.col("age")).alias("age_band")))
    return (per_pair.join(shops.select("shop_id", F.col("name").alias("shop_name"), "age"), "shop_id")
            .join(known, "user_id", "left"))


def _name_band_summary(orders: DataFrame, shops: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (shop name, buyer band): orders, revenue, distinct buyers, first shop.

    ``first_shop`` carries the target text of the lowest shop id (should an
    id ever repeat, its greatest non-NULL text, so the choice is stable).

    The band is NULL for buyers of unknown age; such rows keep the name
    present without adding to any measure.
    """
    return (_name_band_facts(orders, shops, users)
            .groupBy("shop_name", "age_band")
            .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"),
                 F.count_distinct("user_id").alias("buyers"),
                 F.max(F.struct((-F.col("shop_id")).alias("k"), "age")).alias("first_shop")))


def shop_target_match(orders: DataFrame, shops: DataFrame, users: DataFrame) -> DataFrame:
    """Per shop name: known-age orders, buyers, revenue, order value and target match rate."""
    per_band = _name_band_summary(orders, shops, users)
    known = F.col("age_band").isNotNull()
    per_name = per_band.groupBy("shop_name").agg(
        F.max("first_shop")["age"].alias("__raw"),
        F.sum(F.when(known, F.col("n"))).alias("orders"),
        F.sum(F.when(known, F.col("rev"))).alias("revenue"),
        F.sum(F.when(known, F.col("buyers"))).alias("buyers"),
        F.collect_list(F.when(known, F.struct("age_band", "n"))).alias("__band_orders"))
    bands = target_bands(F.col("__raw"))
    with_target = per_name.select(
        "shop_name",
        F.when(F.col("__raw").isNull() | (F.col("__raw") == ""), F.lit("-"))
        .otherwise(F.col("__raw")).alias("target_age_raw"),
        F.when(F.size(bands) == 0, F.array(F.lit(UNKNOWN))).otherwise(bands).alias("target_bands"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        "__band_orders")
    matched = F.aggregate(
        F.filter("__band_orders", lambda s: F.array_contains(F.col("target_bands"), s["age_band"])),
        F.lit(0).cast("long"), lambda acc, s: acc + s["n"])
    return (with_target
            .withColumn("avg_order_value", mean_half_even(F.col("revenue"), F.col("orders"), zero=0.0))
            .withColumn("match_rate_pct", pct_half_even(matched, F.col("orders"), zero=0.0))
            .select(*MATCH_COLUMNS)
            .orderBy(F.asc("match_rate_pct"), F.desc("orders"), F.asc_nulls_first("shop_name")))


def shop_weekly_trend(orders: DataFrame, shops: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, buyers and target match rate per shop name and week (from Monday), for buyers of known age.

    A name has the same target in all weeks: that of its lowest shop id with an order.
    """
    day = F.to_date("timestamp")
    weekly = (_name_band_facts(orders.withColumn("week_start", F.date_sub(day, F.weekday(day))), shops, users, "week_start")
              .groupBy("shop_name", "week_start", "age_band")
              .agg(F.sum("n").alias("n"), F.count_distinct("user_id").alias("buyers"),
                   F.max(F.struct((-F.col("shop_id")).alias("k"), "age")).alias("first_shop")))
    target = target_bands(F.max("first_shop").over(Window.partitionBy("shop_name"))["age"])
    return (weekly.withColumn("target", target).where(F.col("age_band").isNotNull())
            .groupBy("shop_name", "week_start")
            .agg(F.sum("n").alias("orders"), F.sum("buyers").alias("buyers"),
                 F.sum(F.when(F.array_contains("target", F.col("age_band")), F.col("n")).otherwise(0)).alias("matched"))
            .select("shop_name", "week_start", "orders", "buyers",
                    pct_half_even(F.col("matched"), F.col("orders"), zero=0.0).alias("match_rate_pct")))


def shop_buyer_tiers(orders: DataFrame, shops: DataFrame, users: DataFrame, tiers: int = 3) -> DataFrame:
    """Top three tiers of buyer age bands by distinct buyers, with their combined share.

    Bands tied on buyers form one tier, listed in age order.
    """
    per_band_all = _name_band_summary(orders, shops, users)
    names = per_band_all.select("shop_name").distinct()
    per_band = per_band_all.where(F.col("age_band").isNotNull()).select("shop_name", "age_band", "buyers")
    w_total = Window.partitionBy("shop_name")
    w_tier = Window.partitionBy("shop_name").orderBy(F.desc("buyers"))
    ranked = (per_band.withColumn("__total", F.sum("buyers").over(w_total))
              .withColumn("__tier", F.dense_rank().over(w_tier)).where(F.col("__tier") <= tiers))
    per_tier = (ranked.groupBy("shop_name", "__tier", "__total")
                .agg(F.sort_array(F.collect_list(F.struct(band_order(F.col("age_band")).alias("o"),
                                                          F.col("age_band")))).alias("__bands"),
                     F.sum("buyers").alias("__count")))
    pct = pct_rounded_whole(F.col("__count"), F.col("__total"))
    text = F.concat(F.array_join(F.transform("__bands", lambda s: s["age_band"]), "/"),
                    F.lit(" ("), pct.cast("string"), F.lit("%)"))
    wide = (per_tier.withColumn("text", text).groupBy("shop_name")
            .pivot("__tier", list(range(1, tiers + 1))).agg(F.first("text"))
            .withColumnRenamed("shop_name", "__n"))
    return (names.join(wide, names["shop_name"].eqNullSafe(wide["__n"]), "left")
            .select("shop_name",
                    *[F.coalesce(F.col(f"`{i}`"), F.lit("-")).alias(f"actual_top_{i}_summary")
                      for i in range(1, tiers + 1)]))


def pct_rounded_whole(num: F.Column, den: F.Column) -> F.Column:
    """``num * 100 / den`` rounded to a whole number, exact halves to even."""
    n = num.cast("long") * 100
    q = F.call_function("div", n, den)
    r = n - q * den
    return (F.when(r * 2 > den, q + 1).when((r * 2 == den) & (q % 2 == 1), q + 1).otherwise(q))


def _match_with_top(match: DataFrame, tiers: DataFrame) -> DataFrame:
    t = tiers.select(F.col("shop_name").alias("__n"), "actual_top_1_summary")
    return match.join(t, match["shop_name"].eqNullSafe(t["__n"]), "left").drop("__n")


def mistargeted_shops(match: DataFrame, tiers: DataFrame, min_orders: int = 10) -> DataFrame:
    """Shops with a usable target and enough known-age orders, lowest match rate first."""
    j = _match_with_top(match, tiers)
    return (j.where(~F.array_contains("target_bands", UNKNOWN) & (F.col("actual_top_1_summary") != "-")
                    & (F.col("orders") >= min_orders))
            .orderBy(F.asc("match_rate_pct"), F.desc("orders"), F.asc_nulls_first("shop_name")))


def untargeted_shops(match: DataFrame, tiers: DataFrame, min_orders: int = 10) -> DataFrame:
    """Shops without a usable target but with enough known-age orders, busiest first."""
    j = _match_with_top(match, tiers)
    return (j.where(F.array_contains("target_bands", UNKNOWN) & (F.col("actual_top_1_summary") != "-")
                    & (F.col("orders") >= min_orders))
            .orderBy(F.desc("orders"), F.asc_nulls_first("shop_name")))


def shop_leaders(match: DataFrame, tiers: DataFrame, min_orders: int = 10) -> DataFrame:
    """Most orders, lowest target match and highest order value among busy shops."""
    j = _match_with_top(match, tiers).where(F.col("actual_top_1_summary") != "-")
    order_key = [F.col("match_rate_pct"), -F.col("orders"), F.col("shop_name")]

    def pick(metric, value, cond, key):
        v = value.cast("double")
        return (j.where(cond).agg(F.min_by(F.struct(F.lit(metric).alias("metric"), F.col("shop_name"),
                                                    v.alias("value"),
                                                    F.col("actual_top_1_summary").alias("top_tier")),
                                           F.struct(*key)).alias("b"))
                .where(F.col("b").isNotNull()).select("b.*"))

    most = pick("most_orders", F.col("orders"), F.lit(True), [-F.col("orders"), *order_key])
    lowest = pick("lowest_match", F.col("match_rate_pct"),
                  ~F.array_contains("target_bands", UNKNOWN) & (F.col("orders") >= min_orders),
                  [F.col("match_rate_pct"), -F.col("orders"), F.col("shop_name")])
    aov = pick("highest_avg_order_value", F.col("avg_order_value"), F.col("orders") >= min_orders,
               [-F.col("avg_order_value"), *order_key])
    return most.unionByName(lowest).unionByName(aov)


def shop_target_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_target_bands(Tables(spark, tables_dir).shop_info)


def shop_target_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    match, tiers = (f(t.order_info, t.shop_info, t.user_info) for f in (shop_target_match, shop_buyer_tiers))
    tiers = tiers.withColumnRenamed("shop_name", "__n")
    table = match.join(tiers, match["shop_name"].eqNullSafe(tiers["__n"]), "left").drop("__n")
    order = [F.asc("match_rate_pct"), F.desc("orders"), F.asc_nulls_first("shop_name")]
    return save_report(table, "shop_target_match").select(*MATCH_COLUMNS).orderBy(*order)


def shop_weekly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shop_weekly_trend(t.order_info, t.shop_info, t.user_info)


def shop_buyer_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shop_buyer_tiers(t.order_info, t.shop_info, t.user_info)


def _match_and_tiers(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return (shop_target_match(t.order_info, t.shop_info, t.user_info),
            shop_buyer_tiers(t.order_info, t.shop_info, t.user_info))


def mistargeted_shops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mistargeted_shops(*_match_and_tiers(spark, tables_dir))


def untargeted_shops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return untargeted_shops(*_match_and_tiers(spark, tables_dir))


def shop_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_leaders(*_match_and_tiers(spark, tables_dir))


# Reference SQL (DuckDB) for the per-name totals of the target match: target
# text, known-age buyers, orders and revenue. Tokens are split on '/',
# trimmed, and kept when they name a band exactly.
SHOP_NAME_TOTALS_SQL = """
WITH k AS (
  SELECT user_id, CASE WHEN age < 20 THEN '10대'
    WHEN age < 24 THEN '20대 초반' WHEN age < 27 THEN '20대 중반' WHEN age < 30 THEN '20대 후반'
    WHEN age < 34 THEN '30대 초반' WHEN age < 37 THEN '30대 중반' WHEN age < 40 THEN '30대 후반'
    ELSE '40대 이상' END AS band
  FROM user_info WHERE age IS NOT NULL AND age >= 0),
os AS (SELECT o.*, s.name, s.age AS target FROM order_info o JOIN shop_info s ON o.shop_id = s.shop_id),
first AS (SELECT name, min(shop_id) AS sid FROM os GROUP BY name),
tgt AS (SELECT f.name, max(s.age) AS raw FROM first f JOIN shop_info s ON s.shop_id = f.sid GROUP BY f.name),
parsed AS (
  SELECT name, raw,
         list_distinct_ordered AS bands
  FROM (SELECT name, raw,
               list_filter(
                 [trim(x, ' ' || chr(9) || chr(10) || chr(13)) FOR x IN string_split(coalesce(raw, ''), '/')],
                 lambda x: x IN ('10대', '20대 초반', '20대 중반', '20대 후반', '30대 초반', '30대 중반',
                            '30대 후반', '40대 이상')) AS list_distinct_ordered
        FROM tgt)),
m AS (SELECT os.name, count(*) AS orders, sum(os.price) AS revenue, count(DISTINCT os.user_id) AS buyers,
             count(*) FILTER (WHERE list_contains(p.bands, k.band)) AS matched
      FROM os JOIN k ON os.user_id = k.user_id JOIN parsed p ON p.name IS NOT DISTINCT FROM os.name
      GROUP BY os.name)
SELECT p.name AS shop_name, CASE WHEN p.raw IS NULL OR p.raw = '' THEN '-' ELSE p.raw END AS target_age_raw,
       coalesce(m.buyers, 0) AS buyers, coalesce(m.orders, 0) AS orders,
       CAST(coalesce(m.revenue, 0) AS BIGINT) AS revenue
FROM parsed p LEFT JOIN m ON p.name IS NOT DISTINCT FROM m.name
"""

SHOP_BUYER_TIERS_SQL = """
WITH bands(pos, band) AS (VALUES (1, '10대'), (2, '20대 초반'), (3, '20대 중반'), (4, '20대 후반'),
  (5, '30대 초반'), (6, '30대 중반'), (7, '30대 후반'), (8, '40대 이상')),
k AS (
  SELECT user_id, CASE WHEN age < 20 THEN '10대'
    WHEN age < 24 THEN '20대 초반' WHEN age < 27 THEN '20대 중반' WHEN age < 30 THEN '20대 후반'
    WHEN age < 34 THEN '30대 초반' WHEN age < 37 THEN '30대 중반' WHEN age < 40 THEN '30대 후반'
    ELSE '40대 이상' END AS band
  FROM user_info WHERE age IS NOT NULL AND age >= 0),
os AS (SELECT o.user_id, s.name FROM order_info o JOIN shop_info s ON o.shop_id = s.shop_id),
names AS (SELECT DISTINCT name FROM os),
nb AS (SELECT os.name, k.band, count(DISTINCT os.user_id) AS buyers FROM os JOIN k ON os.user_id = k.user_id
       GROUP BY os.name, k.band),
ranked AS (SELECT nb.*, b.pos, sum(buyers) OVER (PARTITION BY name) AS total,
                  dense_rank() OVER (PARTITION BY name ORDER BY buyers DESC) AS tier
           FROM nb JOIN bands b ON b.band = nb.band),
tiers AS (SELECT name, tier, string_agg(band, '/' ORDER BY pos) AS bands, sum(buyers) AS cnt, any_value(total) AS total
          FROM ranked WHERE tier <= 3 GROUP BY name, tier),
txt AS (SELECT name, tier, bands || ' (' || CAST(
          CASE WHEN 2 * (cnt * 100 - (cnt * 100 // total) * total) > total
                 OR (2 * (cnt * 100 - (cnt * 100 // total) * total) = total AND (cnt * 100 // total) % 2 = 1)
               THEN cnt * 100 // total + 1 ELSE cnt * 100 // total END AS VARCHAR) || '%)' AS t FROM tiers)
SELECT n.name AS shop_name,
       coalesce(max(t) FILTER (WHERE tier = 1), '-') AS actual_top_1_summary,
       coalesce(max(t) FILTER (WHERE tier = 2), '-') AS actual_top_2_summary,
       coalesce(max(t) FILTER (WHERE tier = 3), '-') AS actual_top_3_summary
FROM names n LEFT JOIN txt ON txt.name IS NOT DISTINCT FROM n.name GROUP BY n.name
"""

# Half-even percentage of integer columns a/b to 2 places, for the SQL below.
_HALF_EVEN_PCT = """CASE WHEN {b} = 0 THEN 0.0 ELSE CAST(
  CASE WHEN 2 * ({a} * {s} - ({a} * {s} // {b}) * {b}) > {b}
         OR (2 * ({a} * {s} - ({a} * {s} // {b}) * {b}) = {b} AND ({a} * {s} // {b}) % 2 = 1)
       THEN {a} * {s} // {b} + 1 ELSE {a} * {s} // {b} END AS DOUBLE) / 100 END"""

SHOP_TARGET_MATCH_SQL = f"""
WITH k AS (
  SELECT user_id, CASE WHEN age < 20 THEN '10대'
    WHEN age < 24 THEN '20대 초반' WHEN age < 27 THEN '20대 중반' WHEN age < 30 THEN '20대 후반'
    WHEN age < 34 THEN '30대 초반' WHEN age < 37 THEN '30대 중반' WHEN age < 40 THEN '30대 후반'
    ELSE '40대 이상' END AS band
  FROM user_info WHERE age IS NOT NULL AND age >= 0),
os AS (SELECT o.*, s.name FROM order_info o JOIN shop_info s ON o.shop_id = s.shop_id),
first AS (SELECT name, min(shop_id) AS sid FROM os GROUP BY name),
tgt AS (SELECT f.name, max(s.age) AS raw FROM first f JOIN shop_info s ON s.shop_id = f.sid GROUP BY f.name),
tokens AS (SELECT name, raw, list_filter(
             [trim(x, ' ' || chr(9) || chr(10) || chr(13)) FOR x IN string_split(coalesce(raw, ''), '/')],
             lambda x: x IN ('10대', '20대 초반', '20대 중반', '20대 후반', '30대 초반', '30대 중반',
                             '30대 후반', '40대 이상')) AS l FROM tgt),
parsed AS (SELECT name, raw, list_filter(l, lambda x, i: list_position(l, x) = i) AS bands FROM tokens),
m AS (SELECT os.name, count(*) AS orders, sum(os.price) AS revenue, count(DISTINCT os.user_id) AS buyers,
             count(*) FILTER (WHERE list_contains(p.bands, k.band)) AS matched
      FROM os JOIN k ON os.user_id = k.user_id JOIN parsed p ON p.name IS NOT DISTINCT FROM os.name
      GROUP BY os.name),
j AS (SELECT p.name, p.raw, p.bands, coalesce(m.buyers, 0) AS buyers, coalesce(m.orders, 0) AS orders,
             CAST(coalesce(m.revenue, 0) AS BIGINT) AS revenue, coalesce(m.matched, 0) AS matched
      FROM parsed p LEFT JOIN m ON p.name IS NOT DISTINCT FROM m.name)
SELECT name AS shop_name, CASE WHEN raw IS NULL OR raw = '' THEN '-' ELSE raw END AS target_age_raw,
       CASE WHEN len(bands) = 0 THEN ['미상'] ELSE bands END AS target_bands,
       buyers, orders, revenue,
       {_HALF_EVEN_PCT.format(a="revenue", b="orders", s=100)} AS avg_order_value,
       {_HALF_EVEN_PCT.format(a="matched", b="orders", s=10000)} AS match_rate_pct
FROM j ORDER BY match_rate_pct, orders DESC, shop_name NULLS FIRST
"""

MISTARGETED_SHOPS_SQL = f"""
WITH m AS ({SHOP_TARGET_MATCH_SQL.strip()}), t AS ({SHOP_BUYER_TIERS_SQL.strip()})
SELECT m.*, t.actual_top_1_summary FROM m JOIN t ON m.shop_name IS NOT DISTINCT FROM t.shop_name
WHERE NOT list_contains(m.target_bands, '미상') AND t.actual_top_1_summary <> '-' AND m.orders >= 10
ORDER BY m.match_rate_pct, m.orders DESC, m.shop_name NULLS FIRST
"""

UNTARGETED_SHOPS_SQL = f"""
WITH m AS ({SHOP_TARGET_MATCH_SQL.strip()}), t AS ({SHOP_BUYER_TIERS_SQL.strip()})
SELECT m.*, t.actual_top_1_summary FROM m JOIN t ON m.shop_name IS NOT DISTINCT FROM t.shop_name
WHERE list_contains(m.target_bands, '미상') AND t.actual_top_1_summary <> '-' AND m.orders >= 10
ORDER BY m.orders DESC, m.shop_name NULLS FIRST
"""

SHOP_LEADERS_SQL = f"""
WITH m AS ({SHOP_TARGET_MATCH_SQL.strip()}), t AS ({SHOP_BUYER_TIERS_SQL.strip()}),
j AS (SELECT m.*, t.actual_top_1_summary AS top FROM m JOIN t ON m.shop_name IS NOT DISTINCT FROM t.shop_name
      WHERE t.actual_top_1_summary <> '-'),
r AS (SELECT *, row_number() OVER (ORDER BY orders DESC, match_rate_pct, shop_name NULLS FIRST) AS r1,
             row_number() OVER (ORDER BY CASE WHEN NOT list_contains(target_bands, '미상') AND orders >= 10
                                              THEN 0 ELSE 1 END, match_rate_pct, orders DESC,
                                         shop_name NULLS FIRST) AS r2,
             row_number() OVER (ORDER BY CASE WHEN orders >= 10 THEN 0 ELSE 1 END, avg_order_value DESC,
                                         match_rate_pct, orders DESC, shop_name NULLS FIRST) AS r3
      FROM j)
SELECT 'most_orders' AS metric, shop_name, CAST(orders AS DOUBLE) AS value, top AS top_tier FROM r WHERE r1 = 1
UNION ALL SELECT 'lowest_match', shop_name, match_rate_pct, top FROM r
  WHERE r2 = 1 AND NOT list_contains(target_bands, '미상') AND orders >= 10
UNION ALL SELECT 'highest_avg_order_value', shop_name, avg_order_value, top FROM r WHERE r3 = 1 AND orders >= 10
"""
