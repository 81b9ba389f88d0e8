"""The five analyses compared with reference SQL on DuckDB, plus hand-worked rules."""

import os

import pytest
from pyspark.sql import functions as F

from storelens.plans import age, shops
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shop_totals_match_reference_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = shops.shop_target_match_job(spark, path).select("shop_name", "target_age_raw", "buyers",
                                                         "orders", "revenue")
    assert_same_rows(df, duck_for(path), shops.SHOP_NAME_TOTALS_SQL)


def test_age_bands_hand_cases(spark):
    from storelens.plans.age import user_age_bands
    users = spark.createDataFrame(
        [("a", None), ("b", -1), ("c", 0), ("d", 19), ("e", 20), ("f", 23), ("g", 24), ("h", 26),
         ("i", 27), ("j", 29), ("k", 34), ("l", 35), ("m", 39), ("n", 40), ("o", 69)],
        "user_id string, age bigint")
    got = {r.user_id: (r.target_band, r.half_decade_band, r.decade)
           for r in user_age_bands(users).collect()}
    assert got["a"] == ("미상", "미상", "미상") and got["b"] == ("미상", "미상", "미상")
    assert got["c"] == ("10대", "10대", "10대")
    assert got["f"] == ("20대 초반", "20대 초반", "20대")
    assert got["g"] == ("20대 중반", "20대 초반", "20대")
    assert got["h"] == ("20대 중반", "20대 후반", "20대")
    assert got["i"] == ("20대 후반", "20대 후반", "20대")
    assert got["l"] == ("30대 중반", "30대 후반", "30대")
    assert got["n"] == ("40대 이상", "40대 이상", "40대 이상")


def test_shop_target_parsing(spark):
    df = spark.createDataFrame(
        [(1, " 20대 중반 / 20대 중반//30대 초반 ", "x"), (2, None, "y"), (3, "전연령", "z"),
         (4, "", "w"), (5, "30~40대/20대 후반", "v")],
        "shop_id bigint, age string, name string")
    got = {r.shop_id: (r.target_bands, r.target_decades)
           for r in shops.shop_target_bands(df.withColumn("category", F.lit(None)).withColumn(
               "style", F.lit(None))).collect()}
    assert got[1] == (["20대 중반", "30대 초반"], ["20대", "30대"])
    assert got[2] == ([], [])
    assert got[3] == ([], [])
    assert got[4] == ([], [])
    assert got[5] == (["20대 후반"], ["20대"])


def test_rounding_halves(spark):
    from storelens.functions.rounding import pct_half_even, pct_half_up
    df = spark.createDataFrame([(1, 8), (1, 16), (3, 16), (0, 0)], "n long, d long")
    rows = df.select(pct_half_up(F.col("n"), F.col("d")).alias("u"),
                     pct_half_even(F.col("n"), F.col("d")).alias("e")).collect()
    assert [(r.u, r.e) for r in rows] == [(12.5, 12.5), (6.25, 6.25), (18.75, 18.75), (None, None)]
    df2 = spark.createDataFrame([(1, 800), (3, 800), (5, 800)], "n long, d long")
    rows = df2.select(pct_half_up(F.col("n"), F.col("d")).alias("u"),
                      pct_half_even(F.col("n"), F.col("d")).alias("e")).collect()
    # 0.125 -> 0.13 / 0.12, 0.375 -> 0.38 / 0.38, 0.625 -> 0.63 / 0.62
    assert [(r.u, r.e) for r in rows] == [(0.13, 0.12), (0.38, 0.38), (0.63, 0.62)]
