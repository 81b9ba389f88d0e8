"""Visits, wish lists, trends, merged vectors, prompts and saved work."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storelens.operators.asof import with_known_keys
from storelens.plans import keywords, purchases, retrieval, shops, views, visits
from storelens.session import new_work_dir
from storelens.sources.action_db import column_counts, read_typed_csv
from storelens.sources.store import kept_folder
from storelens.sources.tables import Tables, read_table
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (visits.user_sessions_job, visits.USER_SESSIONS_SQL), (visits.wishlist_conversion_job, visits.WISHLIST_CONVERSION_SQL),
    (purchases.attribution_delay_job, purchases.ATTRIBUTION_DELAY_SQL), (purchases.buyer_retention_job, purchases.BUYER_RETENTION_SQL),
    (purchases.also_bought_job, purchases.ALSO_BOUGHT_SQL), (keywords.keyword_daily_trend_job, keywords.KEYWORD_DAILY_TREND_SQL),
    (retrieval.merge_new_vectors_job, retrieval.MERGE_NEW_VECTORS_SQL)])
def test_equals_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("large_basket", [0, 6, 1000])
def test_large_baskets_count_in_full(spark, large_basket):
    """Comparing goods by groups, by pairs or by both gives what comparing all pairs gives."""
    random = np.random.default_rng(4)
    # Made-up orders: many small baskets, two users who bought nearly everything, and one order without a user.
    pairs = [(u, int(g)) for u in range(60) for g in random.integers(0, 50, 5)]
    pairs += [(u, g) for u, left_out in ((100, 7), (101, 3)) for g in range(60) if g % left_out] + [(None, 1), (None, 2)]
    orders = pd.DataFrame(pairs, columns=["user_id", "goods_id"]).astype("Int64")
    goods = pd.DataFrame({"goods_id": range(1, 55)})
    con = duckdb.connect()
    con.register("order_info", orders)
    con.register("goods_info", goods)
    rows = spark.createDataFrame([(u, g) for u, g in pairs], "user_id long, goods_id long")
    assert_same_rows(purchases.also_bought(rows, spark.createDataFrame(goods), large_basket=large_basket), con, purchases.ALSO_BOUGHT_SQL)


def test_pairs_outside_groups_are_no_common_key(spark):
    pairs = spark.createDataFrame([(a, b, 1) for a in range(20) for b in range(a + 1, 20)], "a long, b long, small long")
    groups = spark.createDataFrame([(0, 0, 2), (1, 0, 2), (2, 2, 3)], "goods_id long, `group` long, n long")
    got = {(r.a, r.b): (r.ga, r.gb, r.grouped) for r in purchases.with_groups(pairs, groups).collect()}
    assert len(got) == 190 and got[0, 1] == (0, 0, True) and got[1, 2] == (0, 2, True) and got[1, 5] == (1, 5, False)
    outside = [keys for keys in got.values() if not keys[2]]
    assert len(set(outside)) == len(outside) == 187


def test_key_filter_keeps_every_match_and_moves_no_views(spark, sf_dir):
    rows = spark.range(20_000).select(F.col("id").alias("k"), F.lit("x").alias("s"))
    kept = {r.k for r in with_known_keys(rows, rows.where("k % 100 = 0").select(F.col("k").cast("int"), "s"), ["k", "s"]).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 220
    t = Tables(spark, sf_dir)
    plan = views.last_touch(t.order_info, t.user_event_logs)._jdf.queryExecution().executedPlan().toString()
    # Only one row per key and day may be brought together by key alone.
    by_key = [x for x in plan.splitlines() if "Exchange hashpartitioning(user_id" in x and "__bucket" not in x]
    assert len(by_key) == 1, by_key


def test_weekly_orders_add_up_to_the_shop_report(spark, sf_dir):
    t = Tables(spark, sf_dir)
    weekly = shops.shop_weekly_trend(t.order_info, t.shop_info, t.user_info).fillna("-", "shop_name").toPandas()
    total = shops.shop_target_match(t.order_info, t.shop_info, t.user_info).where("orders > 0").fillna("-", "shop_name").toPandas()
    assert all(d.weekday() == 0 for d in weekly.week_start)
    assert weekly.groupby("shop_name").orders.sum().to_dict() == total.set_index("shop_name").orders.to_dict()
    rate = (weekly.match_rate_pct * weekly.orders).groupby(weekly.shop_name).sum() / weekly.groupby("shop_name").orders.sum()
    assert (rate - total.set_index("shop_name").match_rate_pct).abs().max() < 0.02


def test_merging_again_changes_nothing(spark, sf_dir):
    old, new = read_table(spark, sf_dir, "item_vectors"), read_table(spark, sf_dir, "new_vectors")
    once = retrieval.merge_new_vectors(old, new)
    assert once.exceptAll(retrieval.merge_new_vectors(once, new)).count() == 0


def test_refresh_keeps_configurations_apart(spark):
    # Made-up vectors: item a has one for both lengths, item b for one only.
    rows = [("a", "m", True, False, n, [1.0, 2.0], None) for n in (128, 256)] + [("b", "m", True, False, 128, [1.0, 2.0], None)]
    vectors = spark.createDataFrame(rows, "item_id string, model_name string, normalized boolean, e5_prefix boolean, "
                                          "max_length int, embedding array<float>, encoded_at timestamp_ntz")
    records = spark.createDataFrame([("a", "x", "y"), ("b", "x", "y")], "item_id string, title string, description string")
    got = retrieval.embedding_refresh(records, vectors).collect()
    assert [(r.item_id, r.max_length) for r in got] == [("b", 256)]


def test_vector_store_asks_for_new_and_changed_texts_only(spark):
    # Made-up items; the encoder returns made-up vectors.
    def records(**titles):
        return spark.createDataFrame([(i, t, "d", s, "x") for s, (i, t) in zip(["train", "valid", "test"], titles.items())],
                                     "item_id string, title string, description string, split string, label string")

    def encode(items, day):
        rows = [(i, "m", True, False, 128, [float(day), 1.0], dt.datetime(2026, 9, day)) for i in items]
        return spark.createDataFrame(rows, "item_id string, model_name string, normalized boolean, e5_prefix boolean, "
                                           "max_length int, embedding array<float>, encoded_at timestamp_ntz")

    def listed(recs):
        return sorted(r.item_id for r in retrieval.embedding_refresh(recs, retrieval.read_vector_store(spark, folder)).collect())
    folder, first = new_work_dir(spark, "t"), records(a="one", b="two", c="three")
    assert retrieval.read_vector_store(spark, folder) is None
    retrieval.update_vector_store(folder, first, encode("ab", 1))
    assert listed(first) == ["c"]
    retrieval.update_vector_store(folder, first, encode("c", 2))
    assert listed(first) == []
    later = records(a="one", b="two changed", c="three")
    assert listed(later) == ["b"]
    store = retrieval.update_vector_store(folder, later, encode("b", 3))
    assert listed(later) == [] and store.count() == 3
    assert retrieval.complete_models(later, store).first().complete
    assert {r.query_id: r.neighbor_id for r in retrieval.knn_join(later, store).collect()} == {"b": "a", "c": "a"}


def test_prompts_hold_examples_but_not_the_answer(spark):
    # Made-up products; the query's own label occurs nowhere else.
    rows = [("q", "valid", "t {q}", "d\\q", "own"), ("a", "train", "ta", "da", "x"), ("b", "train", "tb", "db", "y")]
    recs = spark.createDataFrame(rows, "item_id string, split string, title string, description string, label string")
    vectors = spark.createDataFrame([(i, "m", True, False, 128, v, None) for i, v in (("q", [1.0, 0.0]), ("a", [0.9, 0.1]), ("b", [0.5, 0.5]))],
                                    "item_id string, model_name string, normalized boolean, e5_prefix boolean, "
                                    "max_length int, embedding array<float>, encoded_at timestamp_ntz")
    row, = retrieval.classification_prompts(recs, vectors).collect()
    assert row.candidate_categories == "- x\n- y" and row.candidate_categories in row.prompt
    assert ("- title: ta\n- description: da\n- category: x\n- title: tb\n- description: db\n- category: y\n"
            "- title: \n- description: \n- category: \n") in row.prompt
    assert row.prompt.endswith("- title: t {q}\n- description: d\\q") and "own" not in row.prompt


def test_csv_values_keep_commas_quotes_and_line_breaks(spark):
    # A made-up export with odd values.
    path = new_work_dir(spark, "t")
    text = '﻿style,shop_id,name,category,age\n"a,b", 1 ,"say ""hi""\nthere", ,20\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    table = read_typed_csv(spark, path, "shop_info")
    assert [tuple(r) for r in table.collect()] == [(1, 'say "hi"\nthere', None, "20", "a,b")]
    counts = {r.column_name: r[2:] for r in column_counts({"shop_info": table}).collect()}
    assert counts["category"] == (1, 1, 0) and counts["name"] == (1, 0, 1)


def test_folder_follows_the_rows(spark):
    rows = spark.range(10).select("id", F.lit(dt.date(2024, 1, 1)).alias("day"))
    assert kept_folder("t", rows) == kept_folder("t", rows.orderBy(F.desc("id"))) != kept_folder("t", rows.limit(9))


def test_large_csv_files_are_read_in_pieces(spark):
    # A made-up export in one file.
    path = new_work_dir(spark, "t")
    lines = ["shop_id,name,category,age,style"] + [f'{i},"shop ""{i}"", new",c,20,s' for i in range(2000)]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        table = read_typed_csv(spark, path, "shop_info")
        assert table.rdd.getNumPartitions() > 4
        assert {r.shop_id: r.name for r in table.collect()} == {i: f'shop "{i}", new' for i in range(2000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)


def test_vectors_of_a_model_are_merged_by_several_tasks(spark):
    # Made-up vectors of one model.
    schema = ("item_id string, model_name string, normalized boolean, e5_prefix boolean, max_length int, "
              "embedding array<float>, encoded_at timestamp_ntz")
    stored = spark.createDataFrame([(str(i), "m", True, False, 8, [1.0, float(i)], None) for i in range(50)], schema)
    merged = retrieval.merge_new_vectors(stored, stored.limit(5).withColumn("vector_id", F.lit(1).cast("long")))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan and merged.count() == 50


def test_more_activity_makes_more_tasks_for_visits(spark, monkeypatch):
    monkeypatch.setattr(visits, "TASK_ACTIVITY", 10)
    # Made-up users who all do the same: three events, and two more after a break.
    times = [dt.datetime(2026, 9, 1, 10) + dt.timedelta(minutes=m) for m in (0, 20, 40, 120, 140)]
    events = spark.createDataFrame([(t, f"U{u}", "enter_browser", 1, 1) for u in range(40) for t in times],
                                   "timestamp timestamp_ntz, user_id string, event_name string, event_goods_id long, event_shop_id long")
    orders = spark.createDataFrame([], "timestamp timestamp_ntz, user_id string, price long")
    got = visits.user_sessions(events, orders)
    assert got.rdd.getNumPartitions() == 40 * len(times) // 10
    assert {(r.user_id, r.session_start, r.events) for r in got.collect()} == {
        (f"U{u}", start, n) for u in range(40) for start, n in ((times[0], 3), (times[3], 2))}
