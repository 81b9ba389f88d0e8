"""Whole jobs that write: table build and catalog preparation."""

import pytest
from pyspark.sql import functions as F

from storelens.session import new_work_dir
from storelens.sources.action_db import ConstraintViolation, load_action_tables
from storelens.sources.schemas import BEHAVIOUR_TABLES
from storelens.sources.store import read_current, read_together, write_together
from storelens.sources.tables import read_table
from storelens.streaming.ingest import append_batch, read_appended


def _tables(spark, folder):
    return {n: read_table(spark, folder, n) for n in BEHAVIOUR_TABLES}


def test_load_writes_every_row_and_registers_views(spark, sf_dir):
    out = new_work_dir(spark, "t")
    counts = {r.table_name: r.row_count for r in load_action_tables(spark, _tables(spark, sf_dir), out).collect()}
    for name in BEHAVIOUR_TABLES:
        assert counts[name] == read_table(spark, sf_dir, name).count()
    assert spark.table("event_enriched").count() == counts["user_event_logs"]
    assert spark.table("order_enriched").count() == counts["order_info"]
    again = {r.table_name: r.row_count for r in load_action_tables(spark, _tables(spark, sf_dir), out).collect()}
    assert again == counts


def test_load_fails_on_repeated_keys_and_leaves_nothing(spark, sf_dir):
    out = new_work_dir(spark, "t")
    tables = _tables(spark, sf_dir)
    tables["user_info"] = tables["user_info"].unionByName(tables["user_info"].limit(1))
    with pytest.raises(ConstraintViolation, match="user_info.user_id primary_key: 1"):
        load_action_tables(spark, tables, out)
    assert read_together(spark, out, BEHAVIOUR_TABLES) is None


def test_tables_change_together(spark, sf_dir):
    """A write that fails midway leaves all tables as they were."""
    out = new_work_dir(spark, "t")
    write_together({"a": spark.range(3), "b": spark.range(4)}, out)
    with pytest.raises(Exception, match="stopped"):
        write_together({"a": spark.range(5), "b": spark.range(6).where("raise_error('stopped') is null")}, out)
    assert {n: t.count() for n, t in read_together(spark, out, ["a", "b"]).items()} == {"a": 3, "b": 4}


def test_appended_rows_are_read_from_their_folders_alone(spark, capsys):
    out = new_work_dir(spark, "t")
    for batch in range(2):
        append_batch(spark.range(20).selectExpr("id", "int(id % 5) AS key_bucket"), batch, out, "q", ["key_bucket"])
    rows = read_appended(spark, out, where=F.col("key_bucket").isin([1, 3]))
    assert sorted(r.id for r in rows.collect()) == sorted(2 * [i for i in range(20) if i % 5 in (1, 3)])
    rows.explain("formatted")
    assert "PartitionFilters: [key_bucket" in capsys.readouterr().out


def test_prepare_catalog_reuses_splits_unless_overwriting(spark, sf_dir):
    from storelens.plans.catalog_prep import prepare_catalog
    raw = read_table(spark, sf_dir, "goods_catalog")
    out = new_work_dir(spark, "t")
    first = {r.item_id: r.split for r in prepare_catalog(spark, raw, out).collect()}
    second = {r.item_id: r.split for r in prepare_catalog(spark, raw, out, seed=7).collect()}
    assert first == second
    third = {r.item_id: r.split for r in prepare_catalog(spark, raw, out, seed=7, overwrite=True).collect()}
    assert third != first and set(third) == set(first)
    assert read_current(spark, f"{out}/taxonomy").count() > 0
    quarantined = read_current(spark, f"{out}/quarantine").collect()
    assert all(r.cat_1.strip() == "" for r in quarantined)
