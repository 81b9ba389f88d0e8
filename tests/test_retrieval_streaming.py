"""Neighbour search against brute force, vote rules, and streams against batch results."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from storelens.plans.retrieval import label_audit
from storelens.session import new_work_dir


def test_label_audit_equals_plain_version(spark):
    """Made-up records: one encoder's vectors follow the label, some labels are wrong."""
    rng = np.random.default_rng(6)
    middles = np.eye(3, 4) * 3
    right = [i % 3 for i in range(90)]
    label = {f"r{i:02d}": "ABC"[(c + (i % 10 == 0)) % 3] for i, c in enumerate(right)}
    vectors = {(m, f"r{i:02d}"): (middles[c] + rng.normal(size=4) * 0.3).round(2).tolist()
               for m in ("one", "two") for i, c in enumerate(right) if (m, i) != ("two", 20)}
    records = spark.createDataFrame(list(label.items()), "item_id string, label string")
    table = spark.createDataFrame([(i, m, True, False, 8, v) for (m, i), v in vectors.items()] * 2,
                                  "item_id string, model_name string, normalized boolean, e5_prefix boolean, max_length int, embedding array<double>")
    want = []
    for item, own in label.items():
        votes, same = set(), 0
        for m in ("one", "two"):
            if (m, item) not in vectors:
                votes.add(None)
                continue
            near = sorted((-float(np.einsum("d,d->", vectors[m, item], v)), j) for (n, j), v in vectors.items() if n == m and j != item)[:10]
            score = {}
            for rank, (_, j) in enumerate(near, 1):
                s, best, hits = score.get(label[j], (0, -rank, 0))
                score[label[j]] = (s + 1 / (1 + rank), best, hits + 1)
                same += label[j] == own
            votes.add(max(score, key=score.get))
        if len(votes) == 1 and votes != {own}:
            want.append((item, own, votes.pop(), same))
    assert len(want) >= 5
    assert sorted(map(tuple, label_audit(records, table).collect())) == want


def test_streams_equal_batch(spark, sf_dir):
    from storelens.plans.hourly import hourly_funnel_job
    from storelens.plans.views import last_touch_job
    from storelens.session import new_work_dir
    from storelens.streaming.ingest import stream_event_ingest
    from storelens.streaming.live import stream_hourly_funnel, stream_last_touch
    from tests.conftest import rows_of_spark
    assert rows_of_spark(stream_hourly_funnel(spark, sf_dir, sf_dir, new_work_dir(spark, "t"))) == \
        rows_of_spark(hourly_funnel_job(spark, sf_dir))
    assert sorted(rows_of_spark(stream_last_touch(spark, sf_dir, sf_dir, new_work_dir(spark, "t"))), key=repr) == \
        sorted(rows_of_spark(last_touch_job(spark, sf_dir)), key=repr)
    work = new_work_dir(spark, "t")
    first = stream_event_ingest(spark, sf_dir, work).count()
    again = stream_event_ingest(spark, sf_dir, work).count()
    events = spark.read.parquet(os.path.join(sf_dir, "user_event_logs.parquet"))
    valid = events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull()).count()
    assert first == again == valid


def _write_chunks(src, dst, table, chunks, seed):
    import pyarrow.parquet as pq
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(t.num_rows)
    paths = []
    for i, idx in enumerate(np.array_split(order, chunks)):
        path = os.path.join(dst, f"{table}-{i:02d}.parquet")
        paths.append((path, t.take(idx)))
    return paths


def test_streams_in_many_batches_with_restart(spark, sf_dir):
    import tempfile

    import pyarrow.parquet as pq

    from storelens.plans.hourly import hourly_funnel_job
    from storelens.plans.views import last_touch_job
    from storelens.session import new_work_dir
    from storelens.streaming.live import stream_hourly_funnel, stream_last_touch
    from tests.conftest import rows_of_spark

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Rows in shuffled order, so late rows and orders ahead of their views occur across batches.
    chunks = (_write_chunks(sf_dir, folder, "user_event_logs", 4, 1)
              + _write_chunks(sf_dir, folder, "order_info", 3, 2))
    first, rest = chunks[:2] + chunks[4:5], chunks[2:4] + chunks[5:]
    hourly_dir, touch_dir = new_work_dir(spark, "t"), new_work_dir(spark, "t")
    for path, table in first:
        pq.write_table(table, path)
    stream_hourly_funnel(spark, folder, folder, hourly_dir, max_files=1)
    stream_last_touch(spark, folder, folder, touch_dir, max_files=1)
    for path, table in rest:
        pq.write_table(table, path)
    funnel = stream_hourly_funnel(spark, folder, folder, hourly_dir, max_files=1)
    touch = stream_last_touch(spark, folder, folder, touch_dir, max_files=1)
    assert rows_of_spark(funnel) == rows_of_spark(hourly_funnel_job(spark, sf_dir))
    assert sorted(rows_of_spark(touch), key=repr) == sorted(rows_of_spark(last_touch_job(spark, sf_dir)), key=repr)


def test_retrieve_examples_slots(spark, sf_dir):
    from storelens.plans.retrieval import knn_join, retrieve_examples, split_records
    from storelens.sources.catalog import read_catalog_table
    from storelens.sources.tables import read_table
    recs = split_records(read_catalog_table(spark, sf_dir))
    vectors = read_table(spark, sf_dir, "item_vectors")
    rows = retrieve_examples(recs, vectors).collect()
    neighbors = {}
    for r in knn_join(recs, vectors, 3).collect():
        neighbors.setdefault((r.model_name, r.query_id), []).append((r["rank"], r.neighbor_id))
    train = {r.item_id: r.label for r in recs.where(F.col("split") == "train").collect()}
    by_query = {}
    for r in rows:
        by_query.setdefault((r.model_name, r.query_id), []).append(r)
    for key, slots in by_query.items():
        assert sorted(s.slot for s in slots) == [1, 2, 3]
        expected = [n for _, n in sorted(neighbors.get(key, [])) if n in train][:3]
        got = [s.example_id for s in sorted(slots, key=lambda s: s.slot)]
        assert got == expected + [None] * (3 - len(expected))
        for s in slots:
            assert (s.label == train[s.example_id]) if s.example_id else (s.label == s.title == "")


def test_embedding_refresh_empties_after_merge(spark, sf_dir):
    from storelens.plans.catalog_prep import labelled_records
    from storelens.plans.retrieval import embedding_refresh, usable_vectors
    from storelens.sources.catalog import read_catalog_table
    from storelens.sources.tables import read_table
    recs = labelled_records(read_catalog_table(spark, sf_dir))
    vectors = read_table(spark, sf_dir, "item_vectors")
    todo = embedding_refresh(recs, vectors).cache()
    assert todo.count() > 0
    assert todo.join(usable_vectors(vectors), ["item_id", "model_name", "normalized", "e5_prefix",
                                               "max_length"], "left_semi").count() == 0
    dims = {r.model_name: r.d for r in usable_vectors(vectors).groupBy("model_name")
            .agg(F.max(F.size("embedding")).alias("d")).collect()}
    # Made-up vectors standing in for an encoder's output.
    fresh = todo.select("item_id", "model_name", "normalized", "e5_prefix", "max_length",
                        F.array_repeat(F.lit(0.5).cast("float"), F.element_at(
                            F.create_map(*[x for m, d in dims.items() for x in (F.lit(m), F.lit(d))]),
                            F.col("model_name"))).alias("embedding"),
                        F.current_timestamp().cast("timestamp_ntz").alias("encoded_at"))
    merged = vectors.unionByName(fresh)
    assert embedding_refresh(recs, merged).count() == 0


def test_complete_models_reports_missing_split(spark, sf_dir):
    from storelens.plans.retrieval import complete_models, split_records
    from storelens.sources.catalog import read_catalog_table
    from storelens.sources.tables import read_table
    recs = split_records(read_catalog_table(spark, sf_dir))
    vectors = read_table(spark, sf_dir, "item_vectors")
    valid_ids = recs.where(F.col("split") == "valid").select("item_id")
    without_valid = (vectors.join(valid_ids.withColumn("__v", F.lit(1)), "item_id", "left")
                     .where(~((F.col("model_name") == "e5-style-base") & F.col("__v").isNotNull())).drop("__v"))
    got = {r.model_name: (r.complete, r.missing_splits) for r in complete_models(recs, without_valid).collect()}
    assert got["e5-style-base"] == (False, ["valid"])
    assert got["mini-sent-ko-256"] == (True, [])
