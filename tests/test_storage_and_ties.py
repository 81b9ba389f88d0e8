"""Tables stored as folders, repeated vectors and reply attempts."""
from storelens.plans.replies import rewrite_descriptions
from storelens.sources.tables import read_table
from storelens.streaming.ingest import stream_event_ingest


def test_streams_read_tables_stored_as_folders(spark, sf_dir, tmp_path):
    events = read_table(spark, sf_dir, "user_event_logs").limit(500)
    events.repartition(3).write.parquet(f"{tmp_path}/in/user_event_logs.parquet")
    kept = stream_event_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/work")
    assert kept.count() == events.where("timestamp is not null and user_id is not null").count() > 0


def test_the_highest_attempt_counts_across_models(spark):
    # Made-up catalog items and model replies.
    catalog = spark.createDataFrame([(i, "n", "a long enough description", "c", "", "") for i in "12"],
                                    "item_id string, name string, description string, cat_1 string, cat_2 string, cat_3 string")
    replies = spark.createDataFrame(
        [("1", "a", "rewrite", 1, "first try", None), ("1", "b", "rewrite", 2, None, "timeout"),
         ("2", "a", "rewrite", 2, "from a", None), ("2", "b", "rewrite", 2, None, "timeout"), ("2", "b", "rewrite", 1, "old", None)],
        "item_id string, model_name string, task string, attempt int, reply string, error string")
    got = {r.item_id: (r.source, r.represent) for r in rewrite_descriptions(catalog, replies).collect()}
    assert got["1"][0] == "fallback" and got["2"] == ("model", "from a")
