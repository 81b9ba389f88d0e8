"""Live hourly funnel and live last-touch attribution over streamed events and orders.

Events and orders are read as two file streams and unioned into one query,
so a single checkpoint orders all micro-batches and no two writers race.
Each micro-batch:

1. finds the attribution keys it touches: (user, goods, shop) of its new
   product views and new orders;
2. re-attributes only the orders of those keys, from the stored history of
   those keys plus the batch (history is stored bucketed by a hash of the
   user, so the lookup reads only matching buckets);
3. publishes the change: the funnel adds the batch's own hourly counts and
   the difference between new and old attributions per view hour; the
   attribution log appends the new rows of the touched keys, which
   supersede their earlier rows;
4. appends the batch to the stored history.

Every step is keyed by the batch id and skipped when already done, so a
batch replayed after a failure or restart changes nothing twice. Views that
arrive after their orders and rows of any lateness are handled because the
touched keys are re-attributed from their whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.bands import PRODUCT_VIEW, hour_of_day
from storelens.plans.hourly import HOURLY_COLUMNS, finish_hourly
from storelens.plans.views import ORDER_KEYS, last_touch
from storelens.sources.store import read_current, write_version
from storelens.streaming.ingest import append_batch, committed_batches, read_appended, read_stream

KEY_BUCKETS = 256
UNIFIED = ["kind", "timestamp", "user_id", "origin", "name", "goods_id", "shop_id", "price"]


def unified_stream(spark: SparkSession, events_folder: str, orders_folder: str,
                   max_files: int | None = None) -> DataFrame:
    """Events and orders as one stream of tagged rows."""
    ev = read_stream(spark, events_folder, "user_event_logs", max_files).select(
        F.lit("event").alias("kind"), "timestamp", "user_id", F.col("event_origin").alias("origin"),
        F.col("event_name").alias("name"), F.col("event_goods_id").alias("goods_id"),
        F.col("event_shop_id").alias("shop_id"), F.lit(None).cast("long").alias("price"))
    od = read_stream(spark, orders_folder, "order_info", max_files).select(
        F.lit("order").alias("kind"), "timestamp", "user_id", F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("string").alias("name"), "goods_id", "shop_id", "price")
    return ev.unionByName(od)


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(KEY_BUCKETS)).cast("int")


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    events = batch.where(F.col("kind") == "event").select(
        "timestamp", "user_id", F.col("origin").alias("event_origin"), F.col("name").alias("event_name"),
        F.col("goods_id").alias("event_goods_id"), F.col("shop_id").alias("event_shop_id"))
    orders = batch.where(F.col("kind") == "order").select("timestamp", "user_id", "goods_id", "shop_id", "price")
    return events, orders


def _touched_keys(events: DataFrame, orders: DataFrame) -> DataFrame:
    views = (events.where((F.col("event_name") == PRODUCT_VIEW) & F.col("event_goods_id").isNotNull()
                          & F.col("event_shop_id").isNotNull())
             .select("user_id", F.col("event_goods_id").alias("goods_id"),
                     F.col("event_shop_id").alias("shop_id")))
    return views.union(orders.select(*ORDER_KEYS)).distinct()


def _history_of(keys: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored events (views only) and orders of the touched keys, read from the buckets of these keys alone."""
    spark = keys.sparkSession
    buckets = [r.bucket for r in keys.select(_bucket().alias("bucket")).distinct().collect()]  # KEY_BUCKETS at most
    events, orders = (read_appended(spark, f"{work_dir}/{table}", table, F.col("key_bucket").isin(buckets))
                      for table in ("user_event_logs", "order_info"))
    views = keys.withColumnsRenamed({"goods_id": "event_goods_id", "shop_id": "event_shop_id"})
    return events.join(views, views.columns, "left_semi"), orders.join(keys, ORDER_KEYS, "left_semi")


def _append_history(events: DataFrame, orders: DataFrame, batch_id: int, work_dir: str) -> None:
    append_batch(events.withColumn("key_bucket", _bucket()), batch_id, f"{work_dir}/user_event_logs",
                 "stream", partition_by=["key_bucket"])
    append_batch(orders.withColumn("key_bucket", _bucket()), batch_id, f"{work_dir}/order_info",
                 "stream", partition_by=["key_bucket"])


def _conversions_by_hour(attributed: DataFrame) -> DataFrame:
    return (attributed.where(F.col("view_timestamp").isNotNull())
            .groupBy(hour_of_day(F.col("view_timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("purchase_conversions")))


def hourly_update(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Apply one micro-batch to the live funnel (idempotent per batch id)."""
    spark = batch.sparkSession
    state_dir = f"{work_dir}/hourly_state"
    state = read_current(spark, state_dir)
    applied = -1 if state is None else state.agg(F.max("batch_id")).collect()[0][0]
    events, orders = _split(batch)
    if batch_id > applied:
        old_ev, old_od = _history_of(_touched_keys(events, orders), work_dir)
        old = _conversions_by_hour(last_touch(old_od, old_ev)).withColumn("sign", F.lit(-1))
        new = _conversions_by_hour(last_touch(old_od.unionByName(orders), old_ev.unionByName(events))) \
            .withColumn("sign", F.lit(1))
        is_view = ((F.col("event_name") == PRODUCT_VIEW) & F.col("event_goods_id").isNotNull()
                   & F.col("event_shop_id").isNotNull())
        ev_counts = events.groupBy(hour_of_day(F.col("timestamp")).alias("hour")).agg(
            F.count(F.lit(1)).alias("total_events"), F.count_if(is_view).alias("enter_browser_events"))
        od_counts = orders.groupBy(hour_of_day(F.col("timestamp")).alias("hour")).agg(
            F.count(F.lit(1)).alias("purchase_orders"), F.sum("price").alias("revenue"))
        conv = (old.unionByName(new).groupBy("hour")
                .agg(F.sum(F.col("purchase_conversions") * F.col("sign")).alias("purchase_conversions")))
        measures = ["total_events", "purchase_orders", "revenue", "enter_browser_events", "purchase_conversions"]
        parts = [ev_counts, od_counts, conv]
        if state is not None:
            parts.append(state.select("hour", *measures))
        long = None
        for p in parts:
            filled = p.select("hour", *[(F.col(m) if m in p.columns else F.lit(0)).cast("long").alias(m)
                                        for m in measures])
            long = filled if long is None else long.unionByName(filled)
        totals = long.groupBy("hour").agg(*[F.sum(m).alias(m) for m in measures])
        dense = finish_hourly(spark, totals).drop("purchase_conversion_rate_pct")
        write_version(dense.withColumn("batch_id", F.lit(batch_id).cast("long")), state_dir)
    _append_history(events, orders, batch_id, work_dir)


def last_touch_update(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Re-attribute the orders of the keys this batch touches (idempotent per batch id)."""
    events, orders = _split(batch)
    old_ev, old_od = _history_of(_touched_keys(events, orders), work_dir)
    fresh = last_touch(old_od.unionByName(orders), old_ev.unionByName(events))
    append_batch(fresh.withColumn("key_bucket", _bucket()), batch_id, f"{work_dir}/attributions", "stream",
                 partition_by=["key_bucket"])
    _append_history(events, orders, batch_id, work_dir)


def current_attributions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Latest attribution rows per key: rows of the last batch that touched each key."""
    log = committed_batches(spark, f"{work_dir}/attributions")
    if log is None:
        return spark.createDataFrame([], "timestamp timestamp_ntz, user_id string, goods_id bigint, "
                                         "shop_id bigint, price bigint, view_timestamp timestamp_ntz, "
                                         "view_origin string")
    rows = read_appended(spark, f"{work_dir}/attributions")
    latest = rows.groupBy("key_bucket", *ORDER_KEYS).agg(F.max("batch").alias("batch"))
    return (rows.join(latest, ["key_bucket", *ORDER_KEYS, "batch"], "left_semi")
            .select("timestamp", *ORDER_KEYS, "price", "view_timestamp", "view_origin"))


def _run(stream: DataFrame, work_dir: str, update) -> None:
    q = (stream.writeStream.foreachBatch(lambda b, i: update(b, i, work_dir))
         .option("checkpointLocation", f"{work_dir}/checkpoints/live")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_hourly_funnel(spark: SparkSession, events_folder: str, orders_folder: str,
                         work_dir: str, max_files: int | None = None) -> DataFrame:
    """Drain both streams, keeping the 24-row funnel current after every batch."""
    _run(unified_stream(spark, events_folder, orders_folder, max_files), work_dir, hourly_update)
    state = read_current(spark, f"{work_dir}/hourly_state")
    if state is None:
        fields = ", ".join(f"{m} bigint" for m in HOURLY_COLUMNS[1:6])
        state = spark.createDataFrame([], f"hour string, {fields}, batch_id bigint")
    return finish_hourly(spark, state.drop("batch_id")).select(*HOURLY_COLUMNS)


def stream_last_touch(spark: SparkSession, events_folder: str, orders_folder: str,
                      work_dir: str, max_files: int | None = None) -> DataFrame:
    """Drain both streams, keeping one attribution row per order row current after every batch."""
    _run(unified_stream(spark, events_folder, orders_folder, max_files), work_dir, last_touch_update)
    return current_attributions(spark, work_dir)


def stream_hourly_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storelens.session import new_work_dir
    return stream_hourly_funnel(spark, tables_dir, tables_dir, new_work_dir(spark, "stream_hourly"))


def stream_last_touch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storelens.session import new_work_dir
    return stream_last_touch(spark, tables_dir, tables_dir, new_work_dir(spark, "stream_last_touch"))
