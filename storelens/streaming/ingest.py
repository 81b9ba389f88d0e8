"""Stream ingestion with exactly-once appends and a quarantine for invalid rows.

Each micro-batch is written under a folder named by its batch id and then
recorded in a ``_batches`` log; a replayed batch (after a failure or a
restart from the checkpoint) finds its id already logged and is skipped, so
no row is lost or written twice. Readers take only logged batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from storelens.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """A file stream of ``table`` rows with its fixed schema (no inference).

    What appears in ``folder`` under a name that matches ``file_glob`` (default
    ``<table>*.parquet``) is picked up in arrival order: files, and the files in
    folders, as Spark writes tables. The stream fails if nothing matches yet.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{file_glob or f'{table}*.parquet'}")


def committed_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table_dir}/_batches")
    except AnalysisException:
        return None


def append_batch(batch: DataFrame, batch_id: int, table_dir: str, query_name: str,
                 partition_by: list[str] | None = None) -> bool:
    """Append a micro-batch once; returns False if this batch id was already committed."""
    spark = batch.sparkSession
    log = committed_batches(spark, table_dir)
    if log is not None and log.where((F.col("query") == query_name) & (F.col("batch_id") == batch_id)).count():
        return False
    folder = f"{table_dir}/query={query_name}/batch={batch_id}"
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    (spark.createDataFrame([(query_name, batch_id)], "query string, batch_id long")
     .write.mode("append").parquet(f"{table_dir}/_batches"))
    return True


def read_appended(spark: SparkSession, table_dir: str, table: str | None = None, where: Column | None = None) -> DataFrame:
    """All committed batches of an appended table, or those of their rows that meet ``where``.

    With ``table`` the rows are returned with that table's fixed schema
    (empty if nothing is committed yet); otherwise with the stored columns
    plus ``query`` and ``batch``. ``where`` may use all stored columns; on those
    the table is partitioned by, it leaves other folders unread.
    """
    log = committed_batches(spark, table_dir)
    if log is None:
        if table is None:
            raise ValueError(f"nothing committed in {table_dir}")
        return spark.createDataFrame([], SCHEMAS[table])
    stored = spark.read.option("basePath", table_dir).parquet(f"{table_dir}/query=*")
    if where is not None:
        stored = stored.where(where)
    done = log.select("query", F.col("batch_id").alias("batch")).distinct()
    rows = stored.join(done, ["query", "batch"], "left_semi")
    if table is None:
        return rows
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


def start_ingest(events: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 query_name: str = "events", available_now: bool = True) -> StreamingQuery:
    """Append valid events to ``table_dir``; rows lacking timestamp or user go to quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("timestamp").isNotNull() & F.col("user_id").isNotNull()
        batch = batch.persist()
        append_batch(batch.where(ok), batch_id, table_dir, query_name)
        append_batch(batch.where(~ok), batch_id, quarantine_dir, query_name)
        batch.unpersist()
    writer = (events.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_event_ingest(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Drain the event source into the event table and return the table's content."""
    q = start_ingest(read_stream(spark, source, "user_event_logs"), f"{work_dir}/events",
                     f"{work_dir}/quarantine", f"{work_dir}/checkpoints/events")
    q.awaitTermination()
    return read_appended(spark, f"{work_dir}/events", "user_event_logs")


def stream_event_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storelens.session import new_work_dir
    return stream_event_ingest(spark, tables_dir,
                               new_work_dir(spark, "stream_event_ingest"))
