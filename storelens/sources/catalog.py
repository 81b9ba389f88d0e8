"""Read the product catalog as six text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.text import strip
from storelens.sources.tables import read_table

CATALOG_COLUMNS = ["item_id", "name", "description", "cat_1", "cat_2", "cat_3"]


def read_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows with a stripped, non-blank, unique ``item_id``.

    Missing text becomes ``""``. A repeated id fails the job when the rows
    are computed, naming the id; the check is a per-id count, so it runs
    distributed with the rest of the plan.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CATALOG_COLUMNS]
    rows = (raw.select(*cols)
            .withColumn("item_id", strip(F.col("item_id")))
            .where(F.col("item_id") != ""))
    counted = rows.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
    # As a filter, the check also runs when no column of the result is used.
    once = F.when(F.col("__n") == 1, F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit("duplicate item_id in catalog: "), F.col("item_id"))).cast("boolean"))
    return counted.where(once).select(*CATALOG_COLUMNS)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV export (header row, quoted multi-line fields) as text."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    return read_catalog(raw)


def read_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog(read_table(spark, tables_dir, "goods_catalog"))
