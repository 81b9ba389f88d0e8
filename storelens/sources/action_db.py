"""Build job for the behaviour tables: typed load, validation, versioned write, views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import strip
from storelens.plans.summaries import constraint_violations
from storelens.plans.views import event_enriched, order_enriched
from storelens.sources.schemas import BEHAVIOUR_TABLES, SCHEMAS
from storelens.sources.store import read_together, write_together
from storelens.sources.tables import read_table


class ConstraintViolation(ValueError):
    """A primary-key or required-column rule is broken in the input."""


def read_typed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export (header, optional BOM) by column name into the fixed schema.

    Values are stripped of any white space, blanks become NULL and integer or
    timestamp columns are cast strictly, so a bad value fails the read, as a
    missing column does. Quoted values may hold line breaks. Files without any
    such value are read in pieces by several tasks.
    """
    # A value that goes on in the next line leaves its first line with an odd number of quotes.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    line_breaks = bool(spark.read.text(path).agg(F.bool_or(quotes % 2 == 1)).first()[0])
    raw = (spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
           .option("multiLine", line_breaks).csv(path))
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    cols = []
    for field in SCHEMAS[table].fields:
        v = F.nullif(strip(F.col(field.name)), F.lit(""))
        cols.append(v.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_action_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Validate, write all tables as one new version, register the enriched views.

    Fails, naming table, column and count, before anything becomes visible if
    a rule is broken. The tables become visible together, so a run stopped
    midway leaves all previous ones in place and a rerun replaces them.
    Returns (table_name, row_count) of the written tables.
    """
    bad = [r for r in constraint_violations(tables).where(F.col("violations") > 0).collect()]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise ConstraintViolation(detail)
    write_together({name: tables[name] for name in BEHAVIOUR_TABLES}, output_dir)
    loaded = read_together(spark, output_dir, BEHAVIOUR_TABLES)
    event_enriched(loaded["user_event_logs"], loaded["user_info"], loaded["goods_info"],
                   loaded["shop_info"]).createOrReplaceTempView("event_enriched")
    order_enriched(loaded["order_info"], loaded["user_info"], loaded["goods_info"],
                   loaded["shop_info"]).createOrReplaceTempView("order_enriched")
    counts = [loaded[n].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in BEHAVIOUR_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def column_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column.

    Equal values are counted together first, so a common value is a few rows in the shuffle.
    """
    parts = []
    for name, table in tables.items():
        values = table.select([F.col(c).cast("string").alias(c) for c in table.columns]).unpivot([], table.columns, "column_name", "value")
        parts.append(values.groupBy("column_name", "value").agg(F.count("*").alias("n")).groupBy("column_name")
                     .agg(F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                          F.count("value").alias("distinct_count")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def load_csv_exports(spark: SparkSession, exports_dir: str, output_dir: str) -> DataFrame:
    """Load the five behaviour tables from CSV files below ``exports_dir`` and report how full each column is.

    The tables are checked and written as :func:`load_action_tables` does.
    """
    load_action_tables(spark, {n: read_typed_csv(spark, f"{exports_dir}/{n}.csv", n) for n in BEHAVIOUR_TABLES}, output_dir)
    return column_counts(read_together(spark, output_dir, BEHAVIOUR_TABLES))


def load_action_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storelens.session import new_work_dir
    tables = {n: read_table(spark, tables_dir, n) for n in BEHAVIOUR_TABLES}
    return load_action_tables(spark, tables, new_work_dir(spark, "action_tables"))
