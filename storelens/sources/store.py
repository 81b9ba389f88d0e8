"""Versioned table folders: a write becomes visible only once it is complete.

A table folder holds one subfolder per written version and a ``_commits``
table listing the finished ones. Readers take the newest committed version,
so a job stopped midway leaves no partial table visible, and a rerun simply
commits a newer version. Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

import storelens
from storelens.session import checkpoint_root


def _commit(spark: SparkSession, table_dir: str, version: str, fmt: str) -> None:
    (spark.createDataFrame([(version, fmt)], "version string, format string").coalesce(1)
     .write.mode("append").parquet(f"{table_dir}/_commits"))


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``table_dir`` and commit it."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{table_dir}/v={version}")
    _commit(df.sparkSession, table_dir, version, fmt)
    return version


def write_together(tables: dict[str, DataFrame], folder: str) -> None:
    """Write all ``tables`` as one new version of ``folder``, visible all at once."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/v={version}/{name}")
    _commit(next(iter(tables.values())).sparkSession, folder, version, "parquet")


def read_together(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame] | None:
    """The tables last written together to ``folder``, or None."""
    found = current_version(spark, folder)
    return None if found is None else {name: spark.read.parquet(f"{folder}/v={found[0]}/{name}") for name in names}


def save_report(report: DataFrame, name: str, order: Sequence[Column] = (), partition_by: list[str] | None = None) -> DataFrame:
    """Write ``report`` as a new version of the shared report table ``name`` and return it as written, in ``order``."""
    folder = f"{checkpoint_root(report.sparkSession)}/storelens/reports/{name}"
    version = write_version(report, folder, partition_by)
    saved = report.sparkSession.read.schema(report.schema).parquet(f"{folder}/v={version}").select(*report.columns)
    return saved.orderBy(*order) if order else saved


def kept_folder(purpose: str, *inputs: DataFrame) -> str:
    """The shared folder for what ``purpose`` makes of ``inputs``: the same for the same rows, in any order.

    A job that is started again finds there what it had finished; changed
    rows, or another version of this package, get another folder.
    """
    marks = [str(t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first()) for t in inputs]
    name = hashlib.sha256("|".join([storelens.__version__, *marks]).encode()).hexdigest()[:32]
    return f"{checkpoint_root(inputs[0].sparkSession)}/storelens/{purpose}/{name}"


def current_version(spark: SparkSession, table_dir: str) -> tuple[str, str] | None:
    """The newest committed (version, format) of ``table_dir``, or None."""
    try:
        row = (spark.read.parquet(f"{table_dir}/_commits")
               .agg(F.max(F.struct("version", "format")).alias("v")).collect()[0].v)
    except AnalysisException:
        return None
    return None if row is None else (row.version, row.format)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of ``table_dir`` as a DataFrame, or None."""
    found = current_version(spark, table_dir)
    if found is None:
        return None
    version, fmt = found
    return spark.read.format(fmt).load(f"{table_dir}/v={version}")
