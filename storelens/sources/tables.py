"""Load the marketplace tables from a folder of Parquet files.

Each table ``name`` lives at ``<folder>/<name>.parquet``. Columns are taken
by name and cast to the fixed schema, so extra columns are ignored and a
wrongly typed column fails the read instead of flowing on silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its fixed schema; column pruning and filters push down."""
    schema = SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"
    raw = spark.read.format(fmt).load(path)
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.col(f.name) if raw.schema[f.name].dataType == f.dataType
                        else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazily loaded tables of one folder, each read at most once per object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
