"""What the corpus operators share: the word definition and reading the documents."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from storelens.session import new_work_dir

#: A word is a run of anything but ASCII white space; ``bytes.split()`` cuts UTF-8 text alike.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared working folder and read again.

    Spark then knows its size, and broadcasts it in a join only if it is small.
    """
    path = new_work_dir(table.sparkSession, "tables")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@F.arrow_udf(LongType())
def n_words(texts: pa.Array) -> pa.Array:
    """The number of words of each text; 0 for null."""
    # One text at a time: a list of all would take the room of the batch again.
    return pa.array([len((x.as_py() or b"").split()) for x in texts.cast(pa.binary())], pa.int64())
