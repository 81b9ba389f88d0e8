"""Find equal texts by naming their blocks with integers.

A text is cut into blocks of fixed size, and each distinct block gets an integer
name. Then the names of adjacent blocks are paired, and each distinct pair gets
a name, until one is left per document. Texts with as many blocks and the same
last name are equal, and no others are: two values never share a name.

A name has two parts: a bucket, from a hash, and the value's place among the
sorted values of its bucket. Nearly all buckets hold one value, whose place is 0.
So only the values of the few others are sorted and looked up, and texts are
shuffled once. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import SPACE, read_table, stored


def named(parts: DataFrame, place_bits: int) -> DataFrame:
    """``parts`` with an integer ``name`` in place of ``value``: the same for equal values, and only for these."""
    parts = parts.withColumn("bucket", F.shiftleft(F.shiftright(F.xxhash64("value"), place_bits), place_bits))
    values = parts.select("bucket", "value")
    shared = stored(values.distinct().groupBy("bucket").count().where("count > 1").select("bucket"))
    place = (F.row_number().over(Window.partitionBy("bucket").orderBy("value")) - 1).cast("long")
    places = stored(values.join(shared, "bucket", "left_semi").distinct().withColumn(
        "place", F.when(place < 1 << place_bits, place).otherwise(F.raise_error(F.lit("too many values in a bucket")))))
    return (parts.join(places, ["bucket", "value"], "left")
            .withColumn("name", F.col("bucket") + F.coalesce("place", F.lit(0).cast("long")))
            .drop("bucket", "value", "place"))


def duplicate_groups(docs: DataFrame, block: int = 16_384, place_bits: int = 12,
                     columns: Sequence[str] = ("*",)) -> DataFrame:
    """Each row, or its named ``columns``, as struct ``doc`` with its group of equal texts.

    Texts are equal if they are identical once each run of ASCII white space is
    one space; null counts as empty. ``keep_id`` is the smallest ``doc_id`` of
    the group, ``group_size`` its number of rows, ``kept`` true for the one row
    that stays, and ``text_sha256`` the hash of the text with single spaces. A
    row without an id stays only where no equal one has an id. Repeated rows
    count each, and one of them stays. An empty table gives no rows.

    ``block`` counts characters. Rows are numbered as they are read, so read
    ``docs`` from files: a task that runs again then numbers them alike.
    """
    rows = docs.select(F.struct(*columns).alias("doc"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ").alias("text"))
    blocks = F.regexp_extract_all("text", F.lit(r"(?s)\A\z|.{1,%d}" % block), F.lit(0))
    first = F.col("at") == 0
    parts = (rows.withColumn("blocks", blocks).withColumn("n", F.size("blocks"))
             .select("*", F.posexplode("blocks").alias("at", "value"))
             .select("row", "n", F.col("n").alias("left"), "at", "value", "id", F.when(first, F.col("doc")).alias("doc"),
                     F.when(first, F.sha2("text", 256)).alias("text_sha256")))
    cut = stored(named(parts, place_bits))
    level = cut.drop("doc", "text_sha256")
    names = level.where("left = 1")
    while not (level := level.where("left > 1")).isEmpty():
        pair = F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda x: x["name"])
        pairs = (level.groupBy("row", "id", "n", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.expr("at div 2").alias("at"))
                 .agg(pair.alias("value")))
        level = stored(named(stored(pairs), place_bits))
        names = names.unionByName(level.where("left = 1"))
    # Stored, so that Spark knows its size and leaves large groups where they are if it is small.
    groups = stored(names.groupBy("n", "name")
                    .agg(F.count("*").alias("group_size"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"))
                    .where("group_size > 1"))
    members = names.join(groups, ["n", "name"]).select("row", "group_size", "first")
    return (cut.where(first).join(members, "row", "left")
            .select("doc", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, in the columns of ``docs``."""
    return duplicate_groups(docs).where("kept").select("doc.*")


def exact_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    found = duplicate_groups(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
