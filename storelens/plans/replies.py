"""Recorded chat-model replies: plain text, label resolution, rewritten descriptions.

Replies are read from a table of recorded calls, never requested while a
plan runs, so recomputing a plan cannot repeat a call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import storelens
from storelens.functions.text import WS_CLASS, remove_ws, strip
from storelens.functions.udfs import reply_text
from storelens.plans.catalog_prep import clean_description, labelled_records, rewrite_candidates
from storelens.session import checkpoint_root, materialize
from storelens.sources.catalog import read_catalog_table
from storelens.sources.tables import read_table

# Line breaks recognised when taking the first line of a reply.
LINE_BREAKS = "[\\n\\r\\x0B\\f\\x1C\\x1D\\x1E\\x{0085}\\x{2028}\\x{2029}]"
# Leading markers removed before matching a reply to a label, in any case.
SELECTED_PREFIX = f"(?iu)^selected category{WS_CLASS}*:{WS_CLASS}*"
CATEGORY_PREFIX = f"(?iu)^category{WS_CLASS}*:{WS_CLASS}*"
# Characters stripped from both ends of a reply: backquote, quotes, space.
QUOTE_CHARS = "[`'\" ]"


def response_text(replies: DataFrame) -> DataFrame:
    """Plain text of each distinct recorded reply (non-NULL replies only)."""
    return (replies.where(F.col("reply").isNotNull())
            .select("item_id", "model_name", "task", "attempt", "reply").distinct()
            .select("item_id", "model_name", "task", "attempt",
                    reply_text(F.col("reply"), F.col("task")).alias("text")))


def resolve_label(text: Column, labels: Column) -> Column:
    """Map a reply to an allowed label, or NULL.

    ``labels`` is an array column of the allowed labels in code-point order.
    Exact matches are tried on the stripped reply, its first line, the
    reply without a leading ``Selected category:`` or ``category:``, and the
    reply without surrounding quotes; then a match ignoring case and white
    space picks the first label in order.
    """
    t = strip(text)
    first_line = strip(F.regexp_extract(t, f"^((?:(?!{LINE_BREAKS}).)*)", 1))
    variants = F.array(
        t, first_line,
        strip(F.regexp_replace(t, SELECTED_PREFIX, "")),
        strip(F.regexp_replace(t, CATEGORY_PREFIX, "")),
        F.regexp_replace(t, f"^{QUOTE_CHARS}+|{QUOTE_CHARS}+$", ""))
    exact = F.get(F.filter(variants, lambda v: F.array_contains(labels, v)), 0)
    folded = F.lower(remove_ws(t))
    loose = F.get(F.filter(labels, lambda lab: F.lower(remove_ws(lab)) == folded), 0)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.coalesce(exact, loose))


def allowed_labels(records: DataFrame) -> DataFrame:
    """One row with the sorted distinct labels of the records (bounded by the class count)."""
    return records.agg(F.sort_array(F.collect_set("label")).alias("__labels"))


def resolve_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Resolved label for every classification reply text."""
    return (texts.where(F.col("task") == "classify").crossJoin(F.broadcast(labels))
            .select("item_id", "model_name", "attempt",
                    resolve_label(F.col("text"), F.col("__labels")).alias("label")))


def latest_reply(replies: DataFrame, task: str) -> DataFrame:
    """Per (item, model), the highest-attempt recorded reply of ``task`` (copies collapse)."""
    rows = replies.where(F.col("task") == task).select(
        "item_id", "model_name", "attempt", "reply", "error").distinct()
    return (rows.groupBy("item_id", "model_name")
            .agg(F.max_by(F.struct("attempt", "reply", "error"), "attempt").alias("r"))
            .select("item_id", "model_name", "r.attempt", "r.reply", "r.error"))


def rewrite_sources(catalog: DataFrame, replies: DataFrame) -> DataFrame:
    """What each item's rewrite is made from: ``description``, NULL unless it is worth rewriting, and the model's ``reply``.

    The highest attempt of an item counts, whichever model made it; of several
    models in that attempt, the greatest name among those that succeeded.
    """
    fine = F.col("reply").isNotNull() & F.col("error").isNull()
    latest = (replies.where(F.col("task") == "rewrite").groupBy("item_id")
              .agg(F.max_by(F.when(fine, F.col("reply")), F.struct("attempt", fine, "model_name", "reply")).alias("reply")))
    candidates = rewrite_candidates(catalog).select("item_id", "description").join(latest, "item_id", "left")
    return catalog.select("item_id").join(candidates, "item_id", "left")


def rewrite(sources: DataFrame) -> DataFrame:
    """The model's text where it succeeded, else the cleaned description; ``''`` and source ``none`` for other items."""
    text = reply_text(F.col("reply"), F.lit("rewrite"))
    no_need, no_reply = F.col("description").isNull(), F.col("text").isNull()
    return (sources.withColumn("text", F.when(F.col("reply").isNotNull(), text))
            .withColumn("represent", F.when(no_need, F.lit("")).when(no_reply, clean_description(F.col("description"))).otherwise(F.col("text")))
            .withColumn("source", F.when(no_need, F.lit("none")).when(no_reply, F.lit("fallback")).otherwise(F.lit("model")))
            .drop("text"))


def rewrite_descriptions(catalog: DataFrame, replies: DataFrame) -> DataFrame:
    """Rewritten description of every item and where it comes from."""
    return rewrite(rewrite_sources(catalog, replies)).select("item_id", "represent", "source")


def save_rewrites(catalog: DataFrame, replies: DataFrame, folder: str, steps: int = 4) -> DataFrame:
    """The rewrite table in ``folder``, brought up to date in ``steps`` parts of the items.

    A row is kept with a hash of the description and reply it was made from.
    After a stop, and on later runs, only items without a row for their present
    sources are rewritten.
    """
    spark = catalog.sparkSession
    schema = "item_id string, represent string, source string, made_from long"
    sources = materialize(rewrite_sources(catalog, replies).withColumn("made_from", F.xxhash64("description", "reply")))
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    for step in range(steps):
        done = spark.read.schema(schema).parquet(folder).select("item_id", "made_from")
        left = sources.where(F.pmod(F.xxhash64("item_id"), F.lit(steps)) == step).join(done, ["item_id", "made_from"], "left_anti")
        rewrite(left).select("item_id", "represent", "source", "made_from").write.mode("append").parquet(folder)
    return (spark.read.schema(schema).parquet(folder).join(sources.select("item_id", "made_from"), ["item_id", "made_from"], "left_semi")
            .select("item_id", "represent", "source"))


def attach_rewrites(records: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Attach rewrite text to records by (title, description, label), keeping the old value on a miss."""
    key = ["title", "description", "label"]
    lookup = (records.join(rewrites.where(F.col("represent") != "").select("item_id", "represent")
                           .withColumnRenamed("represent", "__new"), "item_id")
              .groupBy(*key).agg(F.max("__new").alias("__new")))
    return (records.join(lookup, key, "left")
            .select("item_id", "title", "description",
                    F.coalesce(F.col("__new"), F.col("represent")).alias("represent"), "label"))


def response_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_text(read_table(spark, tables_dir, "model_replies"))


def resolve_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = response_text(read_table(spark, tables_dir, "model_replies"))
    labels = allowed_labels(labelled_records(read_catalog_table(spark, tables_dir)))
    return resolve_labels(texts, labels)


def rewrite_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_rewrites(read_catalog_table(spark, tables_dir), read_table(spark, tables_dir, "model_replies"),
                         f"{checkpoint_root(spark)}/storelens/rewrites/{storelens.__version__}")


def attach_rewrites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_catalog_table(spark, tables_dir)
    return attach_rewrites(labelled_records(catalog),
                           rewrite_descriptions(catalog, read_table(spark, tables_dir, "model_replies")))
