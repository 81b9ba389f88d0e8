"""Catalog preparation: categories, taxonomy, cleaned text, labelled records, splits.

All cleaning is column expressions over the whole catalog. The category
terms used to recognise category words in titles come from the catalog
itself. A few are attached to every row as one array; more than that are
joined to the parts of the texts in brackets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.text import (ROUND_BRACKET, SQUARE_BRACKET, bracket_texts, clean_description_after_decode,
                                      clean_title, name_terms, normalize_term, replace_brackets, strip)
from storelens.functions.udfs import html_unescape
from storelens.operators.split import exact_split
from storelens.session import materialize
from storelens.sources.catalog import read_catalog, read_catalog_table
from storelens.sources.store import kept_folder, read_current, save_report, write_version
from storelens.sources.tables import read_table

LEVELS = ["cat_1", "cat_2", "cat_3"]
RECORD_COLUMNS = ["item_id", "title", "description", "represent", "label"]
# Longest description (after stripping) that is not worth rewriting.
MIN_REWRITE_LENGTH = 10
# Up to this many distinct category terms are attached to every row.
ATTACHED_TERMS = 2_000


def collapse_hierarchy(catalog: DataFrame) -> DataFrame:
    """Strip the levels; blank level 3 if equal to level 2, then level 2 if equal to level 1."""
    c1, c2, c3 = (strip(F.col(c)) for c in LEVELS)
    new3 = F.when((c2 != "") & (c2 == c3), F.lit("")).otherwise(c3)
    new2 = F.when((c1 != "") & (c1 == c2), F.lit("")).otherwise(c2)
    return catalog.select("item_id", c1.alias("cat_1"), new2.alias("cat_2"), new3.alias("cat_3"))


def taxonomy(collapsed: DataFrame) -> DataFrame:
    """Distinct non-blank labels per level with their code-point rank."""
    long = (collapsed.unpivot("item_id", LEVELS, "level", "category")
            .where(F.col("category") != "").select("level", "category").distinct())
    w = Window.partitionBy("level").orderBy("category")
    return long.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("level", "rank")


def category_terms(collapsed: DataFrame) -> DataFrame:
    """Normalised terms of all taxonomy labels: lower-cased, white space removed."""
    long = collapsed.unpivot("item_id", LEVELS, "level", "category")
    return (long.select(normalize_term(F.col("category")).alias("term"))
            .where(F.col("term") != "").distinct())


def keep_category_brackets(rows: DataFrame, pattern: str, terms: DataFrame, lengths: list[int]) -> DataFrame:
    """``rows`` with brackets in ``title`` opened where they contain one of any number of terms, and blanked elsewhere.

    Every part of a bracket's text that is as long as some term is looked up
    among the terms, so the work doesn't grow with their number.
    """
    texts = (rows.select("item_id", F.posexplode(bracket_texts(F.col("title"), pattern)).alias("place", "text"))
             .withColumn("text", normalize_term(F.col("text"))))
    starts = F.explode(F.sequence(F.lit(1), F.length("text") - F.col("size") + 1))
    parts = (texts.select("text").distinct().withColumn("size", F.explode(F.array(*map(F.lit, lengths))))
             .where(F.length("text") >= F.col("size")).select("text", "size", starts.alias("start"))
             .select("text", F.substring("text", F.col("start"), F.col("size")).alias("term")))
    named = parts.join(terms, "term", "left_semi").select("text", F.lit(True).alias("keep")).distinct()
    opened = (texts.join(named, "text", "left").groupBy("item_id")
              .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("keep", F.lit(False)).alias("keep")))).alias("opened")))
    flags = F.coalesce("opened.keep", F.array().cast("array<boolean>"))
    return (rows.join(opened, "item_id", "left")
            .withColumn("title", replace_brackets(F.col("title"), pattern, flags)).drop("opened"))


def add_titles(rows: DataFrame, catalog: DataFrame, attached_terms: int = ATTACHED_TERMS) -> DataFrame:
    """``rows`` of the ``catalog`` with ``title``: the name without non-category brackets, product codes and separators.

    The category terms are those of the whole catalog. Up to ``attached_terms``
    of them go with every row; more are joined to what the brackets hold.
    """
    terms = materialize(category_terms(collapse_hierarchy(catalog)))
    lengths = {r.size: r.n for r in terms.groupBy(F.length("term").alias("size")).agg(F.count("*").alias("n")).collect()}
    rows = rows.withColumn("title", strip(F.col("name")))
    if sum(lengths.values()) > attached_terms:
        for pattern in (ROUND_BRACKET, SQUARE_BRACKET):
            rows = keep_category_brackets(rows, pattern, terms, sorted(lengths))
    else:
        rows = rows.crossJoin(F.broadcast(terms.agg(F.collect_list("term").alias("terms"))))
        for pattern in (ROUND_BRACKET, SQUARE_BRACKET):
            opened = name_terms(bracket_texts(F.col("title"), pattern), F.col("terms"))
            rows = rows.withColumn("title", replace_brackets(F.col("title"), pattern, opened))
        rows = rows.drop("terms")
    return rows.withColumn("title", clean_title(F.col("title")))


def clean_titles(catalog: DataFrame, attached_terms: int = ATTACHED_TERMS) -> DataFrame:
    """Cleaned name of every catalog item."""
    return add_titles(catalog, catalog, attached_terms).select("item_id", "title")


def clean_description(col) -> F.Column:
    """HTML description to plain lower-case text."""
    return clean_description_after_decode(html_unescape(F.lower(strip(col))))


def clean_descriptions(catalog: DataFrame) -> DataFrame:
    """Descriptions without tags, URLs, decorations or repeated characters."""
    return catalog.select("item_id", clean_description(F.col("description")).alias("description"))


def spread(df: DataFrame) -> DataFrame:
    """Hash-spread rows over at least as many partitions as the cluster has cores.

    Text cleaning is CPU-heavy per row; a catalog stored in a few large files
    would otherwise be cleaned by a few tasks. Inputs that already have more
    partitions keep them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    return df if current >= cores else df.repartition(cores, "item_id")


def cleaned_records(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rows`` of the ``catalog`` as records: cleaned title and description, empty rewrite text and the top category."""
    return (add_titles(spread(rows), catalog)
            .select("item_id", "title", clean_description(F.col("description")).alias("description"),
                    F.lit("").alias("represent"), strip(F.col("cat_1")).alias("label")))


def labelled_records(catalog: DataFrame) -> DataFrame:
    """Records of the items with a top category."""
    return cleaned_records(catalog.where(strip(F.col("cat_1")) != ""), catalog)


def blank_label_records(catalog: DataFrame) -> DataFrame:
    """Quarantined catalog rows: a non-blank id with a blank top category."""
    return catalog.where(strip(F.col("cat_1")) == "")


def split_dataset(records: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded, unstratified, exact 8:1:1 split of the records by id."""
    return exact_split(records.select("item_id"), "item_id", seed=seed)


def split_overview(records: DataFrame, splits: DataFrame) -> DataFrame:
    """Rows, distinct labels and empty descriptions per split, in train/valid/test order."""
    order = F.array_position(F.array(F.lit("train"), F.lit("valid"), F.lit("test")), F.col("split"))
    return (records.join(splits, "item_id").groupBy("split")
            .agg(F.count(F.lit(1)).alias("num_rows"), F.count_distinct("label").alias("num_classes"),
                 F.count_if(F.col("description") == "").alias("empty_descriptions"))
            .orderBy(order))


def rewrite_candidates(catalog: DataFrame) -> DataFrame:
    """Items whose stripped description is longer than ten characters."""
    return (catalog.where(F.length(strip(F.col("description"))) > MIN_REWRITE_LENGTH)
            .select("item_id", "name", "description"))


def saved_taxonomy(catalog: DataFrame, folder: str) -> DataFrame:
    """The taxonomy saved in ``folder``; that of the ``catalog`` is saved there first if there is none."""
    spark = catalog.sparkSession
    if read_current(spark, folder) is None:
        write_version(taxonomy(collapse_hierarchy(catalog)), folder)
    return read_current(spark, folder).orderBy("level", "rank")


def prepare_catalog(spark: SparkSession, raw_catalog: DataFrame, output_dir: str,
                    seed: int = 42, overwrite: bool = False) -> DataFrame:
    """Whole preparation job: read, collapse, taxonomy, clean, split and write.

    Writes ``taxonomy`` (kept if already present), ``quarantine`` (blank
    labels) and ``records`` partitioned by split below ``output_dir``.
    Existing records are reused unless ``overwrite``; a rerun or a restart
    after a stop reads the same records and splits. With ``overwrite`` a new
    version is written next to the old one and becomes current.
    """
    catalog = read_catalog(raw_catalog)
    existing = None if overwrite else read_current(spark, f"{output_dir}/records")
    if existing is not None:
        return existing
    saved_taxonomy(catalog, f"{output_dir}/taxonomy")
    write_version(blank_label_records(catalog), f"{output_dir}/quarantine")
    records = labelled_records(catalog)
    out = records.join(split_dataset(records, seed), "item_id").select(*RECORD_COLUMNS, "split")
    write_version(out, f"{output_dir}/records", partition_by=["split"])
    return read_current(spark, f"{output_dir}/records")


def _catalog(spark, tables_dir):
    return read_catalog_table(spark, tables_dir)


def read_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir)


def collapse_hierarchy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapse_hierarchy(_catalog(spark, tables_dir))


def taxonomy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "goods_catalog")
    return saved_taxonomy(read_catalog(raw), kept_folder("taxonomy", raw))


def category_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_terms(collapse_hierarchy(_catalog(spark, tables_dir)))


def clean_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_titles(_catalog(spark, tables_dir))


def clean_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_descriptions(_catalog(spark, tables_dir))


def labelled_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled records; rows without a label are set aside as the report ``quarantine``."""
    catalog = _catalog(spark, tables_dir)
    save_report(blank_label_records(catalog), "quarantine")
    return labelled_records(catalog)


def split_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_dataset(labelled_records(_catalog(spark, tables_dir)))


def split_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = labelled_records(_catalog(spark, tables_dir))
    return split_overview(records, split_dataset(records))


def rewrite_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewrite_candidates(_catalog(spark, tables_dir))


def prepare_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "goods_catalog")
    return prepare_catalog(spark, raw, kept_folder("prepare_catalog", raw))


# Reference SQL (DuckDB) for the simple catalog steps. Stripping uses
# DuckDB's trim of the common white-space characters.
_STRIP = "trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(12288))"
_CATALOG_CTE = ("cat AS (SELECT " + _STRIP.format("item_id") + " AS item_id, name, description, "
                "cat_1, cat_2, cat_3 FROM goods_catalog WHERE " + _STRIP.format("item_id") + " <> '')")
_COLLAPSED_CTE = ("collapsed AS (SELECT item_id, c1 AS cat_1, CASE WHEN c1 <> '' AND c1 = c2 THEN '' ELSE c2 END AS cat_2, "
                  "CASE WHEN c2 <> '' AND c2 = c3 THEN '' ELSE c3 END AS cat_3 FROM (SELECT item_id, "
                  + _STRIP.format("cat_1") + " AS c1, " + _STRIP.format("cat_2") + " AS c2, "
                  + _STRIP.format("cat_3") + " AS c3 FROM cat))")

READ_CATALOG_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM cat"
COLLAPSE_HIERARCHY_SQL = f"WITH {_CATALOG_CTE}, {_COLLAPSED_CTE} SELECT * FROM collapsed"
TAXONOMY_SQL = f"""
WITH {_CATALOG_CTE}, {_COLLAPSED_CTE},
l AS (SELECT DISTINCT 'cat_1' AS level, cat_1 AS category FROM collapsed WHERE cat_1 <> ''
      UNION SELECT DISTINCT 'cat_2', cat_2 FROM collapsed WHERE cat_2 <> ''
      UNION SELECT DISTINCT 'cat_3', cat_3 FROM collapsed WHERE cat_3 <> '')
SELECT level, category, CAST(row_number() OVER (PARTITION BY level ORDER BY category) AS INTEGER) AS rank FROM l
"""
CATEGORY_TERMS_SQL = f"""
WITH {_CATALOG_CTE}, {_COLLAPSED_CTE},
l AS (SELECT cat_1 AS c FROM collapsed UNION ALL SELECT cat_2 FROM collapsed UNION ALL SELECT cat_3 FROM collapsed)
SELECT DISTINCT regexp_replace(lower(c), '\\s+', '', 'g') AS term FROM l
WHERE regexp_replace(lower(c), '\\s+', '', 'g') <> ''
"""
REWRITE_CANDIDATES_SQL = f"""
WITH {_CATALOG_CTE}
SELECT item_id, name, description FROM cat WHERE length({_STRIP.format('description')}) > 10
"""
