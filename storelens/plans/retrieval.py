"""Cached vectors, exact neighbour search, neighbour voting and retrieval-assisted labelling.

Vectors come from a cache table keyed by item and encoder configuration; the
search corpus is the train split and the queries are the valid and test
splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.text import WS_CLASS, strip
from storelens.operators.knn import exact_top_k
from storelens.operators.vote import neighbor_vote as vote
from storelens.plans.catalog_prep import labelled_records, split_dataset
from storelens.functions.udfs import reply_text
from storelens.plans.replies import allowed_labels, resolve_label
from storelens.sources.catalog import read_catalog_table
from storelens.session import materialize
from storelens.sources.store import read_current, save_report, write_version
from storelens.sources.tables import read_table

CONFIG = ["model_name", "normalized", "e5_prefix", "max_length"]
SPLITS = ["train", "valid", "test"]
# Upper bound on distinct encoders attached to every record.
MAX_ENCODERS = 1000


def split_records(catalog: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled records with their split."""
    records = materialize(labelled_records(catalog))
    return materialize(records.join(split_dataset(records, seed), "item_id"))


def vector_lengths(vectors: DataFrame) -> DataFrame:
    """The most frequent embedding length ``dim`` of each model, ties going to the longer."""
    return (vectors.where(F.col("embedding").isNotNull())
            .groupBy("model_name", F.size("embedding").alias("dim")).count()
            .groupBy("model_name").agg(F.max(F.struct("count", "dim"))["dim"].alias("dim")))


def usable_vectors(vectors: DataFrame, per: Sequence[str] = ("model_name",)) -> DataFrame:
    """One row per item and ``per``: non-NULL vectors of the model's most frequent length.

    Repeated cache rows are copies and collapse.
    """
    lengths = vector_lengths(vectors)
    return (vectors.where(F.col("embedding").isNotNull())
            .join(F.broadcast(lengths), "model_name")
            .where(F.size("embedding") == F.col("dim"))
            .dropDuplicates(["item_id", *per])
            .select("item_id", *CONFIG, "embedding"))


def model_names(vectors: DataFrame) -> DataFrame:
    """Distinct encoder names, checked to be few enough to attach to every record."""
    names = vectors.select("model_name").distinct()
    counted = names.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy()))
    return counted.select(F.when(F.col("__n") > MAX_ENCODERS, F.raise_error(
        F.lit("too many encoders"))).otherwise(F.col("model_name")).alias("model_name"))


def input_text(title, description) -> F.Column:
    """Title and description joined by a space, white space collapsed, stripped."""
    joined = F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))
    return F.regexp_replace(F.regexp_replace(joined, f"{WS_CLASS}+", " "), "^ | $", "")


def model_input_text(records: DataFrame, vectors: DataFrame) -> DataFrame:
    """Classifier text and encoder text (with ``passage: `` for e5-style encoders) per record and encoder."""
    text = input_text(F.col("title"), F.col("description"))
    e5 = F.lower(F.col("model_name")).contains("e5")
    return (records.select("item_id", text.alias("input_text"))
            .crossJoin(F.broadcast(model_names(vectors)))
            .select("item_id", "model_name", "input_text",
                    F.when(e5, F.concat(F.lit("passage: "), F.col("input_text")))
                    .otherwise(F.col("input_text")).alias("encoder_text")))


def record_violations(raw_catalog: DataFrame, records: DataFrame, vectors: DataFrame) -> DataFrame:
    """Counts of blank or duplicate ids, blank labels, and missing, bad or repeated vectors per encoder."""
    ids = raw_catalog.select(strip(F.coalesce(F.col("item_id"), F.lit(""))).alias("id"),
                             strip(F.coalesce(F.col("cat_1"), F.lit(""))).alias("cat"))
    catalog_counts = ids.agg(
        F.count_if(F.col("id") == "").alias("blank_id"),
        (F.count_if(F.col("id") != "") - F.count_distinct(F.when(F.col("id") != "", F.col("id"))))
        .alias("duplicate_id"),
        F.count_if((F.col("id") != "") & (F.col("cat") == "")).alias("blank_label"))
    catalog_rows = catalog_counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(None).cast("string").alias("model_name"),
                 F.col(r).cast("long").alias("violations"))
        for r in ["blank_id", "duplicate_id", "blank_label"]])))
    models = vectors.select("model_name").distinct()
    with_vec = vectors.select("item_id", "model_name").distinct()
    missing = (records.select("item_id").crossJoin(F.broadcast(model_names(vectors)))
               .join(with_vec, ["item_id", "model_name"], "left_anti")
               .groupBy("model_name").agg(F.count(F.lit(1)).alias("n")))
    lengths = (vectors.where(F.col("embedding").isNotNull())
               .groupBy("model_name", F.size("embedding").alias("dim")).count()
               .groupBy("model_name").agg(F.max(F.struct("count", "dim"))["dim"].alias("dim")))
    bad = (vectors.join(lengths, "model_name", "left")
           .groupBy("model_name").agg(F.count_if(F.col("embedding").isNull()
                                                 | (F.size("embedding") != F.col("dim"))).alias("n")))
    dup = (vectors.groupBy("item_id", "model_name").count()
           .groupBy("model_name").agg(F.sum(F.col("count") - 1).alias("n")))

    def per_model(df, rule):
        return (models.join(df, "model_name", "left")
                .select(F.lit(rule).alias("rule"), "model_name",
                        F.coalesce("n", F.lit(0)).cast("long").alias("violations")))
    return (catalog_rows.unionByName(per_model(missing, "missing_vector"))
            .unionByName(per_model(bad, "bad_vector")).unionByName(per_model(dup, "duplicate_vector")))


def complete_models(split_recs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Encoders whose usable vectors cover each of the train, valid and test splits."""
    covered = (usable_vectors(vectors).select("item_id", "model_name")
               .join(split_recs.select("item_id", "split"), "item_id")
               .groupBy("model_name").agg(F.collect_set("split").alias("__have")))
    order = F.array(*[F.lit(s) for s in SPLITS])
    return (vectors.select("model_name").distinct().join(covered, "model_name", "left")
            .select("model_name",
                    F.filter(order, lambda s: ~F.array_contains(F.coalesce(
                        F.col("__have"), F.array().cast("array<string>")), s)).alias("missing_splits"))
            .select("model_name", (F.size("missing_splits") == 0).alias("complete"), "missing_splits"))


def embedding_refresh(records: DataFrame, vectors: DataFrame) -> DataFrame:
    """Records lacking a usable cached vector, per encoder configuration, with the text to encode.

    Where ``vectors`` come from ``read_vector_store``, a vector of another text
    than the record's present one counts as missing.
    """
    configs = vectors.select(*CONFIG).distinct()
    texts = model_input_text(records, vectors).withColumn("text_hash", F.xxhash64("encoder_text"))
    usable = usable_vectors(vectors, CONFIG).select("item_id", *CONFIG)
    keys = ["item_id", *CONFIG]
    if "text_hash" in vectors.columns:
        same = vectors.join(texts.select("item_id", "model_name", F.col("text_hash").alias("now")), ["item_id", "model_name"])
        usable = usable.join(same.where("text_hash is null or text_hash = now").select(*keys), keys, "left_semi")
    return (texts.join(configs, "model_name")
            .join(usable, keys, "left_anti")
            .select(*CONFIG, "item_id", "encoder_text"))


def merge_new_vectors(vectors: DataFrame, new: DataFrame) -> DataFrame:
    """The vector store with ``new`` vectors merged in: the latest usable one per item and encoder configuration.

    Usable are vectors as long as most of the model's stored ones, or of its
    new ones where it has none. At equal times a new vector replaces a stored
    one, and the highest ``vector_id`` counts. Merging again changes nothing.
    Hashes of the encoded texts stay with their vectors if both tables have them.
    """
    kept = ["embedding", "encoded_at", *(["text_hash"] if "text_hash" in vectors.columns else [])]
    rows = vectors.withColumn("vector_id", F.lit(None).cast("long")).unionByName(new)
    lengths = (vector_lengths(vectors).withColumnRenamed("dim", "stored")
               .join(vector_lengths(new).withColumnRenamed("dim", "added"), "model_name", "full")
               .select("model_name", F.coalesce("stored", "added").alias("dim")))
    # A join by model would bring all vectors of a model to one task.
    return (rows.join(F.broadcast(lengths), "model_name").where(F.size("embedding") == F.col("dim"))
            .groupBy(*CONFIG, "item_id")
            .agg(F.max_by(F.struct(*kept), F.struct("encoded_at", "vector_id", "embedding")).alias("v"))
            .select(*CONFIG, "item_id", *[f"v.{c}" for c in kept]))


def read_vector_store(spark: SparkSession, folder: str) -> DataFrame | None:
    """The vectors last written by ``update_vector_store``, one row per key, for every function that takes vectors."""
    return read_current(spark, folder)


def update_vector_store(folder: str, records: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` vectors, encoded from the present texts of ``records``, into the store in ``folder``.

    The store has one row per item and encoder configuration, with the hash of
    the text that was encoded, so a text that changes later is encoded again.
    Vectors of items without a record have no hash. A new version becomes
    current once it is written whole; a store that doesn't exist yet is made.
    """
    spark = records.sparkSession
    hashes = model_input_text(records, new).select("item_id", "model_name", F.xxhash64("encoder_text").alias("text_hash"))
    if "vector_id" not in new.columns:
        new = new.withColumn("vector_id", F.lit(None).cast("long"))
    new = new.join(hashes, ["item_id", "model_name"], "left").select("vector_id", *CONFIG, "item_id", "embedding", "encoded_at", "text_hash")
    stored = read_vector_store(spark, folder)
    if stored is None:
        stored = new.drop("vector_id").limit(0)
    write_version(merge_new_vectors(stored, new), folder)
    return read_vector_store(spark, folder)


def _split_vectors(split_recs: DataFrame, vectors: DataFrame) -> DataFrame:
    return (usable_vectors(vectors).select("item_id", "model_name", "embedding")
            .join(split_recs.select("item_id", "split", "label"), "item_id"))


def knn_join(split_recs: DataFrame, vectors: DataFrame, k: int = 10,
             model_name: str | None = None) -> DataFrame:
    """Exact top-k train neighbours by inner product for every other record."""
    sv = _split_vectors(split_recs, vectors)
    if model_name is not None:
        sv = sv.where(F.col("model_name") == model_name)
    corpus = sv.where(F.col("split") == "train")
    queries = sv.where(F.col("split") != "train")
    return materialize(exact_top_k(queries, corpus, k))


def fallback_label(split_recs: DataFrame) -> DataFrame:
    """One row: the label of the train record with the smallest id."""
    return (split_recs.where(F.col("split") == "train")
            .agg(F.min_by("label", "item_id").alias("fallback")))


def neighbor_vote(split_recs: DataFrame, vectors: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Rank-weighted vote of train labels over each query's neighbours."""
    train = split_recs.where(F.col("split") == "train").select("item_id", "label")
    queries = (_split_vectors(split_recs, vectors).where(F.col("split") != "train")
               .select("model_name", F.col("item_id").alias("query_id")))
    return vote(neighbors, train, queries, fallback_label(split_recs))


def knn_classify(split_recs: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Nearest-neighbour classifier per encoder: top-k search, then the rank-weighted vote."""
    votes = neighbor_vote(split_recs, vectors, knn_join(split_recs, vectors, k))
    truth = split_recs.select(F.col("item_id").alias("query_id"), "split", "label")
    return (votes.join(truth, "query_id")
            .select(F.concat(F.col("model_name"), F.lit(f"_knn_rr_top{k}")).alias("experiment"),
                    F.col("query_id").alias("item_id"), "split", "label", "prediction"))


def label_audit(records: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Records whose label no encoder's neighbours confirm, with the label on which all encoders agree instead.

    The neighbours of a record are the ``k`` other records of highest inner
    product, whatever their split. A record needs a vote from every encoder.
    """
    labels = records.select("item_id", "label")
    placed = materialize(usable_vectors(vectors).select("item_id", "model_name", "embedding").join(labels.select("item_id"), "item_id"))
    # A record may be among its own best k + 1; without it, at least k others remain.
    w = Window.partitionBy("model_name", "query_id").orderBy("rank")
    near = materialize(exact_top_k(placed, placed, k + 1).where("query_id <> neighbor_id")
                       .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    no_label = records.sparkSession.range(1).select(F.lit(None).cast("string").alias("fallback"))
    votes = (vote(near, labels, near.select("model_name", "query_id").distinct(), no_label)
             .groupBy(F.col("query_id").alias("item_id"))
             .agg(F.count("*").alias("votes"), F.min("prediction").alias("suggested_label"), F.max("prediction").alias("other")))
    own = (near.join(labels.select(F.col("item_id").alias("query_id"), "label"), "query_id")
           .join(labels.select(F.col("item_id").alias("neighbor_id"), F.col("label").alias("theirs")), "neighbor_id")
           .groupBy(F.col("query_id").alias("item_id")).agg(F.count_if(F.col("label") == F.col("theirs")).cast("int").alias("own_label_neighbors")))
    encoders = vectors.agg(F.count_distinct("model_name").alias("encoders"))
    return (votes.crossJoin(F.broadcast(encoders)).where("votes = encoders and suggested_label = other")
            .join(labels, "item_id").where("label <> suggested_label").join(own, "item_id")
            .select("item_id", "label", "suggested_label", "own_label_neighbors"))


def retrieve_examples(split_recs: DataFrame, vectors: DataFrame, k: int = 3) -> DataFrame:
    """Three train examples per query from its nearest neighbours, padded with blanks."""
    neighbors = knn_join(split_recs, vectors, k)
    train = split_recs.where(F.col("split") == "train").select(
        F.col("item_id").alias("neighbor_id"), "title", "description", "label")
    known = neighbors.join(train, "neighbor_id")
    w = Window.partitionBy("model_name", "query_id").orderBy("rank")
    slotted = known.withColumn("slot", F.row_number().over(w).cast("int")).where(F.col("slot") <= k)
    queries = (_split_vectors(split_recs, vectors).where(F.col("split") != "train")
               .select("model_name", F.col("item_id").alias("query_id"))
               .withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(k)))))
    return (queries.join(slotted, ["model_name", "query_id", "slot"], "left")
            .select("model_name", "query_id", "slot", F.col("neighbor_id").alias("example_id"),
                    *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "description", "label")]))


def classification_prompts(split_recs: DataFrame, vectors: DataFrame) -> DataFrame:
    """A ready prompt per encoder and query: allowed categories, three similar examples and the item's own text."""
    def lines(**values):
        return F.concat_ws("\n", *[F.concat(F.lit(f"- {k}: "), F.coalesce(v, F.lit(""))) for k, v in values.items()])
    example = lines(title=F.col("title"), description=F.col("description"), category=F.col("label"))
    examples = (retrieve_examples(split_recs, vectors).groupBy("model_name", "query_id")
                .agg(F.sort_array(F.collect_list(F.struct("slot", example.alias("text")))).alias("examples")))
    labels = (allowed_labels(split_recs.where(F.col("split") == "train"))
              .select(F.array_join(F.transform("__labels", lambda x: F.concat(F.lit("- "), x)), "\n").alias("candidate_categories")))
    own = split_recs.select(F.col("item_id").alias("query_id"), lines(title=F.col("title"), description=F.col("description")).alias("own"))
    prompt = F.concat_ws("\n", F.lit("Choose the category of the last product. Answer with exactly one of these categories:"),
                         "candidate_categories", F.lit("Similar products:"), F.array_join("examples.text", "\n"),
                         F.lit("Product to classify:"), "own")
    return (examples.join(own, "query_id").crossJoin(F.broadcast(labels))
            .select("model_name", "query_id", "candidate_categories", prompt.alias("prompt")))


def rag_classify(split_recs: DataFrame, vectors: DataFrame, replies: DataFrame, k: int = 3) -> DataFrame:
    """Recorded model label when usable, else the top-3 neighbour vote, per retrieval encoder."""
    votes = neighbor_vote(split_recs, vectors, knn_join(split_recs, vectors, k))
    latest = (replies.where(F.col("task") == "classify")
              .select("item_id", "model_name", "attempt", "reply", "error").distinct()
              .groupBy("item_id").agg(F.max_by(F.struct("reply", "error"),
                                               F.struct("attempt", "model_name")).alias("r"))
              .select(F.col("item_id").alias("query_id"), "r.reply", "r.error"))
    labels = allowed_labels(split_recs.where(F.col("split") == "train"))
    resolved = (latest.where(F.col("reply").isNotNull() & F.col("error").isNull())
                .withColumn("__text", reply_text(F.col("reply"), F.lit("classify")))
                .crossJoin(F.broadcast(labels))
                .select("query_id", resolve_label(F.col("__text"), F.col("__labels")).alias("__model")))
    truth = split_recs.select(F.col("item_id").alias("query_id"), "split", "label")
    return (votes.join(truth, "query_id").join(resolved, "query_id", "left")
            .select(F.concat(F.col("model_name"), F.lit(f"_rag_top{k}")).alias("experiment"),
                    F.col("query_id").alias("item_id"), "split", "label",
                    F.coalesce("__model", "prediction").alias("prediction"),
                    F.when(F.col("__model").isNotNull(), F.lit("model")).otherwise(F.lit("vote"))
                    .alias("source")))


def _inputs(spark: SparkSession, tables_dir: str):
    catalog = read_catalog_table(spark, tables_dir)
    return split_records(catalog), read_table(spark, tables_dir, "item_vectors")


def model_input_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = labelled_records(read_catalog_table(spark, tables_dir))
    return model_input_text(recs, read_table(spark, tables_dir, "item_vectors"))


def labelled_ids(raw_catalog: DataFrame) -> DataFrame:
    """Distinct ids of records that carry a label, without failing on repeated ids.

    A data-quality report must count repeated ids rather than stop at them.
    """
    return (raw_catalog.select(strip(F.coalesce(F.col("item_id"), F.lit(""))).alias("item_id"),
                               strip(F.coalesce(F.col("cat_1"), F.lit(""))).alias("label"))
            .where((F.col("item_id") != "") & (F.col("label") != "")).select("item_id").distinct())


def record_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "goods_catalog")
    return record_violations(raw, labelled_ids(raw), read_table(spark, tables_dir, "item_vectors"))


def complete_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_models(*_inputs(spark, tables_dir))


def embedding_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = labelled_records(read_catalog_table(spark, tables_dir))
    return embedding_refresh(recs, read_table(spark, tables_dir, "item_vectors"))


def merge_new_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = merge_new_vectors(read_table(spark, tables_dir, "item_vectors"), read_table(spark, tables_dir, "new_vectors"))
    return save_report(merged, "item_vectors")


def classification_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_prompts(*_inputs(spark, tables_dir))


def knn_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knn_join(*_inputs(spark, tables_dir))


def neighbor_vote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs, vectors = _inputs(spark, tables_dir)
    return neighbor_vote(recs, vectors, knn_join(recs, vectors))


def knn_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_report(knn_classify(*_inputs(spark, tables_dir)), "predictions/knn", partition_by=["experiment", "split"])


def label_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = materialize(labelled_records(read_catalog_table(spark, tables_dir)))
    return label_audit(records, read_table(spark, tables_dir, "item_vectors"))


def retrieve_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieve_examples(*_inputs(spark, tables_dir))


def rag_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs, vectors = _inputs(spark, tables_dir)
    found = rag_classify(recs, vectors, read_table(spark, tables_dir, "model_replies"))
    return save_report(found, "predictions/rag", partition_by=["experiment", "split"])


# Reference SQL (DuckDB). Stripping uses DuckDB's trim of common white space.
RECORD_VIOLATIONS_SQL = """
WITH c AS (SELECT trim(coalesce(item_id, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS id,
                  trim(coalesce(cat_1, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS cat
           FROM goods_catalog),
rec AS (SELECT DISTINCT id FROM c WHERE id <> '' AND cat <> ''),
models AS (SELECT DISTINCT model_name FROM item_vectors),
lens AS (SELECT model_name, len(embedding) AS dim, count(*) AS n FROM item_vectors
         WHERE embedding IS NOT NULL GROUP BY 1, 2),
mode AS (SELECT model_name, arg_max(dim, (n, dim)) AS dim FROM lens GROUP BY 1),
missing AS (SELECT m.model_name, count(*) AS n FROM rec CROSS JOIN models m
            WHERE NOT EXISTS (SELECT 1 FROM item_vectors v WHERE v.item_id = rec.id AND v.model_name = m.model_name)
            GROUP BY 1),
bad AS (SELECT v.model_name, count(*) FILTER (WHERE v.embedding IS NULL OR len(v.embedding) <> mode.dim) AS n
        FROM item_vectors v LEFT JOIN mode USING (model_name) GROUP BY 1),
dup AS (SELECT model_name, sum(k - 1) AS n FROM (SELECT item_id, model_name, count(*) AS k FROM item_vectors
        GROUP BY 1, 2) GROUP BY 1)
SELECT 'blank_id' AS rule, CAST(NULL AS VARCHAR) AS model_name, count(*) FILTER (WHERE id = '') AS violations FROM c
UNION ALL SELECT 'duplicate_id', NULL, count(*) FILTER (WHERE id <> '') - count(DISTINCT id) FILTER (WHERE id <> '') FROM c
UNION ALL SELECT 'blank_label', NULL, count(*) FILTER (WHERE id <> '' AND cat = '') FROM c
UNION ALL SELECT 'missing_vector', m.model_name, coalesce(x.n, 0) FROM models m LEFT JOIN missing x USING (model_name)
UNION ALL SELECT 'bad_vector', m.model_name, coalesce(x.n, 0) FROM models m LEFT JOIN bad x USING (model_name)
UNION ALL SELECT 'duplicate_vector', m.model_name, CAST(coalesce(x.n, 0) AS BIGINT) FROM models m
  LEFT JOIN dup x USING (model_name)
"""

MERGE_NEW_VECTORS_SQL = """
WITH a AS (SELECT *, CAST(NULL AS BIGINT) AS vector_id FROM item_vectors UNION ALL BY NAME SELECT * FROM new_vectors),
l AS (SELECT model_name, vector_id IS NOT NULL AS fresh, len(embedding) AS dim, count(*) AS n FROM a
      WHERE embedding IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT model_name, arg_max(dim, (NOT fresh, n, dim)) AS dim FROM l GROUP BY 1),
r AS (SELECT a.*, row_number() OVER (PARTITION BY model_name, normalized, e5_prefix, max_length, item_id
        ORDER BY encoded_at DESC NULLS LAST, vector_id DESC NULLS LAST) AS place
      FROM a JOIN m USING (model_name) WHERE len(embedding) = dim)
SELECT model_name, normalized, e5_prefix, max_length, item_id, embedding, encoded_at FROM r WHERE place = 1
"""
