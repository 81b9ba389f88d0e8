"""Text features and linear classifiers for the top-level category.

Features are long tables (item, index, value) built with DataFrame
operations and packed into two arrays per record. One fit covers all classes,
with balanced class weights, and runs until it converges. The text features of
a set of records are built once and shared by every classifier that uses them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators import linear, tfidf
from storelens.plans.retrieval import input_text, split_records, usable_vectors
from storelens.session import materialize
from storelens.sources.catalog import read_catalog_table
from storelens.sources.store import save_report
from storelens.sources.tables import read_table

WORD_CAP = 200_000
CHAR_CAP = 150_000
WORD_EXPERIMENT = "tfidf_word_unigram_bigram__linear_svm"
WORD_CHAR_EXPERIMENT = "tfidf_word_unigram_bigram_plus_char__linear_svm"
LOGREG_EXPERIMENT = "tfidf_word_unigram_bigram__logreg"


def _texts(split_recs: DataFrame) -> DataFrame:
    return tfidf.by_record(split_recs.select("item_id", input_text(F.col("title"), F.col("description")).alias("text")))


def _train_ids(split_recs: DataFrame) -> DataFrame:
    return split_recs.where(F.col("split") == "train").select("item_id")


def word_tfidf(split_recs: DataFrame, cap: int = WORD_CAP) -> DataFrame:
    """Word unigram and bigram TF-IDF fitted on train, applied to every record."""
    counts = tfidf.word_counts(_texts(split_recs))
    vocab = tfidf.fit_vocabulary(counts, _train_ids(split_recs), cap)
    return tfidf.transform(counts, vocab)


def char_tfidf(split_recs: DataFrame, cap: int = CHAR_CAP) -> DataFrame:
    """Within-word character 3-5 gram TF-IDF fitted on train, applied to every record."""
    counts = tfidf.char_counts(_texts(split_recs))
    vocab = tfidf.fit_vocabulary(counts, _train_ids(split_recs), cap)
    return tfidf.transform(counts, vocab)


def vocabulary_sizes(split_recs: DataFrame) -> DataFrame:
    """Word and char vocabulary sizes with and without the caps."""
    texts, train = _texts(split_recs), _train_ids(split_recs)
    word = tfidf.vocabulary_size(tfidf.word_counts(texts), train).select(
        F.lit("word").alias("block"), "uncapped_terms", F.least("uncapped_terms", F.lit(WORD_CAP)).alias("capped_terms"))
    char = tfidf.vocabulary_size(tfidf.char_counts(texts), train).select(
        F.lit("char").alias("block"), "uncapped_terms", F.least("uncapped_terms", F.lit(CHAR_CAP)).alias("capped_terms"))
    return word.unionByName(char).select("block", F.col("uncapped_terms").cast("long"),
                                         F.col("capped_terms").cast("long"))


def combine_features(split_recs: DataFrame, vectors: DataFrame | None = None,
                     model_name: str | None = None, use_char: bool = True) -> tuple[DataFrame, int]:
    """Word block, then char block at offset W, then dense components at offset W + C.

    Returns the long feature table (item_id, feature_index, value) and the
    total feature count.
    """
    texts, train = _texts(split_recs), _train_ids(split_recs)
    wc = tfidf.word_counts(texts)
    wv = tfidf.fit_vocabulary(wc, train, WORD_CAP).cache()
    w_size = wv.count()
    parts = [tfidf.transform(wc, wv).select("item_id", F.col("index").alias("feature_index"),
                                           F.col("weight").alias("value"))]
    size = w_size
    if use_char:
        cc = tfidf.char_counts(texts)
        cv = tfidf.fit_vocabulary(cc, train, CHAR_CAP).cache()
        c_size = cv.count()
        parts.append(tfidf.transform(cc, cv).select(
            "item_id", (F.col("index") + w_size).alias("feature_index"), F.col("weight").alias("value")))
        size += c_size
    if model_name is not None:
        vec = usable_vectors(vectors).where(F.col("model_name") == model_name)
        dim = vec.select(F.size("embedding")).limit(1).collect()
        dim = dim[0][0] if dim else 0
        parts.append(vec.join(split_recs.select("item_id"), "item_id")
                     .select("item_id", F.posexplode("embedding").alias("pos", "v"))
                     .select("item_id", (F.col("pos") + size).cast("long").alias("feature_index"),
                             F.col("v").cast("double").alias("value")))
        size += dim
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, size


def encode_labels(split_recs: DataFrame) -> DataFrame:
    """Class index (code-point order) and balanced weight n / (k * count) of each train label."""
    counts = split_recs.where(F.col("split") == "train").groupBy("label").agg(
        F.count(F.lit(1)).alias("train_count"))
    w_all = Window.partitionBy()
    return (counts.withColumn("class_index", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
            .withColumn("__n", F.sum("train_count").over(w_all))
            .withColumn("__k", F.count(F.lit(1)).over(w_all))
            .select("label", "class_index", F.col("train_count").cast("long"),
                    (F.col("__n") / (F.col("__k") * F.col("train_count"))).alias("class_weight")))


class TextFeatures:
    """TF-IDF features of labelled records, each block built when first asked for and then kept."""

    def __init__(self, split_recs: DataFrame):
        self.records = split_recs
        self.texts, self.train = _texts(split_recs), _train_ids(split_recs)

    def _block(self, counts: DataFrame, cap: int) -> tuple[DataFrame, int]:
        vocabulary = materialize(tfidf.fit_vocabulary(counts, self.train, cap))
        return materialize(pack(tfidf.transform(counts, vocabulary).select("item_id", "index", "weight"))), vocabulary.count()

    @cached_property
    def words(self) -> tuple[DataFrame, int]:
        return self._block(tfidf.word_counts(self.texts), WORD_CAP)

    @cached_property
    def characters(self) -> tuple[DataFrame, int]:
        return self._block(tfidf.char_counts(self.texts), CHAR_CAP)

    @cached_property
    def labels(self) -> DataFrame:
        return materialize(encode_labels(self.records))


def pack(features: DataFrame) -> DataFrame:
    """One row per item with its features as arrays ``indices`` and ``values``, from rows of item, index and value."""
    item, index, value = features.columns
    return (features.groupBy(item).agg(F.array_sort(F.collect_list(F.struct(F.col(index).cast("int").alias("i"), F.col(value).alias("v"))))
                                       .alias("f")).select(item, F.col("f.i").alias("indices"), F.col("f.v").alias("values")))


def dense_block(vectors: DataFrame, model_name: str) -> tuple[DataFrame, int]:
    """The usable vectors of an encoder as a block of features."""
    found = usable_vectors(vectors).where(F.col("model_name") == model_name)
    size = found.select(F.size("embedding")).first()
    return found.select("item_id", F.sequence(F.lit(0), F.size("embedding") - 1).alias("indices"),
                        F.col("embedding").cast("array<double>").alias("values")), size[0] if size else 0


def side_by_side(records: DataFrame, blocks: Sequence[tuple[DataFrame, int]], needed: Sequence[int] = ()) -> tuple[DataFrame, int]:
    """``records`` with the features of all ``blocks``, each behind the one before; those without a ``needed`` block are left out."""
    offset, indices, values = 0, [], []
    none = F.array()
    for i, (block, size) in enumerate(blocks):
        records = records.join(block.toDF("item_id", f"i{i}", f"v{i}"), "item_id", "inner" if i in needed else "left")
        indices.append(F.transform(F.coalesce(f"i{i}", none.cast("array<int>")), partial(add, offset)))
        values.append(F.coalesce(f"v{i}", none.cast("array<double>")))
        offset += size
    return records.withColumn("indices", F.concat(*indices)).withColumn("values", F.concat(*values)), offset


class LinearClassifier:
    """A linear classifier fitted on the training records of some feature blocks."""

    def __init__(self, text: TextFeatures, experiment: str, blocks: Sequence[tuple[DataFrame, int]], needed: Sequence[int] = (),
                 loss: str = linear.HINGE, rows_per_partition: int = 50_000):
        records, size = side_by_side(text.records.select("item_id", "split", "label"), blocks, needed)
        self.experiment, self.rows = experiment, materialize(records.select("item_id", "split", "label", "indices", "values"))
        train = self.rows.where("split = 'train'")
        # Every pass is a job over these rows: few for small tables, more as they grow.
        parts = max(min(8, train.sparkSession.sparkContext.defaultParallelism), -(-train.count() // rows_per_partition))
        train = (train.join(F.broadcast(text.labels), "label").select("class_index", "class_weight", "indices", "values")
                 .repartition(parts).persist())
        names = [r.label for r in text.labels.orderBy("class_index").collect()]
        self.model = linear.LinearModel(linear.fit(train, size, len(names), loss), names)
        train.unpersist()

    def predict(self, splits: Sequence[str] = ("valid", "test")) -> DataFrame:
        found = self.model.predict(self.rows.where(F.col("split").isin(*splits)), ["item_id", "split", "label"])
        return found.select(F.lit(self.experiment).alias("experiment"), "*")


PREDICTED = ["experiment", "item_id", "split", "label", "prediction"]


def svm_words(text: TextFeatures) -> LinearClassifier:
    return LinearClassifier(text, WORD_EXPERIMENT, [text.words])


def svm_words_and_characters(text: TextFeatures) -> LinearClassifier:
    return LinearClassifier(text, WORD_CHAR_EXPERIMENT, [text.words, text.characters])


def svm_vectors(text: TextFeatures, vectors: DataFrame, model_name: str) -> LinearClassifier:
    return LinearClassifier(text, f"{model_name}_description_dense__linear_svm", [dense_block(vectors, model_name)], needed=[0])


def svm_all(text: TextFeatures, vectors: DataFrame, model_name: str) -> LinearClassifier:
    return LinearClassifier(text, f"tfidf_plus_{model_name}_description_dense__linear_svm",
                            [text.words, text.characters, dense_block(vectors, model_name)], needed=[2])


def encoder_names(vectors: DataFrame) -> list[str]:
    return [r.model_name for r in vectors.select("model_name").distinct().orderBy("model_name").collect()]


def svm_tfidf(split_recs: DataFrame) -> DataFrame:
    """Balanced one-vs-rest linear SVM on word TF-IDF, and on word plus char TF-IDF."""
    text = TextFeatures(split_recs)
    return svm_words(text).predict().unionByName(svm_words_and_characters(text).predict()).select(*PREDICTED)


def svm_embeddings(split_recs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The same SVM on each encoder's cached dense vectors."""
    text = TextFeatures(split_recs)
    return reduce(DataFrame.unionByName, [svm_vectors(text, vectors, m).predict() for m in encoder_names(vectors)]).select(*PREDICTED)


def svm_hybrid(split_recs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The same SVM on word + char TF-IDF + an encoder's dense vector, per encoder."""
    text = TextFeatures(split_recs)
    return reduce(DataFrame.unionByName, [svm_all(text, vectors, m).predict() for m in encoder_names(vectors)]).select(*PREDICTED)


def logistic_classifier(split_recs: DataFrame) -> DataFrame:
    """Balanced multinomial logistic regression on word TF-IDF, with the predicted label's probability."""
    text = TextFeatures(split_recs)
    return LinearClassifier(text, LOGREG_EXPERIMENT, [text.words], loss=linear.SOFTMAX).predict()


def _recs(spark, tables_dir):
    return split_records(read_catalog_table(spark, tables_dir))


def word_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_tfidf(_recs(spark, tables_dir)).select("item_id", "term", "weight")


def char_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return char_tfidf(_recs(spark, tables_dir)).select("item_id", "term", "weight")


def vocabulary_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary_sizes(_recs(spark, tables_dir))


def combine_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = read_table(spark, tables_dir, "item_vectors")
    first = vectors.select(F.min("model_name")).collect()[0][0]
    return combine_features(_recs(spark, tables_dir), vectors, first)[0]


def encode_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_labels(_recs(spark, tables_dir))


def svm_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_report(svm_tfidf(_recs(spark, tables_dir)), "predictions/tfidf", partition_by=["experiment", "split"])


def svm_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return svm_embeddings(_recs(spark, tables_dir), read_table(spark, tables_dir, "item_vectors"))


def svm_hybrid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return svm_hybrid(_recs(spark, tables_dir), read_table(spark, tables_dir, "item_vectors"))


def logistic_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistic_classifier(_recs(spark, tables_dir))
