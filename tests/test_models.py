"""Classifier jobs: training laws and held-out accuracy over the majority class."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from storelens.plans import classifiers
from storelens.plans.retrieval import split_records
from storelens.sources.catalog import read_catalog_table
from storelens.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, sf_dir):
    return split_records(read_catalog_table(spark, sf_dir)), read_table(spark, sf_dir, "item_vectors")


def _majority(recs):
    train = recs.where(F.col("split") == "train")
    return train.groupBy("label").count().agg(F.max("count")).collect()[0][0] / train.count()


def _test_accuracy(preds):
    return {r.experiment: r.acc for r in preds.where(F.col("split") == "test").groupBy("experiment")
            .agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc")).collect()}


def test_tfidf_svm_and_logistic_beat_majority(spark, inputs):
    recs, _ = inputs
    majority = _majority(recs)
    for acc in _test_accuracy(classifiers.svm_tfidf(recs)).values():
        assert acc >= majority + 0.25
    logreg = classifiers.logistic_classifier(recs)
    assert _test_accuracy(logreg)[classifiers.LOGREG_EXPERIMENT] >= majority + 0.25
    probs = [r.probability for r in logreg.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_word_tfidf_rows_are_unit_length(spark, inputs):
    recs, _ = inputs
    norms = (classifiers.word_tfidf(recs).groupBy("item_id")
             .agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("n")).collect())
    assert norms and np.allclose([r.n for r in norms], 1.0)


def test_embedding_and_hybrid_svm_beat_majority(spark, inputs):
    recs, vectors = inputs
    majority = _majority(recs)
    one_vector = vectors.where(F.col("model_name") == "mini-sent-ko-256")
    embedding, hybrid = (_test_accuracy(f(recs, one_vector)) for f in (classifiers.svm_embeddings, classifiers.svm_hybrid))
    assert embedding and all(a >= majority + 0.25 for a in embedding.values())
    assert hybrid and all(a >= majority + 0.25 for a in hybrid.values())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
