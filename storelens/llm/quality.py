"""Quality rules whose cutoffs keep the share of good documents they reject below a limit.

Measures of each text are compared with cutoffs, which come from labelled
documents. Per language and measure, cutoffs are tried from the loosest on; one
is safe as long as an exact binomial test rules out that it drops more than the
allowed share of good documents. Testing in a fixed order needs no correction
within a measure, and the error rate is divided by the number of languages times
measures. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import SPACE, WORD, read_table, stored
from storelens.session import materialize

SYMBOLS = "[#*$%&|<>]"
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 100
#: Shares of a text, each from 0 to 1, that are high in junk.
SHARES = ["symbols", "repeats", "same_lines", "shouts"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def n_of(text: Column, characters: str) -> Column:
    """How many characters of a class ``text`` has."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))).cast("long")


def measure(docs: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Counts and shares of every whole text, beside the named columns as struct ``doc``.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    twice or more in the text. Windows are hashed and sorted with their places,
    so equal ones meet. Null and empty texts count 0 everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select(F.struct(*columns).alias("doc"), F.col("lang").alias("stratum"), text.alias("text"))
            .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("n_words", F.size("hashes").cast("long"))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))))
    second, third = (F.slice("hashes", F.lit(k), F.size("hashes")) for k in (2, 3))
    pairs = F.zip_with("hashes", second, lambda a, b: F.xxhash64(a, b))
    windows = F.slice(F.zip_with(pairs, third, lambda a, b: F.xxhash64(a, b)),
                      F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))
    rows = (rows.withColumn("windows", windows)
            .withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
                F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    none = F.array(F.lit(None).cast("bigint"))
    beside = F.arrays_zip(F.col("sorted").alias("at"), F.concat(none, "sorted.h").alias("before"),
                          F.concat(F.slice("sorted.h", F.lit(2), F.size("sorted")), none).alias("after"))
    again = F.filter(beside, lambda x: (x["at"]["h"] == x["before"]) | (x["at"]["h"] == x["after"]))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["at"]["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return (rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", n_of(F.col("text"), SYMBOLS))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .select("doc", "stratum", *COUNTS, F.struct(
                share(F.col("n_symbols"), F.col("word_chars")).alias("symbols"),
                share(F.col("n_repeat_words"), F.col("n_words")).alias("repeats"),
                share(F.col("n_dup_lines"), F.size("lines")).alias("same_lines"),
                share(n_of(F.col("text"), "[!?]"), F.col("word_chars")).alias("shouts")).alias("shares"))
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            # Spark moves no later filter below this one, where it would measure each text again and again.
            .withColumn("task", F.spark_partition_id()).where("task >= 0").drop("task"))


def at_most(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials, summed from logarithms of its terms."""
    odds = F.ln(F.lit(p / (1 - p)))
    start = F.struct((n * F.ln(F.lit(1 - p))).alias("term"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, lambda a, i: F.struct(
        (a["term"] + F.coalesce(F.ln((n - i) / (i + 1)), F.lit(0.0)) + odds).alias("term"),
        (a["sum"] + F.exp(a["term"])).alias("sum")), lambda a: a["sum"])


def step_of(share: Column) -> Column:
    """The step a share lies on; cutoffs are set and applied by steps, so both round alike."""
    return F.floor(share * STEPS).cast("int")


def safe_cutoffs(labelled: DataFrame, false_rejects: float = 0.02, error: float = 0.05) -> DataFrame:
    """Per ``stratum``, the array ``rules`` of measures and the steps from which on a document is rejected.

    ``labelled`` has the columns of ``measure`` and ``quality``, 1 for good
    documents. With probability ``1 - error``, the rules together reject at most
    ``false_rejects`` of any stratum's good documents; each has an equal part of that. Of the safe cutoffs of a
    measure, the one that drops the most bad documents beyond good ones is
    taken, the loosest if several do. Too few labels give no rule.
    """
    shares = F.explode(F.array(*[F.struct(F.lit(s).alias("measure"), F.col("shares")[s].alias("share"))
                                 for s in SHARES])).alias("x")
    good = F.col("quality") == 1
    counts = (labelled.where("quality is not null and not base_failed").select("stratum", "quality", shares)
              .groupBy("stratum", "x.measure", step_of(F.col("x.share")).alias("step"))
              .agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad")))
    each = Window.partitionBy("stratum", "measure")
    looser = each.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    over = (counts.withColumn("good_over", F.coalesce(F.sum("good").over(looser), F.lit(0)))
            .withColumn("bad_over", F.coalesce(F.sum("bad").over(looser), F.lit(0)))
            .withColumn("n", F.sum("good").over(each))
            .withColumn("tests", len(SHARES) * F.size(F.collect_set(F.coalesce("stratum", F.lit(""))).over(Window.partitionBy()))))
    limit = false_rejects / len(SHARES)
    risk = F.when(F.col("good_over") < limit * F.col("n"), at_most(F.col("good_over"), F.col("n"), limit))
    passed = F.coalesce(risk <= error / F.col("tests"), F.lit(False))
    gain = F.col("bad_over") - F.col("good_over")
    return (over.withColumn("safe", F.min(passed).over(each.orderBy(F.desc("step"))))
            .where(F.col("safe") & (gain > 0))
            .groupBy("stratum", "measure").agg(F.max(F.struct(gain.alias("gain"), F.col("step"))).alias("best"))
            .groupBy("stratum").agg(F.collect_list(F.struct(
                "measure", (F.col("best.step") + 1).alias("cutoff"))).alias("rules")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false if the base rules or a cutoff of the document's stratum reject it."""
    shares = F.create_map(*[x for s in SHARES for x in (F.lit(s), F.col("shares")[s])])
    over = F.exists("rules", lambda r: step_of(F.element_at(shares, r["measure"])) >= r["cutoff"])
    return (measured.join(cutoffs.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(over, F.lit(False))).drop("of", "rules"))


def with_labels(measured: DataFrame, labels: DataFrame) -> DataFrame:
    found = labels.select(F.col("doc_id").alias("of"), "quality")
    return measured.join(found, F.col("doc.doc_id") == F.col("of"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, in the columns of ``docs``.

    Every text is measured once and stored with its measures. Those of labelled
    documents set the cutoffs, so no text is shuffled. Null and empty texts have
    under 50 words and go; repeated rows are judged alike.
    """
    measured = stored(measure(docs))
    cutoffs = stored(safe_cutoffs(with_labels(measured, labels)))
    return judge(measured, cutoffs).where("kept").select("doc.*")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and verdict for every document, with cutoffs learnt from the labelled ones."""
    measured = materialize(measure(read_table(spark, tables_dir, "documents"), ["doc_id"]))
    cutoffs = stored(safe_cutoffs(with_labels(measured, read_table(spark, tables_dir, "labels"))))
    return judge(measured, cutoffs).select("doc.doc_id", *COUNTS, "base_failed", "kept", "shares.*")
