"""Find secrets: fixed patterns, and strings that look random to a character model.

Two Markov models give the chance of each character after the one before it,
one for random strings and one for ordinary identifiers. A run of characters is
reported when the logarithm of their ratio, summed along the run, exceeds the
prior odds against a secret. Both are counted from labelled strings. Everything
runs on DataFrame functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: The characters the models know; ``-`` and ``_`` count as ``+`` and ``/``.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
RUN = r"[A-Za-z0-9+/_-]"
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """The leftmost matches of ``pattern`` that don't overlap, as an array of ``SPAN``, places in code points.

    The text between matches and the matches themselves give the places. Those
    whose ``group`` has under ``least`` characters are dropped afterwards.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), x["all"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.concat(a["out"], F.array(span)))
                        .otherwise(a["out"]).alias("out"))
    return (F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda a: a["out"]))
            .otherwise(F.array().cast(f"array<{SPAN}>")))


def labelled_strings(docs: DataFrame, documents: int = 10_000) -> DataFrame:
    """Strings with ``is_random``, from the ``documents`` with the lowest hashed ids.

    What the fixed patterns find counts as random; other runs of at least eight
    characters of the same texts are ordinary.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    last = docs.select(order.alias("h")).orderBy("h").limit(documents).agg(F.max("h")).first()[0]
    text = docs.where(order <= F.lit(last)).select(F.coalesce("text", F.lit("")).alias("text"))
    secret = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(group)) for _, p, group, _ in PATTERNS])
    rest = F.col("text")
    for _, pattern, _, _ in PATTERNS:
        rest = F.regexp_replace(rest, pattern, " ")
    plain = F.regexp_extract_all(rest, F.lit(RUN + "{8,}"), F.lit(0))
    return (text.select(F.explode(F.array(F.struct(secret.alias("s"), F.lit(True).alias("is_random")),
                                          F.struct(plain.alias("s"), F.lit(False).alias("is_random")))).alias("x"))
            .select(F.explode("x.s").alias("string"), "x.is_random").where(F.length("string") >= 8))


def code(character: Column) -> Column:
    return F.instr(F.lit(LETTERS), F.translate(character, "_-", "/+"))


def log_ratios(samples: DataFrame, pseudo: float = 0.5) -> list[float]:
    """For each pair of characters, by code, the log ratio of its chance in random and in ordinary strings."""
    n = len(LETTERS)
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring("string", i, F.lit(2))))
    rows = (samples.select("is_random", pair.alias("pair"))
            .groupBy("is_random", code(F.substring("pair", 1, 1)).alias("a"), code(F.substring("pair", 2, 1)).alias("b"))
            .count().where("a > 0 and b > 0").collect())  # at most 2 * 64 * 64
    counts = {(r.is_random, r.a, r.b): r["count"] for r in rows}
    logs: dict[bool, list[float]] = {}
    for kind in (True, False):
        logs[kind] = []
        for a in range(1, n + 1):
            row = [counts.get((kind, a, b), 0) + pseudo for b in range(1, n + 1)]
            logs[kind] += [math.log(x / sum(row)) for x in row]
    return [x - y for x, y in zip(logs[True], logs[False], strict=True)]


def find_secrets(docs: DataFrame, ratios: Sequence[float], prior: float = 1e-5, least: int = 12,
                 columns: Sequence[str] = ("*",)) -> DataFrame:
    """Each row, or its named ``columns``, as struct ``doc`` with its secrets: ``base`` and ``spans``.

    ``base`` has what the fixed patterns find; ``spans`` also the runs of at
    least ``least`` characters that the models hold for random and that touch
    none of ``base``. Both are sorted by start. Null texts have none.
    """
    table = F.from_json(F.lit(json.dumps(list(ratios))), "array<double>")
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[spans(F.col("text"), kind, i, p, group, n) for i, (kind, p, group, n) in enumerate(PATTERNS)])

    def score(run: Column) -> Column:
        codes = F.transform(F.split(run, ""), code)
        after = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.get(table, (a - 1) * len(LETTERS) + b - 1))
        return F.aggregate(after, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    runs = F.filter(spans(F.col("text"), "random", len(PATTERNS), RUN + "{%d,}" % least),
                    lambda x: score(x["value"]) > -math.log(prior))
    return (docs.select(F.struct(*columns).alias("doc"), text.alias("text"))
            .withColumn("base", F.sort_array(base)).withColumn("runs", runs)
            .withColumn("spans", F.sort_array(F.concat("base", F.filter("runs", lambda r: ~F.exists(
                "base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))))))
            .drop("runs"))


def redact(found: DataFrame, by: str = "[secret]") -> DataFrame:
    """The documents in their own columns, each secret replaced by ``by``; null texts stay null.

    Secrets are cut out by their places. Where some overlap, one ``by`` stands for all of them.
    """
    def step(a: Column, x: Column) -> Column:
        before = F.concat(a["out"], F.substring("text", a["at"] + 1, x["start"] - a["at"]), F.lit(by))
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), F.when(x["start"] >= a["at"], before).otherwise(a["out"]).alias("out"))
    text = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.length("text"))))
    return found.select(F.col("doc").withField("text", F.when(F.size("spans") > 0, text).otherwise(F.col("doc.text")))
                        .alias("doc")).select("doc.*")


def listed(found: str) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, with character models counted from its own strings."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, log_ratios(labelled_strings(docs)), columns=["doc_id"])
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k, *_ in PATTERNS]
    return found.select("doc.doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
