"""Groups of equal texts against plain comparison."""

import hashlib
import re
from collections import defaultdict

import pytest

from storelens.llm import exact_duplicates

SCHEMA = "doc_id long, text string, row long, group_size string, kept int"


def rows():
    texts = ["a b", "a\t\n b", "a b ", None, "", " ", "\n\n", "A b", "x" * 700, "x" * 700 + "y", "x" * 699 + "z", "ab " * 900, "ab  " * 900,
             "b" * 16, "b" * 32, "été ", " ", "日本 " * 500, "日本\r\n" * 500, "a b"]
    out = [(i, t, 1, "g", 0) for i, t in enumerate(texts)]
    return [*out, out[2], out[2], (None, "a b", 1, "g", 0), (None, "only here", 1, "g", 0), (None, "only here", 1, "g", 0)]


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("place_bits", [12, 62])  # with 62, all values share four buckets
def test_groups_equal_plain_comparison(spark, place_bits):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows():
        groups[plain(text)].append(doc_id)
    want = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    got = exact_duplicates.duplicate_groups(docs, block=16, place_bits=place_bits).collect()
    assert sorted((str(r.doc.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc.doc_id == r.keep_id for r in kept)


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = exact_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({plain(r[1]) for r in rows()})
    assert exact_duplicates.duplicate_groups(docs.limit(0)).count() == 0
