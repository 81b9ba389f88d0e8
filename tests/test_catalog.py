"""Catalog preparation checked against hand-written cases, reference SQL and exact invariants."""

import os

import pytest
from pyspark.sql import DataFrame

from storelens.plans import catalog_prep as cp
from storelens.sources.catalog import read_catalog_table


@pytest.fixture(scope="module")
def catalog(spark, sf_dir):
    return read_catalog_table(spark, sf_dir)


# Made-up titles and descriptions with the cleaned text written by hand, a step of the rules each.
TITLES = {
    "  Linen Dress  ": "linen dress", "Coat (SALE)": "coat", "Coat (Long Dress)": "coat long dress",
    "[new]Coat[dress]": "coat dress", "(a) [b] Knit": "knit", "Knit ab1234": "knit", "Knit abcde1234": "knit abcde1234",
    "Knit ab12": "knit ab12", "top/bottom & more": "top bottom more", "a-b_c+d#e!f": "a b c d e f", "": "",
    "( D R E S S )": "d r e s s",
}
DESCRIPTIONS = {
    "<p>Soft <b>Silk</b></p>": "soft silk", "a<!-- hidden\ntext -->b": "a b", "x<script>var a = 1;</script>y": "x y",
    "x<STYLE>p {}</STYLE>y": "x y", "<img src='a.png'>pic": "pic", "fish &amp; chips": "fish & chips",
    "go https://shop.example/path?a=1 now": "go now", "visit shop.example today": "visit today",
    "so ★ nice ♥": "so nice", "wooool 1000": "w l 1000", "size: [m] (l) #1 / 2-3": "size m l 1 2 3", "a\u200bb": "a b", "": "",
}


@pytest.mark.parametrize(("step", "column", "cases"), [("clean_titles", "title", TITLES),
                                                       ("clean_descriptions", "description", DESCRIPTIONS)])
def test_cleaning_steps(spark, step, column, cases):
    texts = list(cases)
    rows = [(str(i), t, t, "Dress", "", "") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "item_id string, name string, description string, cat_1 string, "
                                     "cat_2 string, cat_3 string")
    got = {texts[int(r.item_id)]: r[column] for r in getattr(cp, step)(df).collect()}
    assert got == cases


def test_hand_worked_cleaning(spark):
    # Made-up catalog rows for the test.
    rows = [("1", "[무료배송] 린넨 (롱 원피스) AB1234", "dress 1000", "원피스", "원피스", ""),
            ("2", "ab1234_top", "<p>Hi&amp;<b>bye</b></p> www.shop.com/x ★", "상의", "", "")]
    df = spark.createDataFrame(rows, "item_id string, name string, description string, cat_1 string, "
                                     "cat_2 string, cat_3 string")
    titles = {r.item_id: r.title for r in cp.clean_titles(df).collect()}
    descs = {r.item_id: r.description for r in cp.clean_descriptions(df).collect()}
    assert titles["1"] == "린넨 롱 원피스"
    assert titles["2"] == "ab1234 top"
    assert descs["1"] == "dre 1000"
    assert descs["2"] == "hi& bye"


def test_titles_are_the_same_however_terms_are_matched(spark, catalog):
    """Terms joined to the parts of bracket texts give what terms attached to every row give."""
    # Made-up names: nested, repeated, unclosed and empty brackets.
    names = ["(a [dress] b) c", "[x (Dress) y] [x]", "(dr ess) (no) (DRESS) (", "[] () dress", "[co (a) at] (coats)", ""]
    made_up = spark.createDataFrame([(str(i), n, "", "Dress", "Coat", "") for i, n in enumerate(names)], catalog.schema)
    for rows in (made_up, catalog):
        attached, joined = (sorted(map(tuple, cp.clean_titles(rows, n).collect())) for n in (10**6, 0))
        assert attached == joined
    assert dict(map(tuple, cp.clean_titles(made_up, 0).collect()))["2"] == "dr ess dress ("


def test_rewrites_go_on_where_they_stopped(spark, tmp_path):
    from storelens.plans.replies import rewrite_descriptions, save_rewrites
    # Made-up catalog rows and model replies for the test.
    catalog = spark.createDataFrame([(str(i), "n", f"description number {i}" if i % 4 else "short", "", "", "") for i in range(40)],
                                    "item_id string, name string, description string, cat_1 string, cat_2 string, cat_3 string")
    schema = "item_id string, model_name string, task string, attempt int, reply string, error string"
    replies = spark.createDataFrame([(str(i), "m", "rewrite", 1, f"text {i}", None) for i in range(0, 40, 3)], schema)
    folder = f"{tmp_path}/rewrites"

    def rows(df):
        return sorted(map(tuple, df.collect()))
    save_rewrites(catalog.where("int(item_id) < 15"), replies, folder)
    assert spark.read.parquet(folder).count() == 15
    assert rows(save_rewrites(catalog, replies, folder)) == rows(rewrite_descriptions(catalog, replies))
    assert spark.read.parquet(folder).count() == 40
    newer = replies.unionByName(spark.createDataFrame([("3", "m", "rewrite", 2, "better text", None)], schema))
    assert ("3", "better text", "model") in rows(save_rewrites(catalog, newer, folder))
    assert spark.read.parquet(folder).count() == 41


def test_collapse_hierarchy_cases(spark):
    df = spark.createDataFrame([("1", "A", "A", "A"), ("2", "A", "A", "B"), ("3", "A", "B", "B"),
                                ("4", "A", "B", "A"), ("5", " A ", "A", " ")],
                               "item_id string, cat_1 string, cat_2 string, cat_3 string")
    got = {r.item_id: (r.cat_1, r.cat_2, r.cat_3) for r in cp.collapse_hierarchy(df).collect()}
    assert got == {"1": ("A", "", ""), "2": ("A", "", "B"), "3": ("A", "B", ""), "4": ("A", "B", "A"),
                   "5": ("A", "", "")}


def test_split_sizes_and_order_independence(spark, catalog):
    records = cp.labelled_records(catalog)
    n = records.count()
    a = {r.item_id: r.split for r in cp.split_dataset(records).collect()}
    b = {r.item_id: r.split for r in cp.split_dataset(records.repartition(7).orderBy("label")).collect()}
    c = {r.item_id: r.split for r in cp.split_dataset(records, seed=7).collect()}
    assert a == b and a != c and len(a) == n
    sizes = {s: sum(1 for v in a.values() if v == s) for s in ("train", "valid", "test")}
    assert sizes == {"train": n * 8 // 10, "valid": n // 10, "test": n - n * 8 // 10 - n // 10}


def test_duplicate_ids_fail(spark, odd_dir):
    for use in (DataFrame.collect, DataFrame.count, lambda c: cp.taxonomy(cp.collapse_hierarchy(c)).collect()):
        with pytest.raises(Exception, match="duplicate item_id"):
            use(read_catalog_table(spark, odd_dir))


def test_label_resolution_rules(spark):
    from pyspark.sql import functions as F
    from storelens.plans.replies import resolve_label
    labels = ["상의", "아우터", "원피스"]
    cases = {"상의": "상의", " 아우터\n설명": "아우터", "Selected Category: 원피스": "원피스",
             "category:상의": "상의", "`원피스`": "원피스", "아 우 터": "아우터", "": None,
             'category: "상의"': None, "모름": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.label for r in df.select("t", resolve_label(
        F.col("t"), F.array(*[F.lit(x) for x in labels])).alias("label")).collect()}
    assert got == cases


@pytest.mark.parametrize("name", ["read_catalog", "collapse_hierarchy", "taxonomy", "category_terms",
                                  "rewrite_candidates"])
def test_catalog_steps_match_reference_sql(spark, sf_dir, name):
    from tests.conftest import assert_same_rows, duck_for
    job = getattr(cp, f"{name}_job")
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), getattr(cp, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_violations_match_reference_sql(spark, folder):
    from storelens.plans.retrieval import RECORD_VIOLATIONS_SQL, record_violations_job
    from tests.conftest import assert_same_rows, duck_for
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(record_violations_job(spark, path), duck_for(path), RECORD_VIOLATIONS_SQL)


def test_reply_text_rules(spark):
    from storelens.plans.replies import response_text
    # Made-up model replies for the test.
    rows = [
        ("1", "m", "rewrite", 1, '["first part", {"text": "second"}, {"type": "text", "value": "third"}]'),
        ("2", "m", "rewrite", 1, "  New_Description :   편안한   니트\n입니다 "),
        ("3", "m", "classify", 1, '[{"text": "아우"}, {"type": "x"}, "터"]'),
        ("4", "m", "classify", 1, "[not json"),
        ("5", "m", "classify", 1, None),
        ("6", "m", "classify", 1, '[1, true, null]'),
    ]
    df = spark.createDataFrame(rows, "item_id string, model_name string, task string, attempt int, reply string")
    got = {r.item_id: r.text for r in response_text(df.unionByName(df)).collect()}
    assert got == {"1": "first part second third", "2": "편안한 니트 입니다", "3": "아우터",
                   "4": "[not json", "6": "1TrueNone"}
