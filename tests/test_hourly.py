from storelens.plans.hourly import HOURLY_FUNNEL_SQL, hourly_funnel_job, hourly_leaders_job
from tests.conftest import assert_same_rows


def test_hourly_funnel_matches_reference_sql(spark, sf_dir, duck):
    df = hourly_funnel_job(spark, sf_dir)
    assert df.columns == ["hour", "total_events", "purchase_orders", "revenue",
                          "enter_browser_events", "purchase_conversions",
                          "purchase_conversion_rate_pct"]
    assert_same_rows(df, duck, HOURLY_FUNNEL_SQL, ordered=True)


def test_hourly_leaders_three_rows(spark, sf_dir):
    rows = hourly_leaders_job(spark, sf_dir).collect()
    assert [r.metric for r in rows] == ["revenue", "purchase_conversions",
                                        "purchase_conversion_rate_pct"]
