"""Bands and keys derived from single columns: ages, prices, hours, weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target age bands in age order: teens, early/mid/late twenties,
# early/mid/late thirties, forty and over.
TARGET_BANDS = [
    "10대",
    "20대 초반", "20대 중반", "20대 후반",
    "30대 초반", "30대 중반", "30대 후반",
    "40대 이상",
]
# Label for an unknown age in per-user columns, and for unknown age or
# unparseable shop targets in reports.
UNKNOWN = "미상"
# Label for unknown ages in the age distribution.
UNDETERMINED = "미정"
# Label for goods with no known category.
UNCATEGORISED = "미분류"
# Decades used by the decade mapping, in order.
DECADES = ["10대", "20대", "30대", "40대 이상"]
# Paid-price bands in price order with their exclusive upper bounds in won;
# the last band has no bound.
PRICE_BANDS = ["1만원 미만", "1만원대", "2만원대", "3~4만원대", "5만원 이상"]
PRICE_BAND_BOUNDS = [10_000, 20_000, 30_000, 50_000]
# Event names and their interest weight in tenths: a product view counts
# 0.1, a wish-list add 1 and a wish-list removal -1.
INTEREST_WEIGHT_TENTHS = {"enter_browser": 1, "add_my_goods": 10, "remove_my_goods": -10}
PRODUCT_VIEW = "enter_browser"
# Prefix of the event origin of a search result page.
SEARCH_ORIGIN_PREFIX = "goods_search_result/"


def _decade_part(age: Column, early_max: int, mid_max: int | None) -> Column:
    """``초반``/``중반``/``후반`` from the last digit of the age."""
    digit = age % 10
    if mid_max is None:
        return F.when(digit <= early_max, F.lit("초반")).otherwise(F.lit("후반"))
    return (F.when(digit <= early_max, F.lit("초반"))
            .when(digit <= mid_max, F.lit("중반"))
            .otherwise(F.lit("후반")))


def target_band(age: Column) -> Column:
    """Target age band: last digit 0-3 early, 4-6 mid, 7-9 late in the 20s and 30s."""
    twenties = F.concat(F.lit("20대 "), _decade_part(age, 3, 6))
    thirties = F.concat(F.lit("30대 "), _decade_part(age, 3, 6))
    return (F.when(age.isNull() | (age < 0), F.lit(UNKNOWN))
            .when(age < 20, F.lit("10대"))
            .when(age < 30, twenties)
            .when(age < 40, thirties)
            .otherwise(F.lit("40대 이상")))


def half_decade_band(age: Column) -> Column:
    """Half-decade band: last digit 0-4 early, 5-9 late in the 20s and 30s."""
    twenties = F.concat(F.lit("20대 "), _decade_part(age, 4, None))
    thirties = F.concat(F.lit("30대 "), _decade_part(age, 4, None))
    return (F.when(age.isNull() | (age < 0), F.lit(UNKNOWN))
            .when(age < 20, F.lit("10대"))
            .when(age < 30, twenties)
            .when(age < 40, thirties)
            .otherwise(F.lit("40대 이상")))


def decade(age: Column) -> Column:
    """Decade band: under 20, 20s, 30s, then forty and over."""
    return (F.when(age.isNull() | (age < 0), F.lit(UNKNOWN))
            .when(age < 20, F.lit("10대"))
            .when(age < 30, F.lit("20대"))
            .when(age < 40, F.lit("30대"))
            .otherwise(F.lit("40대 이상")))


def band_order(band: Column) -> Column:
    """1-based position of a target band in age order, NULL for others."""
    return F.array_position(F.array(*[F.lit(b) for b in TARGET_BANDS]), band).cast("int")


def price_band(price: Column) -> Column:
    """Price band of a price in won; NULL price is unknown."""
    expr = F.when(price.isNull(), F.lit(UNKNOWN))
    for label, bound in zip(PRICE_BANDS, PRICE_BAND_BOUNDS):
        expr = expr.when(price < bound, F.lit(label))
    return expr.otherwise(F.lit(PRICE_BANDS[-1]))


def price_band_order(band: Column) -> Column:
    """1-based position of a price band, cheapest first."""
    return F.array_position(F.array(*[F.lit(b) for b in PRICE_BANDS]), band).cast("int")


def hour_of_day(ts: Column) -> Column:
    """Two-digit wall-clock hour ``00``-``23``, pooled over all dates."""
    return F.format_string("%02d", F.hour(ts))


def all_hours() -> Column:
    """Array of the 24 hour labels, for densifying hourly tables."""
    return F.array(*[F.lit(f"{h:02d}") for h in range(24)])


def interest_tenths(event_name: Column) -> Column:
    """Interest weight of an event in tenths (exact integers), 0 for other names."""
    expr = None
    for name, tenths in INTEREST_WEIGHT_TENTHS.items():
        cond = event_name == F.lit(name)
        expr = F.when(cond, F.lit(tenths)) if expr is None else expr.when(cond, F.lit(tenths))
    return expr.otherwise(F.lit(0)).cast("long")


def is_weighted_event(event_name: Column) -> Column:
    """True for the three event names that carry interest."""
    return event_name.isin(*INTEREST_WEIGHT_TENTHS.keys())


def search_keyword(origin: Column) -> Column:
    """Keyword of a search-result origin, else NULL.

    The first 20 characters must match ``goods_search_result/`` ignoring ASCII
    case, with ``_`` matching any single character (the SQL LIKE rule). The
    keyword is the rest, unchanged and possibly empty.
    """
    pattern = "(?s)^" + "".join(
        "." if ch == "_" else (f"[{ch.lower()}{ch.upper()}]" if ch.isalpha() else ch)
        for ch in SEARCH_ORIGIN_PREFIX) + "$"
    width = len(SEARCH_ORIGIN_PREFIX)
    head = F.substring(origin, 1, width)
    matches = (F.length(origin) >= width) & head.rlike(pattern)
    return F.when(matches, F.substring(origin, width + 1, 1 << 30))
