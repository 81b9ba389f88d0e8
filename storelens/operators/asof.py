"""Exact backward as-of join that stays balanced under hot keys.

For every left row (an order) find the latest right row (a view) with the
same keys and a strictly earlier timestamp. Spark has no as-of join, and a
join-then-rank costs left x right rows for a busy key. Instead both sides are
unioned and a running maximum over the time order picks the match, which is
a single sort.

A single key may hold a large share of all rows, so the window is not
partitioned by the keys alone. Time is cut into buckets of ``bucket_hours``
and the window runs per (keys, bucket). The latest right row of all earlier
buckets is computed on a small aggregate (one row per key and bucket) and
injected at the head of each bucket as a carry row. The result is exact for
any bucket size; the bucket size only bounds the work of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Places of the filter that tells which keys the left side may have: 2 MB, whatever the input's size.
FILTER_BITS = 1 << 24
# Bits in one value of ``bitmap_construct_agg``.
MAP_BITS = 1 << 15

_SIDE_CARRY, _SIDE_LEFT, _SIDE_RIGHT = -1, 0, 1


def time_bucket(ts: Column, bucket_hours: int) -> Column:
    """Monotone integer bucket of a wall-clock timestamp, independent of time zone."""
    hours = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)
    return F.floor(hours / F.lit(bucket_hours)).cast("long")


def with_known_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose keys ``others`` lacks.

    A Bloom filter of fixed size is sent to all tasks, so rows stay where they
    are and a busy key isn't brought together. With very many keys it fills up
    and lets more rows through.
    """
    place = F.pmod(F.xxhash64(*[F.col(k).cast(others.schema[k].dataType) for k in keys]), F.lit(FILTER_BITS))
    maps = (others.select(place.alias("place")).groupBy(F.floor(F.col("place") / MAP_BITS).alias("__map"))
            .agg(F.bitmap_construct_agg(F.col("place") % MAP_BITS).alias("__bits")))
    at = place % MAP_BITS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), F.floor(place / MAP_BITS) == F.col("__map"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("__map", "__bits"))


def latest_earlier_match(left: DataFrame, right: DataFrame, keys: Sequence[str],
                         right_keys: Sequence[str], left_ts: str, right_ts: str,
                         payload: dict[str, Column], match_col: str = "match",
                         bucket_hours: int = 24) -> DataFrame:
    """Attach to each left row the latest strictly earlier right row with equal keys.

    ``payload`` maps output field names to right-side columns; the match is a
    struct ``match_col`` with field ``ts`` (the right timestamp) followed by
    the payload fields, NULL without a match. Among right rows tied on time
    the greatest payload wins (NULL lowest). Right rows with a NULL key never
    match, as with SQL equality. Every left row is kept, repeats included.
    """
    keys = list(keys)
    left_cols = left.columns
    bucket = "__bucket"
    rkey_cols = [F.col(rk).alias(k) for rk, k in zip(right_keys, keys)]
    match_type = F.struct(F.col(right_ts).alias("ts"),
                          *[c.alias(name) for name, c in payload.items()])

    rights = (right
              .where(F.lit(True) if not right_keys else
                     _all_not_null([F.col(rk) for rk in right_keys] + [F.col(right_ts)]))
              .select(*rkey_cols, F.col(right_ts).alias("__ts"), match_type.alias("__v"))
              .withColumn(bucket, time_bucket(F.col("__ts"), bucket_hours)))
    # Right rows whose keys no left row has can't match and need no sorting.
    rights = with_known_keys(rights, left, keys)
    lefts = (left
             .select(*[F.col(k) for k in keys], F.col(left_ts).alias("__ts"),
                     F.struct(*[F.col(c) for c in left_cols]).alias("__row"))
             .withColumn(bucket, time_bucket(F.col("__ts"), bucket_hours)))

    # Latest right row of every earlier bucket, only for buckets holding left rows.
    per_bucket = rights.groupBy(*keys, bucket).agg(F.max("__v").alias("__v"))
    wanted = lefts.select(*keys, bucket).where(_all_not_null([F.col(k) for k in keys])).distinct()
    prefix_frame = (Window.partitionBy(*keys).orderBy(bucket)
                    .rangeBetween(Window.unboundedPreceding, -1))
    carries = (per_bucket.withColumn("__is_left", F.lit(False))
               .unionByName(wanted.withColumn("__v", F.lit(None).cast(per_bucket.schema["__v"].dataType))
                            .withColumn("__is_left", F.lit(True)))
               .withColumn("__carry", F.max("__v").over(prefix_frame))
               .where(F.col("__is_left") & F.col("__carry").isNotNull())
               .select(*keys, bucket, F.lit(None).cast(rights.schema["__ts"].dataType).alias("__ts"),
                       F.lit(_SIDE_CARRY).alias("__side"), F.col("__carry").alias("__v"),
                       F.lit(None).cast(lefts.schema["__row"].dataType).alias("__row")))

    null_row = F.lit(None).cast(lefts.schema["__row"].dataType)
    null_v = F.lit(None).cast(rights.schema["__v"].dataType)
    unioned = (lefts.select(*keys, bucket, "__ts", F.lit(_SIDE_LEFT).alias("__side"),
                            null_v.alias("__v"), "__row")
               .unionByName(rights.select(*keys, bucket, "__ts", F.lit(_SIDE_RIGHT).alias("__side"),
                                          "__v", null_row.alias("__row")))
               .unionByName(carries))
    running = (Window.partitionBy(*keys, bucket)
               .orderBy(F.col("__ts").asc_nulls_first(), F.col("__side"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (unioned
            .withColumn(match_col, F.max("__v").over(running))
            .where(F.col("__side") == _SIDE_LEFT)
            .select(*[F.col("__row")[c].alias(c) for c in left_cols], F.col(match_col)))


def _all_not_null(cols: list[Column]) -> Column:
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond
