"""Exact, seeded, order-independent 8:1:1 split without a global sort.

Every record gets a pseudo-random position from a hash of (seed, id). The
global rank of a position is found without funnelling all rows through one
task: positions are grouped into hash buckets, bucket sizes are counted,
running offsets are computed on the small bucket table, and rows are ranked
within their bucket. Rank + offset is the global rank, and the first
floor(0.8 n) ranks are train, the next floor(0.1 n) valid, the rest test.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_split(records: DataFrame, id_col: str = "item_id", seed: int = 42,
                fractions: tuple[float, float] = (0.8, 0.1),
                names: tuple[str, str, str] = ("train", "valid", "test"),
                buckets: int = 1024) -> DataFrame:
    """Add ``split`` to ``records``: exact sizes, a function of the seed and the ids only."""
    keyed = (records
             .withColumn("__bucket", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(buckets)))
             .withColumn("__h", F.xxhash64(F.lit(seed + 1), F.col(id_col))))
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    offsets = (sizes
               .withColumn("__offset", F.sum("__size").over(
                   Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("__total", F.sum("__size").over(Window.partitionBy()))
               .select("__bucket", F.coalesce("__offset", F.lit(0)).alias("__offset"), "__total"))
    ranked = (keyed.withColumn("__rn", F.row_number().over(
        Window.partitionBy("__bucket").orderBy("__h", id_col)))
        .join(F.broadcast(offsets), "__bucket"))
    rank = F.col("__offset") + F.col("__rn")
    n_train = _floor_share(F.col("__total"), fractions[0])
    n_valid = _floor_share(F.col("__total"), fractions[1])
    split = (F.when(rank <= n_train, F.lit(names[0]))
             .when(rank <= n_train + n_valid, F.lit(names[1]))
             .otherwise(F.lit(names[2])))
    return ranked.withColumn("split", split).drop("__bucket", "__h", "__rn", "__offset", "__total")


def _floor_share(total: Column, fraction: float) -> Column:
    """``floor(total * fraction)`` in exact integer arithmetic."""
    f = Fraction(str(fraction))
    return F.call_function("div", total * f.numerator, F.lit(f.denominator))
