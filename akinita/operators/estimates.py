"""Price estimates from comparable ads.

The logarithm of the price per square metre is averaged over ever narrower groups of ads:
all, those of the same transaction, then also of the same type, place and so on. Each average is
drawn towards the wider group's by as many imagined ads as ``PRIOR`` says, so small groups decide
little. An ad's own value is taken out of every sum, so no ad is estimated from itself.

Groups are aggregates of a few numbers, joined back to the ads; no group is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR = 4
LEVELS = [
    ["transaction"],
    ["transaction", "type"],
    ["transaction", "location"],
    ["transaction", "location", "type"],
    ["transaction", "location", "type", "condition"],
]


def without_own(ads: DataFrame, keys: list[str], value: str, out: str, wider: F.Column) -> DataFrame:
    """``ads`` with ``out``: the mean of ``value`` over the other ads that agree in ``keys``,
    drawn towards ``wider``. NULL keys are a value of their own."""
    own, counted = F.coalesce(value, F.lit(0.0)), F.col(value).isNotNull().cast("int")
    if not keys:
        total, n = ads.agg(F.coalesce(F.sum(value), F.lit(0.0)), F.count(value)).first()
        return ads.withColumn(out, (F.lit(total) - own + PRIOR * wider) / (F.lit(n) - counted + PRIOR))
    names = {k: f"_{k}" for k in keys}
    sums = ads.groupBy(*(F.col(k).alias(name) for k, name in names.items())).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("_sum"), F.count(value).alias("_n"))
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()]
    mean = (F.col("_sum") - own + PRIOR * wider) / (F.col("_n") - counted + PRIOR)
    return ads.join(sums, same).withColumn(out, mean).drop("_sum", "_n", *names.values())


def price_estimates(ads: DataFrame) -> DataFrame:
    """``(seq, code, transaction, area, price, estimate)`` for cleaned ads, one row each.

    Ads without a positive price teach nothing but are estimated. An ad without a positive area
    gets the usual price of its transaction; without any other priced ad the estimate is 1."""
    known = F.col("price") > 0
    sized = F.coalesce(F.col("area") > 0, F.lit(False))
    keys = sorted({k for level in LEVELS for k in level})
    rows = ads.select("seq", "code", "area", "price", *keys,
                      F.when(known & sized, F.ln(F.col("price") / F.col("area"))).alias("unit"),
                      F.when(known, F.ln("price")).alias("whole"))
    rows = without_own(rows, [], "unit", "_unit", F.lit(0.0))
    for level in LEVELS:
        rows = without_own(rows, level, "unit", "_unit", F.col("_unit"))
    rows = without_own(rows, [], "whole", "_whole", F.lit(0.0))
    rows = without_own(rows, ["transaction"], "whole", "_whole", F.col("_whole"))
    estimate = F.when(sized, F.col("area") * F.exp("_unit")).otherwise(F.exp("_whole"))
    return rows.select("seq", "code", "transaction", "area", "price", estimate.alias("estimate"))
