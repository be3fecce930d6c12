"""Fill missing values from the most similar complete rows by Gower distance.

Rows that agree in all compared variables have equal distances, so distinct
profiles are compared instead of rows.  Donors lie in bins along one numeric
variable.  A search starts in the recipient's own bin and widens until the
k-th best donor is closer than any bin not yet seen, so it is exact without
comparing every pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import cut_lineage

NO_BIN = -1
MAX_BINS = 1024
# Distances closer than this count as equal, so that rounding breaks no tie.
TIE_DIGITS = 12


def _distance(observed: Sequence[str], ranges: dict[str, float]) -> Column:
    """Mean difference over the variables that the donor (``d_``) has too; the recipient has all of them."""
    total, n = F.lit(0.0), F.lit(0)
    for c in observed:
        other, own = F.col(f"d_{c}"), F.col(c)
        if c in ranges:
            part = F.abs(own - other) / ranges[c] if ranges[c] else F.lit(0.0)
        else:
            part = F.when(own == other, 0.0).otherwise(1.0)
        total = total + F.when(other.isNotNull(), part).otherwise(0.0)
        n = n + other.isNotNull().cast("int")
    return F.when(n > 0, F.round(total / n, TIE_DIGITS))


def _closest(rows: DataFrame, by: Sequence[str], order: Sequence[str], k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("_place", place).filter(F.col("_place") <= k).drop("_place")


def nearest_donors(asked: DataFrame, donors: DataFrame, observed: Sequence[str], ranges: dict[str, float], lows: dict[str, float], k: int) -> DataFrame:
    """(profile, distance, donor, x): the ``k`` nearest donors of each asked profile, ties to the smaller donor.

    ``asked`` has profile and the ``observed`` variables without nulls,
    ``donors`` donor, x and the same variables with nulls.
    """
    names = [f"d_{c}" for c in observed]
    held = _closest(donors.select("donor", "x", *[F.col(c).alias(n) for c, n in zip(observed, names)]), names, ["donor"], k)
    axis = next((c for c in observed if ranges.get(c)), None)
    held = cut_lineage(held)
    bins = min(MAX_BINS, int(held.count() ** 0.5) + 1) if axis else 1

    def place(c: str) -> Column:
        return (F.col(c) - lows[axis]) / ranges[axis] * bins

    def bin_of(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.least(F.floor(place(c)), F.lit(bins - 1)).cast("int"))

    held = held.withColumn("bin", F.coalesce(bin_of(f"d_{axis}"), F.lit(NO_BIN)) if axis else F.lit(0))
    open_ = cut_lineage(asked.select("profile", *observed, (bin_of(axis) if axis else F.lit(0)).alias("own")))
    best, done, seen, reach = None, [], -1, 0
    while True:
        # The bins newly in reach; donors without the axis variable are met in the first round.
        offsets = [o for o in range(-reach, reach + 1) if abs(o) > seen]
        wanted = F.filter(F.array(*[F.col("own") + o for o in offsets]), lambda b: (b >= 0) & (b < bins))
        if seen < 0:
            wanted = F.concat(wanted, F.array(F.lit(NO_BIN)))
        met = (open_.withColumn("bin", F.explode(wanted)).join(held, "bin")
               .select("profile", _distance(observed, ranges).alias("distance"), "donor", "x").filter("distance is not null"))
        best = cut_lineage(_closest(met if best is None else met.unionByName(best), ["profile"], ["distance", "donor"], k))
        if reach >= bins - 1:
            return reduce(DataFrame.unionByName, [*done, best])
        gap = F.least(F.when(F.col("own") + reach < bins - 1, F.col("own") + reach + 1 - place(axis)).otherwise(F.lit(float("inf"))),
                      F.when(F.col("own") - reach > 0, place(axis) - (F.col("own") - reach)).otherwise(F.lit(float("inf"))))
        bound = gap / bins / len(observed) - 10.0 ** -(TIE_DIGITS - 2)
        found = best.groupBy("profile").agg(F.count("*").alias("n"), F.max("distance").alias("last"))
        state = open_.join(found, "profile", "left").withColumn("closed", F.coalesce((F.col("n") >= k) & (F.col("last") < bound), F.lit(False)))
        state = cut_lineage(state)
        done.append(best.join(state.filter("closed").select("profile"), "profile"))
        open_ = state.filter("not closed").select(*open_.columns)
        best = best.join(open_.select("profile"), "profile", "left_semi")
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, done)
        seen, reach = reach, min(2 * reach + 1, bins - 1)


def knn_impute(df: DataFrame, value: str, key: str, numeric: Sequence[str], categorical: Sequence[str], k: int = 5) -> DataFrame:
    """Fill nulls of ``value`` with the median of the ``k`` nearest rows that have one.

    The distance is the mean, over variables that both rows have, of the
    difference by the variable's range, or of 0 and 1 for equal and unequal
    categories.  Ties take the smaller key.  Rows that share no variable with
    any donor stay null.  Returns key, ``<value>_imputed`` and imputed.
    """
    rows = cut_lineage(df.select(F.col(key).alias("donor"), F.col(value).cast("double").alias("x"),
                                 *[F.col(c).cast("double").alias(c) for c in numeric], *[F.col(c).cast("string").alias(c) for c in categorical]))
    ends = rows.agg(*[f(c).alias(f"{e}_{c}") for c in numeric for e, f in (("low", F.min), ("high", F.max))]).first()
    lows = {c: ends[f"low_{c}"] for c in numeric}
    ranges = {c: float(ends[f"high_{c}"] - ends[f"low_{c}"]) if lows[c] is not None else 0.0 for c in numeric}
    donors, missing = rows.filter("x is not null"), rows.filter("x is null")
    variables = [*numeric, *categorical]
    patterns = missing.select(*[F.col(c).isNotNull().alias(c) for c in variables]).distinct().collect()
    filled = [donors.select("donor", "x", F.lit(0).alias("imputed"))]
    for pattern in patterns:
        observed = [c for c in variables if pattern[c]]
        part = missing
        for c in variables:
            part = part.filter(F.col(c).isNotNull() if pattern[c] else F.col(c).isNull())
        if not observed:
            filled.append(part.select("donor", "x", F.lit(0).alias("imputed")))
            continue
        asked = cut_lineage(part.select(*observed).distinct().withColumn("profile", F.monotonically_increasing_id()))
        near = nearest_donors(asked, donors, observed, ranges, lows, k).groupBy("profile").agg(F.percentile("x", F.lit(0.5)).alias("median"))
        middle = asked.join(near, "profile", "left").drop("profile")
        filled.append(part.join(middle, observed).select("donor", F.col("median").alias("x"), F.col("median").isNotNull().cast("int").alias("imputed")))
    out = reduce(DataFrame.unionByName, filled)
    return out.select(F.col("donor").alias(key), F.col("x").alias(f"{value}_imputed"), "imputed")


def imputation_summary(methods: dict[str, DataFrame], value: str) -> DataFrame:
    """(method, n, n_imputed, mean, sd, median) of completed columns; each input has ``value`` and imputed."""
    stacked = reduce(DataFrame.unionByName, [d.select(F.lit(m).alias("method"), F.col(value).cast("double").alias("x"), "imputed") for m, d in methods.items()])
    return (stacked.groupBy("method").agg(F.count("x").alias("n"), F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("imputed"))), F.lit(0)).cast("long").alias("n_imputed"),
                                          F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"), F.percentile("x", F.lit(0.5)).alias("median")))
