"""Association measures and hypothesis tests.

Spark computes the sufficient statistics -- moments, co-moments, per-group
counts, rank sums, cumulative distribution values, 2x2 cells -- and only
those few numbers reach the driver, where the statistic, degrees of freedom
and p-value are closed-form.  Each test returns a one-row (or per-group)
DataFrame built from those numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dist import chi2_sf, kolmogorov_sf, nan_to_none, norm_sf, t_ppf, t_sf, t_two_sided
from cohortkit.operators.describe import anova_from_groups, chisq_from_cells
from cohortkit.operators.joins import checked_broadcast
from cohortkit.operators.ranks import average_ranks, cumulative_by_value, with_average_rank

Z975 = 1.959964


def _rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(nan_to_none(v) if isinstance(v, float) else v for v in r) for r in rows],
                                 schema)


def _pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()


def _corr_test(r, n):
    """t statistic, df and two-sided p of a correlation coefficient."""
    if r is None or n is None or n < 3 or abs(r) >= 1:
        return None, (n - 2 if n else None), None
    t = r * math.sqrt((n - 2) / (1 - r * r))
    return t, n - 2, t_two_sided(t, n - 2)


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    s = _pairs(df, x, y).agg(F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("r")).first()
    n, r = s["n"], s["r"]
    r = None if r is None or (isinstance(r, float) and math.isnan(r)) else r
    t, dof, p = _corr_test(r, n)
    lo = hi = None
    if r is not None and n >= 4 and abs(r) < 1:
        z = math.atanh(r)
        lo, hi = math.tanh(z - Z975 / math.sqrt(n - 3)), math.tanh(z + Z975 / math.sqrt(n - 3))
    if n is not None and n < 4:
        t = p = None
    return _rows(df.sparkSession, [(n, r, t, float(dof) if dof is not None and t is not None else None, p, lo, hi)],
                 "n bigint, r double, t double, df double, p double, ci_lo double, ci_hi double")


def spearman_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation of average ranks (ranks computed by bucketed cumulative counts)."""
    pairs = _pairs(df, x, y)
    ranked = with_average_rank(with_average_rank(pairs, "x", "rx"), "y", "ry")
    s = ranked.agg(F.count(F.lit(1)).alias("n"), F.corr("rx", "ry").alias("rho")).first()
    n, rho = s["n"], s["rho"]
    rho = None if rho is None or math.isnan(rho) else rho
    t, _, p = _corr_test(rho, n)
    return _rows(df.sparkSession, [(n, rho, t, p)], "n bigint, rho double, t double, p double")


def welch_test(df: DataFrame, value: str, group: str, g1: str, g2: str) -> DataFrame:
    """Welch two-sample t test of ``value`` between groups g1 and g2 (text labels)."""
    s = {r["g"]: r for r in (df.select(F.col(group).cast("string").alias("g"), F.col(value).cast("double").alias("v"))
                             .filter(F.col("g").isin(g1, g2) & F.col("v").isNotNull())
                             .groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"),
                                               F.var_samp("v").alias("var")).collect())}
    a, b = s.get(g1), s.get(g2)
    res = [None] * 8
    if a is not None and b is not None:
        m1, m2 = a["m"], b["m"]
        res[0], res[1] = m1, m2
        if a["n"] >= 2 and b["n"] >= 2:
            se2 = a["var"] / a["n"] + b["var"] / b["n"]
            if se2 > 0:
                t = (m1 - m2) / math.sqrt(se2)
                dof = se2 ** 2 / ((a["var"] / a["n"]) ** 2 / (a["n"] - 1) + (b["var"] / b["n"]) ** 2 / (b["n"] - 1))
                q = t_ppf(0.975, dof)
                res[2:] = [t, dof, t_two_sided(t, dof), t_sf(t, dof),
                           (m1 - m2) - q * math.sqrt(se2), (m1 - m2) + q * math.sqrt(se2)]
    return _rows(df.sparkSession, [tuple(res)],
                 "mean_f double, mean_m double, t double, df double, p_two double, p_greater double, "
                 "ci_lo double, ci_hi double")


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    rows = (df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
            .filter(F.col("g").isNotNull() & F.col("v").isNotNull())
            .groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.var_samp("v").alias("var"))
            .collect())
    res = anova_from_groups([(r["n"], r["m"], r["var"] if r["var"] is not None else 0.0) for r in rows])
    schema = "source string, df bigint, ss double, ms double, f double, p double"
    if res is None:
        return _rows(df.sparkSession, [], schema)
    msw = res["ssw"] / res["df2"] if res["df2"] > 0 else None
    return _rows(df.sparkSession, [
        ("group", res["df1"], res["ssb"], res["ssb"] / res["df1"], res["f"], res["p"]),
        ("residual", res["df2"], res["ssw"], msw, None, None)], schema)


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    src = (df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
           .filter(F.col("g").isNotNull() & F.col("v").isNotNull()))
    ranks = average_ranks(src, "v", "rank")
    ties = ranks.agg(F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("tie"), F.sum("t").alias("N")).first()
    groups = (src.join(checked_broadcast(ranks.select("v", "rank")), "v")
              .groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("R")).collect())
    big_n = ties["N"] or 0
    k = len(groups)
    h = p = None
    if big_n > 1 and k >= 2:
        h0 = 12.0 / (big_n * (big_n + 1)) * sum(r["R"] ** 2 / r["n"] for r in groups) - 3 * (big_n + 1)
        denom = 1 - (ties["tie"] or 0) / (big_n ** 3 - big_n)
        if denom > 0:
            h = h0 / denom
            p = chi2_sf(h, k - 1)
    return _rows(df.sparkSession, [(h, k - 1 if k else None, p)], "h double, df bigint, p double")


def ks_two_sample(df: DataFrame, x: str, y: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov D and asymptotic p of two columns' non-null values."""
    a = df.select(F.col(x).cast("double").alias("v")).filter(F.col("v").isNotNull()) \
        .select("v", F.lit(1).alias("c1"), F.lit(0).alias("c2"))
    b = df.select(F.col(y).cast("double").alias("v")).filter(F.col("v").isNotNull()) \
        .select("v", F.lit(0).alias("c1"), F.lit(1).alias("c2"))
    cum = cumulative_by_value(a.unionByName(b), "v", ["c1", "c2"])
    tot = cum.agg(F.sum("c1").alias("n"), F.sum("c2").alias("m")).first()
    n, m = tot["n"] or 0, tot["m"] or 0
    d = p = None
    if n > 0 and m > 0:
        f1 = (F.col("c1") + F.col("c1_below")) / F.lit(float(n))
        f2 = (F.col("c2") + F.col("c2_below")) / F.lit(float(m))
        d = cum.agg(F.max(F.abs(f1 - f2))).first()[0]
        p = kolmogorov_sf(math.sqrt(n * m / (n + m)) * d)
    return _rows(df.sparkSession, [(n, m, d, p)], "n bigint, m bigint, d double, p double")


def cells_of(df: DataFrame, row: str, col: str) -> dict:
    """{(row level, col level): n} for two columns (text), NULLs dropped."""
    return {(r[0], r[1]): r[2] for r in
            (df.select(F.col(row).cast("string").alias("a"), F.col(col).cast("string").alias("b")).dropna()
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).collect())}


def chisq_test(df: DataFrame, row: str, col: str) -> DataFrame:
    chi2, dof, p, chi2y, py = chisq_from_cells(cells_of(df, row, col))
    return _rows(df.sparkSession, [(chi2, dof, p, chi2y, py)],
                 "chi2 double, df bigint, p double, chi2_yates double, p_yates double")


# --- 2x2 exact methods ----------------------------------------------------

def _nchg_pmf(support, m1, m0, t, psi):
    """Noncentral hypergeometric probabilities of X (exposed count in row 2)."""
    logs = [math.lgamma(m1 + 1) - math.lgamma(x + 1) - math.lgamma(m1 - x + 1)
            + math.lgamma(m0 + 1) - math.lgamma(t - x + 1) - math.lgamma(m0 - t + x + 1) for x in support]
    lp = math.log(psi) if psi > 0 else -math.inf
    w = [lg + x * lp if psi > 0 else (0.0 if x == support[0] else -math.inf) for lg, x in zip(logs, support)]
    top = max(w)
    e = [math.exp(v - top) for v in w]
    s = sum(e)
    return [v / s for v in e]


def _midp_lower(support, probs, a):
    return sum(p for x, p in zip(support, probs) if x < a) + 0.5 * sum(p for x, p in zip(support, probs) if x == a)


def _solve_psi(support, m1, m0, t, a, target):
    """psi with P(X < a) + P(X = a)/2 = target (decreasing in psi); 0 / inf at the edges."""
    def f(lpsi):
        return _midp_lower(support, _nchg_pmf(support, m1, m0, t, math.exp(lpsi)), a) - target
    lo, hi = -50.0, 50.0
    if f(lo) < 0:
        return 0.0
    if f(hi) > 0:
        return math.inf
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if f(mid) > 0:
            lo = mid
        else:
            hi = mid
    return math.exp(0.5 * (lo + hi))


def odds_ratio_exact(a: int, b: int, c: int, d: int) -> dict:
    """Exact 2x2 odds-ratio statistics for cells a b / c d (rows: reference first).

    The conditional count is d (row 2, column 2); estimates are median
    unbiased (mid-p), limits solve the mid-p equation at 0.975 / 0.025.
    """
    m0, m1 = a + b, c + d          # row totals (reference row, compared row)
    t = b + d                      # column-2 total
    support = list(range(max(0, t - m0), min(m1, t) + 1))
    out = {"or_midp": None, "lo": None, "hi": None, "or_wald": None, "p_midp": None, "p_fisher": None}
    if b * c > 0:
        out["or_wald"] = (a * d) / (b * c)
    elif a * d > 0:
        out["or_wald"] = math.inf
    if m0 == 0 or m1 == 0 or t == 0 or t == m0 + m1:
        return out
    x = d
    out["or_midp"] = _solve_psi(support, m1, m0, t, x, 0.5)
    out["lo"] = _solve_psi(support, m1, m0, t, x, 0.975)
    out["hi"] = _solve_psi(support, m1, m0, t, x, 0.025)
    null = _nchg_pmf(support, m1, m0, t, 1.0)
    lower = _midp_lower(support, null, x)
    upper = sum(p for s, p in zip(support, null) if s > x) + 0.5 * sum(p for s, p in zip(support, null) if s == x)
    out["p_midp"] = min(1.0, 2 * min(lower, upper))
    px = null[support.index(x)]
    out["p_fisher"] = min(1.0, sum(p for p in null if p <= px * (1 + 1e-7)))
    return out


def two_by_two(df: DataFrame, row: str, col: str, row_levels: Sequence[str], col_levels: Sequence[str]):
    cells = cells_of(df, row, col)
    (r0, r1), (c0, c1) = row_levels, col_levels
    return (cells.get((r0, c0), 0), cells.get((r0, c1), 0), cells.get((r1, c0), 0), cells.get((r1, c1), 0)), cells


def odds_ratio_test(df: DataFrame, row: str, col: str, row_levels=("F", "M"), col_levels=("0", "1")) -> DataFrame:
    (a, b, c, d), _ = two_by_two(df, row, col, row_levels, col_levels)
    o = odds_ratio_exact(a, b, c, d)
    return _rows(df.sparkSession, [(o["or_midp"], o["lo"], o["hi"], o["or_wald"], o["p_midp"], o["p_fisher"])],
                 "or_midp double, lo double, hi double, or_wald double, p_midp double, p_fisher double")


def association_strength(df: DataFrame, row: str, col: str, row_levels=("F", "M"), col_levels=("0", "1")) -> DataFrame:
    (a, b, c, d), cells = two_by_two(df, row, col, row_levels, col_levels)
    margins = [(a + b), (c + d), (a + c), (b + d)]
    phi = None if 0 in margins else (a * d - b * c) / math.sqrt(math.prod(margins))
    chi2, _, _, _, _ = chisq_from_cells(cells)
    rows_ = {r for r, _ in cells}
    cols_ = {c_ for _, c_ in cells}
    n = sum(cells.values())
    v = None
    if chi2 is not None and n > 0 and min(len(rows_), len(cols_)) > 1:
        v = math.sqrt(chi2 / (n * (min(len(rows_), len(cols_)) - 1)))
    return _rows(df.sparkSession, [(phi, v)], "phi double, cramers_v double")


def normal_two_sided(z: float) -> float:
    return min(1.0, 2 * norm_sf(abs(z)))


# --- Kendall tau-b -----------------------------------------------------------

def _within_bucket_s(pdf):
    """Kendall S over the cells of one x-bucket (Fenwick tree over y ranks)."""
    import numpy as np
    import pandas as pd

    if pdf.empty:
        return pd.DataFrame({"bucket": [], "s": []})
    pdf = pdf.sort_values(["x", "y"])
    ys = np.unique(pdf["y"].to_numpy())
    ranks = np.searchsorted(ys, pdf["y"].to_numpy()) + 1
    tree = [0.0] * (len(ys) + 1)

    def add(i, v):
        while i < len(tree):
            tree[i] += v
            i += i & (-i)

    def prefix(i):
        out = 0.0
        while i > 0:
            out += tree[i]
            i -= i & (-i)
        return out

    xs = pdf["x"].to_numpy()
    cs = pdf["c"].to_numpy().astype(float)
    s = 0.0
    inserted = 0.0
    start = 0
    n = len(xs)
    while start < n:
        end = start
        while end < n and xs[end] == xs[start]:
            end += 1
        for k in range(start, end):
            below = prefix(ranks[k] - 1)
            above = inserted - prefix(ranks[k])
            s += cs[k] * (below - above)
        for k in range(start, end):
            add(ranks[k], cs[k])
            inserted += cs[k]
        start = end
    return pd.DataFrame({"bucket": [int(pdf["bucket"].iloc[0])], "s": [s]})


def kendall_s(pairs: DataFrame, buckets: int = 32) -> float:
    """Kendall's S = C - D of the (x, y) rows of ``pairs``.

    Rows are reduced to distinct (x, y) cells.  x is split into contiguous
    buckets; pairs inside a bucket are counted per bucket (Fenwick tree in
    ``applyInPandas``), pairs across buckets from the y-histogram of all
    earlier buckets: each bucket's histogram is copied forward to the later
    buckets (a fan-out bounded by ``buckets``) and compared by a cumulative
    sum over y within each bucket.
    """
    cells = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("c"))
    xs = cells.select("x").distinct()
    qs = xs.approxQuantile("x", [i / buckets for i in range(1, buckets)], 0.001) if buckets > 1 else []
    bounds = sorted({float(q) for q in qs})
    arr = F.array(*[F.lit(b) for b in bounds]) if bounds else None
    bucket = F.size(F.filter(arr, lambda b: b < F.col("x"))) if bounds else F.lit(0)
    cells = cells.withColumn("bucket", bucket.cast("int"))
    nb = len(bounds) + 1
    within = (cells.groupBy("bucket")
              .applyInPandas(_within_bucket_s, "bucket int, s double")
              .agg(F.sum("s")).first()[0] or 0.0)
    hist = cells.groupBy("bucket", "y").agg(F.sum("c").alias("c"))
    earlier = (hist.select(F.explode(F.sequence(F.col("bucket") + 1, F.lit(nb))).alias("t"), "y", "c")
               .filter(F.col("t") < nb)
               .groupBy("t", "y").agg(F.sum("c").alias("e")))
    here = hist.select(F.col("bucket").alias("t"), "y", "c")
    u = (earlier.join(here, ["t", "y"], "full").fillna(0.0, subset=["e", "c"]))
    w = Window.partitionBy("t").orderBy("y")
    lower = F.coalesce(F.sum("e").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("e").over(Window.partitionBy("t"))
    cross = (u.select("c", lower.alias("lo"), (total - lower - F.col("e")).alias("hi"))
             .agg(F.sum(F.col("c") * (F.col("lo") - F.col("hi")))).first()[0] or 0.0)
    return float(within + cross)


def kendall_tau(df: DataFrame, x: str, y: str) -> DataFrame:
    """Kendall tau-b with the tie-corrected normal test."""
    pairs = _pairs(df, x, y)
    n = pairs.count()
    schema = "n bigint, tau_b double, z double, p double"
    if n < 2:
        return _rows(df.sparkSession, [(n, None, None, None)], schema)
    s = kendall_s(pairs)

    def tie_sums(col):
        t = pairs.groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("t"))
        r = t.agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("n1"),
                  F.sum(F.col("t") * (F.col("t") - 1) * (2 * F.col("t") + 5)).alias("v"),
                  F.sum(F.col("t") * (F.col("t") - 1)).alias("a"),
                  F.sum(F.col("t") * (F.col("t") - 1) * (F.col("t") - 2)).alias("b")).first()
        return r["n1"] or 0.0, r["v"] or 0.0, r["a"] or 0.0, r["b"] or 0.0

    n1, vt, a1, b1 = tie_sums("x")
    n2, vu, a2, b2 = tie_sums("y")
    n0 = n * (n - 1) / 2.0
    tau = None
    denom = (n0 - n1) * (n0 - n2)
    if denom > 0:
        tau = s / math.sqrt(denom)
    v0 = n * (n - 1) * (2 * n + 5)
    v = (v0 - vt - vu) / 18.0 + a1 * a2 / (2.0 * n * (n - 1))
    if n > 2:
        v += b1 * b2 / (9.0 * n * (n - 1) * (n - 2))
    z = s / math.sqrt(v) if v > 0 else None
    p = normal_two_sided(z) if z is not None else None
    return _rows(df.sparkSession, [(n, tau, z, p)], schema)
