"""Column expressions shared by the operators (dates, codes, measures)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_boundary_diff(start, end) -> Column:
    """Calendar-year difference: number of year boundaries between two dates.

    1950-12-31 -> 2020-01-01 gives 70 (not the 69 elapsed whole years).
    """
    return F.year(col(end)) - F.year(col(start))


def days_between(start, end) -> Column:
    """``end - start`` in days (dates; timestamps are cast to date first)."""
    return F.datediff(col(end).cast("date"), col(start).cast("date"))


def age_years(birth, at) -> Column:
    """Age as days / 365.25 (double)."""
    return days_between(birth, at) / F.lit(DAYS_PER_YEAR)


def code_in(c, codes: Iterable[str]) -> Column:
    """Exact, case-sensitive code membership (NULL never matches)."""
    return col(c).isin(list(codes))


def code_family(c, prefixes: Sequence[str]) -> Column:
    """Code starts with any prefix (raw text; case and leading spaces matter).

    An OR of ``startswith`` predicates: Catalyst keeps it JVM-side and pushes
    the ``StringStartsWith`` filters to the Parquet reader.
    """
    expr = F.lit(False)
    for p in prefixes:
        expr = expr | col(c).startswith(p)
    return expr & col(c).isNotNull()


def bmi_from(wt, ht) -> Column:
    """BMI from pounds and inches: wt / ht^2 * 703; NULL when ht is 0 or missing."""
    return F.try_divide(col(wt), col(ht) * col(ht)) * F.lit(703.0)


def strip_spaces_and_marks(c, mark: str = "###") -> Column:
    """Trim leading/trailing blanks (only ' ') and delete every ``mark``."""
    return F.replace(F.btrim(col(c), F.lit(" ")), F.lit(mark), F.lit(""))


def flag(cond: Column) -> Column:
    """0/1 integer indicator; NULL conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def bin_by_thresholds(c, cuts: Sequence[float], labels: Sequence[str], null_label: str | None = None) -> Column:
    """Left-closed bins: value < cuts[0] -> labels[0], ..., else labels[-1].

    ``null_label`` names the bin of a NULL value (NULL when not given).
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cut points")
    expr = None
    for cut, lab in zip(cuts, labels):
        cond = col(c) < F.lit(cut)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    expr = expr.when(col(c).isNotNull(), F.lit(labels[-1]))
    if null_label is not None:
        expr = expr.otherwise(F.lit(null_label))
    return expr


def round_half_away(c, digits: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round``; DuckDB's as well)."""
    return F.round(col(c), digits)
