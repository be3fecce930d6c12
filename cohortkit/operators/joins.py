"""Join helpers: size-checked broadcast, cohort restriction, fan-in assembly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a join side that may be shipped to every task.  A side is only
# broadcast after its row count was checked against this bound; larger sides
# go through a shuffle join (sort-merge, with AQE splitting skewed keys).
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df``.

    The count is one cheap action on a small or already materialised side
    (a filtered reference table, a written stage table); the plan of the big
    side is untouched either way.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def restrict_to(events: DataFrame, keys: DataFrame, on: str | Sequence[str] = "patid",
                limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``events`` whose key occurs in ``keys`` (left semi join)."""
    cols = [on] if isinstance(on, str) else list(on)
    return events.join(checked_broadcast(keys.select(*cols).distinct(), limit), cols, "left_semi")


def attach(events: DataFrame, side: DataFrame, on: str | Sequence[str] = "patid",
           how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a per-key side table (e.g. the cohort's index date) to events."""
    cols = [on] if isinstance(on, str) else list(on)
    return events.join(checked_broadcast(side, limit), cols, how)


def assemble(base: DataFrame, features: Sequence[DataFrame], on: str = "patid",
             defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Left-join one-row-per-key feature tables onto ``base``.

    Feature tables must be unique on ``on`` (checked by the stage audits of
    the jobs that build them); ``defaults`` fills columns of base keys absent
    from a feature table.
    """
    out = base
    for f in features:
        out = out.join(f, on, "left")
    if defaults:
        out = out.fillna(dict(defaults))
    return out


def key_audit(df: DataFrame, key: str = "patid") -> dict:
    """Rows, non-null keys and distinct keys of one table (one aggregation)."""
    r = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(key).alias("n_key"),
               F.countDistinct(key).alias("n_distinct")).first()
    return {"n_rows": r["n_rows"], "n_key": r["n_key"], "n_distinct": r["n_distinct"],
            "ok": int(r["n_rows"] == r["n_key"] == r["n_distinct"])}
