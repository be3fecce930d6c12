"""Reproducible row assignment: seeded splits that do not depend on partitioning.

A row's draw is a hash of its key and the seed, so a row gets the same
assignment on any cluster layout, after a retry of a lost task, and
whatever other rows are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESOLUTION = 1 << 30


def uniform_draw(key: str, seed: int) -> Column:
    """A value in [0, 1) determined by (key, seed) alone."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(RESOLUTION)) / float(RESOLUTION)


def train_test_split(df: DataFrame, key: str, seed: int, train_share: float = 0.7) -> DataFrame:
    """One row per distinct key with split 'train' (share ``train_share``) or 'test'."""
    keys = df.select(key).distinct()
    return keys.select(key, F.when(uniform_draw(key, seed) < train_share, "train").otherwise("test").alias("split"))


def random_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows, each equally likely: the n smallest seeded draws (a distributed top-k)."""
    draw = uniform_draw(key, seed)
    return df.withColumn("_draw", draw).orderBy("_draw", key).limit(n).drop("_draw")


def balanced_folds(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` 1..k: rows dealt round-robin in the order of a seeded 64-bit hash of the key.

    The position of each hash comes from the bucketed cumulative count, so no
    step orders the whole table in one task; fold sizes differ by at most one
    (apart from 64-bit hash collisions, which share a position).
    """
    from cohortkit.operators.ranks import cumulative_by_value

    hashed = df.withColumn("_h", F.xxhash64(F.col(key), F.lit(int(seed))))
    pos = cumulative_by_value(hashed, "_h").select("_h", "n_below")
    return (hashed.join(pos, "_h").withColumn("fold", (F.pmod(F.col("n_below"), F.lit(k)) + 1).cast("int"))
            .drop("_h", "n_below"))
