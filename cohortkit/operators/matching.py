"""Full matching of two arms on a score.

Patients are matched along the sorted scores: each one is tied to the nearest
patient of the other arm, and whoever hangs together forms a subclass.  On a
line such ties never cross, so a subclass is a stretch of scores and is found
from each score's neighbours alone, without comparing patients in pairs.
Patients with equal scores are always together, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import checked_broadcast
from cohortkit.operators.ranks import cumulative_by_value, with_nearest_marked
from cohortkit.session import cut_lineage


def score_subclasses(scores: DataFrame, score: str, treat: str) -> DataFrame:
    """(score, subclass, n_treated, n_control): every distinct score with its subclass and that subclass's arms.

    Numbers count up from 1 along the scores.  Equal distances tie to the smaller score.
    """
    cells = cut_lineage(scores.groupBy(F.col(score).cast("double").alias("score"))
                        .agg(F.sum(F.col(treat).cast("long")).alias("t"), F.sum(1 - F.col(treat).cast("long")).alias("c")))
    near = with_nearest_marked(cells.select("*", (F.col("t") > 0).alias("treated"), (F.col("c") > 0).alias("control"), F.lit(True).alias("any")),
                               "score", ["treated", "control", "any"])
    below, above = (F.when(F.col("t") == 0, F.col(f"treated_{s}")).otherwise(F.col(f"control_{s}")) for s in ("before", "after"))
    left = F.col("score") - below
    right = above - F.col("score")
    # -1 ties to a smaller score, 1 to a larger one, 0 has both arms itself.
    side = (F.when((F.col("t") > 0) & (F.col("c") > 0), 0).when(left.isNull() & right.isNull(), 0)
            .when(right.isNull() | (left <= right), -1).otherwise(1))
    tied = cut_lineage(near.select("score", "t", "c", side.alias("side"), F.col("any_before").alias("before")))
    previous = tied.select(F.col("score").alias("before"), F.col("side").alias("side_before"))
    # A subclass starts where neither neighbour reaches over the gap.
    starts = tied.join(previous, "before", "left").select(
        "score", "t", "c", F.when((F.col("side") == -1) | (F.coalesce("side_before", F.lit(0)) == 1), 0).otherwise(1).cast("long").alias("start"))
    numbered = cut_lineage(cumulative_by_value(starts, "score", ["start", "t", "c"])
                           .select("score", (F.col("start_below") + F.col("start")).alias("subclass"), "t", "c"))
    sizes = numbered.groupBy("subclass").agg(F.sum("t").alias("n_treated"), F.sum("c").alias("n_control"))
    return numbered.select("score", "subclass").join(sizes, "subclass")


def full_match(scores: DataFrame, key: str = "patid", treat: str = "treat", score: str = "ps") -> DataFrame:
    """Every patient with its subclass and matching weight.

    Treated patients weigh 1.  Controls of a subclass share the weight of its
    treated, scaled so that all controls add up to their number.  If an arm is
    empty nobody can be matched, and subclass and weight are null.  Rows
    without a score or arm are left out.
    """
    known = cut_lineage(scores.filter(F.col(score).isNotNull() & F.col(treat).isNotNull())
                        .select(key, F.col(treat).cast("int").alias(treat), F.col(score).cast("double").alias(score)))
    arms = known.agg(F.sum(F.col(treat).cast("long")).alias("t"), F.sum(1 - F.col(treat).cast("long")).alias("c")).first()
    if not arms["t"] or not arms["c"]:
        nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("subclass", "long"), ("n_treated", "long"), ("n_control", "long"), ("weight", "double"))]
        return known.select("*", *nothing)
    cells = score_subclasses(known, score, treat).withColumnRenamed("score", score)
    weight = F.when(F.col(treat) == 1, 1.0).otherwise(F.col("n_treated") / F.col("n_control") * (arms["c"] / arms["t"]))
    return known.join(checked_broadcast(cells), score).select(key, treat, score, "subclass", "n_treated", "n_control", weight.alias("weight"))
