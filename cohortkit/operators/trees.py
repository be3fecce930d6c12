"""Classification trees and forests, and how much their predictors matter.

Spark ML's trainer grows the trees: each level is one pass over the rows that
sums labels per feature bin, so rows never leave the executors.  Rows with a
null in the label or a predictor take no part, as in the regression models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import checked_broadcast
from cohortkit.operators.ranks import cumulative_by_value
from cohortkit.session import cut_lineage

SEED = 42
# Scores lie in [0, 1]; each group's are summed within this many ranges.
SCORE_RANGES = 1024
# Both classes are declared, so a sample with one of them still gives two probabilities.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "vals": ["0", "1"], "name": "actual"}}


def labelled_rows(df: DataFrame, label: str, features: Sequence[str], key: str = "patid") -> DataFrame:
    """Complete rows as key, actual (0/1), the features and the vector ``features``."""
    known = df.select(key, F.col(label).cast("int").alias("actual"), *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(known)


def _training(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col("actual").cast("double").alias("label", metadata=_TWO_CLASSES))


def fit_tree(rows: DataFrame, max_depth: int = 3, min_leaf: int = 5, min_gain: float = 0.0, seed: int = SEED):
    """One Gini tree on all ``rows``; ``min_leaf`` rows stay in each leaf at least."""
    return DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=min_leaf, minInfoGain=min_gain, maxBins=256,
                                  seed=seed).fit(_training(rows))


def fit_forest(rows: DataFrame, trees: int, max_depth: int = 8, min_leaf: int = 1, seed: int = SEED):
    """A forest of trees on bootstrap samples, each split choosing among a random part of the predictors."""
    return RandomForestClassifier(numTrees=trees, maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=256,
                                  featureSubsetStrategy="sqrt", seed=seed).fit(_training(rows))


def with_probability(model, rows: DataFrame, name: str = "predicted") -> DataFrame:
    """``rows`` with the model's probability of class 1."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias(name))


def tree_rules(model, features: Sequence[str]) -> list[tuple]:
    """(node, depth, feature, threshold, gain, rows, probability) of each node; leaves have no feature.

    Node 1 is the root and node k leads to 2k where the feature is at most the
    threshold, else to 2k + 1.
    """
    out = []

    def visit(node, number: int, depth: int) -> None:
        counts = list(node.impurityStats().stats())
        chance = counts[1] / sum(counts) if sum(counts) else None
        inner = node.subtreeDepth() > 0
        split = node.split() if inner else None
        out.append((number, depth, features[split.featureIndex()] if inner else None, float(split.threshold()) if inner else None,
                    float(node.gain()) if inner else None, int(round(sum(counts))), chance))
        if inner:
            visit(node.leftChild(), 2 * number, depth + 1)
            visit(node.rightChild(), 2 * number + 1, depth + 1)

    visit(model._call_java("rootNode"), 1, 0)
    return out


def impurity_importance(model, features: Sequence[str]) -> dict[str, float]:
    """Share of the total Gini decrease that splits on each feature bring (all 0 without any split)."""
    return dict(zip(features, (float(v) for v in model.featureImportances.toArray())))


def grouped_auc(scored: DataFrame, by: Sequence[str], score: str = "predicted", label: str = "actual") -> DataFrame:
    """(by..., n, auc) for all groups at once; scores lie in [0, 1], ties count one half, one class gives null.

    Labels are counted per distinct score, then per range of scores, so the
    running counts of a group are ordered in many tasks.
    """
    by = list(by)
    cells = (scored.withColumn("score_range", F.floor(F.col(score) * SCORE_RANGES)).groupBy(*by, "score_range", score)
             .agg(F.sum(F.col(label).cast("long")).alias("pos"), F.sum(1 - F.col(label).cast("long")).alias("neg")))
    ranges = cells.groupBy(*by, "score_range").agg(F.sum("neg").alias("range_neg"))
    before = Window.partitionBy(*by).orderBy("score_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*by, "score_range", F.coalesce(F.sum("range_neg").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*by, "score_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("earlier") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    wins = F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2))
    pos, neg = F.sum("pos"), F.sum("neg")
    return (cells.join(ranges, [*by, "score_range"]).withColumn("below", below).groupBy(*by)
            .agg((pos + neg).alias("n"), F.when((pos > 0) & (neg > 0), wins / (pos * neg)).alias("auc")))


def shuffled_values(rows: DataFrame, features: Sequence[str], key: str, repeats: int, seed: int = SEED) -> DataFrame:
    """Each row with the features of another one, ``repeats`` times: columns ``repeat`` and ``other``, a struct.

    Rows stand in the order of a seeded hash of their key, and in repeat r take
    the values of the row r places on, round the end.  So a shuffled column
    holds the same values as before, and no task orders all rows.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(F.col(key), F.lit(seed)))
    places = cumulative_by_value(hashed.select("_hash").distinct(), "_hash").select("_hash", F.col("n_below").alias("_place"))
    placed = cut_lineage(hashed.join(places, "_hash").drop("_hash"))
    n = max(placed.count(), 1)
    donors = placed.select(F.col("_place").alias("_donor"), F.struct(*features).alias("other"))
    asked = placed.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    return asked.withColumn("_donor", F.pmod(F.col("_place") + F.col("repeat"), F.lit(n))).join(donors, "_donor").drop("_donor", "_place")


def permutation_importance(model, rows: DataFrame, features: Sequence[str], key: str = "patid", repeats: int = 10,
                           seed: int = SEED) -> DataFrame:
    """Mean loss of accuracy on ``rows`` when one predictor at a time takes another row's values.

    Returns feature, n, accuracy, permuted_accuracy, decrease and decrease_sd
    (over the repeats).  All repeats of all predictors are scored in one pass.
    """
    features = list(features)
    mixed = shuffled_values(rows.select(key, "actual", *features), features, key, repeats, seed)

    def with_one(shuffled: str | None) -> Column:
        return F.struct(F.lit(shuffled or "").alias("feature"),
                        *[(F.col("other")[c] if c == shuffled else F.col(c)).alias(c) for c in features])

    tried = mixed.select("actual", "repeat", F.explode(F.array(*[with_one(c) for c in (None, *features)])).alias("x"))
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(tried.select("actual", "repeat", "x.*"))
    right = (F.col("predicted") > 0.5).cast("int") == F.col("actual")
    per_repeat = (with_probability(model, vectors).groupBy("feature", "repeat")
                  .agg(F.count("*").alias("n"), F.avg(right.cast("double")).alias("hit")))
    base = per_repeat.filter("feature = ''").select("repeat", F.col("hit").alias("accuracy"))
    return (per_repeat.filter("feature <> ''").join(checked_broadcast(base), "repeat").groupBy("feature")
            .agg(F.max("n").alias("n"), F.avg("accuracy").alias("accuracy"), F.avg("hit").alias("permuted_accuracy"),
                 F.avg(F.col("accuracy") - F.col("hit")).alias("decrease"), F.stddev_samp(F.col("accuracy") - F.col("hit")).alias("decrease_sd")))
