"""Trees and forests for one-year mortality, and models compared on held-out patients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import trees as T
from cohortkit.operators.glm import INTERCEPT, ModelSpec, fit_many, linear_predictor, logistic
from cohortkit.operators.sampling import train_test_split
from cohortkit.plans.model_jobs import LOGISTIC_PREDICTORS
from cohortkit.plans.study import CohortStudy
from cohortkit.session import cut_lineage

FOREST_SIZES = (10, 50, 200)
FEATURES = list(LOGISTIC_PREDICTORS)


def mortality_rows(spark: SparkSession, root: str) -> DataFrame:
    """Patients with all predictors and a known one-year outcome, written once for the many passes over them."""
    return cut_lineage(T.labelled_rows(CohortStudy(spark, root).augmented(), "mort_1yr", FEATURES))


def decision_tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability of death within a year from a tree, per patient, with the tree's AUC on the same patients."""
    rows = mortality_rows(spark, root)
    empty = "patid long, actual int, p_alive double, p_dead double, predicted_class int, auc double"
    if rows.isEmpty():
        return spark.createDataFrame([], empty)
    scored = T.with_probability(T.fit_tree(rows), rows)
    auc = T.grouped_auc(scored.withColumn("model", F.lit("tree")), ["model"]).first()["auc"]
    return scored.select("patid", "actual", (1 - F.col("predicted")).alias("p_alive"), F.col("predicted").alias("p_dead"),
                         (F.col("predicted") > 0.5).cast("int").alias("predicted_class"), F.lit(auc).cast("double").alias("auc"))


def decision_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The nodes of the mortality tree: split, gain, patients and their share of deaths."""
    rows = mortality_rows(spark, root)
    nodes = [] if rows.isEmpty() else T.tree_rules(T.fit_tree(rows), FEATURES)
    return spark.createDataFrame(nodes, "node int, depth int, feature string, threshold double, gain double, n long, p_dead double")


def random_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Forests of 10, 50 and 200 trees, in long form.

    ``measure`` is probability (item: patient), auc (no item) or importance
    (item: predictor; the shares of a forest add up to 1).
    """
    rows = mortality_rows(spark, root)
    schema = "trees int, measure string, item string, value double"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    fits = {n: T.fit_forest(rows, n) for n in FOREST_SIZES}
    scored = cut_lineage(reduce(DataFrame.unionByName, [T.with_probability(m, rows).withColumn("trees", F.lit(n)) for n, m in fits.items()]))
    shares = [(n, "importance", c, v) for n, m in fits.items() for c, v in T.impurity_importance(m, FEATURES).items()]
    return (scored.select("trees", F.lit("probability").alias("measure"), F.col("patid").cast("string").alias("item"), F.col("predicted").alias("value"))
            .unionByName(T.grouped_auc(scored, ["trees"]).select("trees", F.lit("auc").alias("measure"), F.lit(None).cast("string").alias("item"), F.col("auc").alias("value")))
            .unionByName(spark.createDataFrame(shares, schema)))


def _split_rows(spark: SparkSession, root: str, seed: int) -> DataFrame:
    rows = mortality_rows(spark, root)
    return cut_lineage(rows.join(train_test_split(rows, "patid", seed), "patid"))


def permutation_importance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Loss of accuracy on held-out patients when a predictor of a fitted forest is shuffled among them."""
    rows = _split_rows(spark, root, seed)
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], "feature string, n long, accuracy double, permuted_accuracy double, decrease double, decrease_sd double")
    return T.permutation_importance(T.fit_forest(train, max(FOREST_SIZES)), test, FEATURES, seed=seed)


def holdout_validation(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """AUC of regression, tree and forests, fitted on the training patients, on those and on the held-out ones."""
    rows = _split_rows(spark, root, seed)
    train = rows.filter("split = 'train'")
    names = ["logistic", "tree", *[f"forest{n}" for n in FOREST_SIZES]]
    grid = spark.createDataFrame([(m, s) for m in names for s in ("train", "test")], "model string, split string")
    counts = rows.groupBy("split").agg(F.count("*").alias("n"))
    out = grid.join(counts, "split", "left").select("model", "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    if train.isEmpty():
        return out.withColumn("auc", F.lit(None).cast("double"))
    cols = [INTERCEPT, *FEATURES]
    fit = fit_many(train, "actual", [ModelSpec(cols)], "binomial")[0]
    scored = [rows.withColumn("predicted", logistic(linear_predictor(cols, fit.beta)))]
    scored += [T.with_probability(m, rows) for m in (T.fit_tree(train), *[T.fit_forest(train, n) for n in FOREST_SIZES])]
    every = reduce(DataFrame.unionByName, [d.select("split", "actual", "predicted", F.lit(m).alias("model")) for m, d in zip(names, scored)])
    return out.join(T.grouped_auc(every, ["model", "split"]).drop("n"), ["model", "split"], "left")
