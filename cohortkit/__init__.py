"""cohortkit: cohort building and clinical statistics on Spark DataFrames.

The library turns a common-data-model clinical data mart (demographic,
encounter, diagnosis, procedure, vital, lab, prescribing, death and
observation tables) into analytic cohorts and analyses them:

* ``sources``   -- declared table schemas, readers, delimited export, stage tables
* ``functions`` -- column expressions (dates, codes, measures) and
                   distribution functions used by the statistics
* ``operators`` -- DataFrame -> DataFrame operators: cohort stages, data-mart
                   reviews, descriptive tables, imputation, hypothesis tests,
                   GLMs, classification metrics, survival and causal methods
* ``plans``     -- whole jobs that read a data-mart folder and run one report

Every operator keeps its data-sized work (joins, windows, aggregations) on
Spark; only sufficient statistics whose size does not grow with the data
(per-term sums, per-day survival tables, 2x2 cells) reach the driver.
"""

__all__ = ["sources", "functions", "operators", "plans"]
