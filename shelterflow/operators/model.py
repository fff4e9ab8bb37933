"""Adoption-outcome model: how likely a listed dog is to leave as adopted soon.

Examples are (animal, pull) rows of the per-pull reduced dog rows that are still
adoptable and whose outcome window of ``horizon`` pulls is fully observed. The label is 1 when the
animal's last appearance falls within the window, before the latest pull, and
shows status 'adopted'. Features are listing attributes other than the status, which
would tell the outcome; categories are hashed, so none are collected. The model is Spark
ML logistic regression, trained distributed on all labelled rows; a held-out
area under the ROC curve, from a split by hashed animal id so no animal is on
both sides, is reported with the scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelterflow.functions.columns import days_between_utc_dates, parse_published
from shelterflow.session import new_run_path

CATEGORICAL = ["age", "size", "coat", "primary_breed", "primary_colors"]
FLAGS = ["mixed", "housetrained", "shots_current", "spayed_neutered", "special_needs",
         "good_with_children", "good_with_cats", "good_with_dogs"]
PULL = "min_processed_date"


def features(rows: DataFrame) -> DataFrame:
    """Model inputs from registry-shaped rows: categories as text, flags as -1/0/1."""
    out = rows
    for c in CATEGORICAL:
        out = out.withColumn(f"{c}_cat", F.coalesce(F.col(c), F.lit("(none)")))
    for c in FLAGS:
        out = out.withColumn(f"{c}_num", F.when(F.col(c), 1.0).when(~F.col(c), 0.0).otherwise(-1.0))
    published = parse_published("published")
    return (out.withColumn("days_listed", F.coalesce(
                days_between_utc_dates(published, F.col(PULL)).cast("double"), F.lit(-1.0)))
            .withColumn("description_length",
                        F.log1p(F.coalesce(F.length("description"), F.lit(0)).cast("double"))))


def labelled_examples(keyed: DataFrame, calendar: DataFrame, horizon: int = 4) -> DataFrame:
    """(animal, pull) rows with an observable outcome window and their label."""
    idx = F.broadcast(calendar.select(F.col("snapshot_at").alias(PULL), "pull_index"))
    last_pull = calendar.agg(F.max("pull_index")).first()[0]
    w = Window.partitionBy("animals_id")
    with_idx = keyed.join(idx, PULL)
    last = (with_idx.withColumn("_last_index", F.max("pull_index").over(w))
            .withColumn("_last_status", F.max_by("status", "pull_index").over(w)))
    label = ((F.col("_last_index") - F.col("pull_index") < horizon)
             & (F.col("_last_index") < last_pull)
             & (F.col("_last_status") == "adopted")).cast("double")
    return (last.where((F.col("pull_index") + horizon <= last_pull)
                       & (F.col("status") == "adoptable"))
            .withColumn("label", label))


def pipeline() -> Pipeline:
    categories = [f"{c}_cat" for c in CATEGORICAL]
    hasher = FeatureHasher(
        inputCols=categories + [f"{c}_num" for c in FLAGS] + ["days_listed", "description_length"],
        outputCol="features", numFeatures=1 << 14, categoricalCols=categories)
    lr = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label")
    return Pipeline(stages=[hasher, lr])


def fitted(examples: DataFrame) -> PipelineModel:
    """The model of the examples, stored and read back.

    A model fresh from training holds a summary that refers to the session. Tasks can't be sent
    with it once the session has observed any frame; a stored model has no summary.
    """
    path = new_run_path(examples.sparkSession, "adoption-model")
    pipeline().fit(examples).write().save(path)
    return PipelineModel.load(path)


def holdout_auc(examples: DataFrame, folds: int = 5) -> float:
    """Area under ROC on animals held out by hashed id (one fold of ``folds``)."""
    held = F.pmod(F.xxhash64("animals_id"), F.lit(folds)) == 0
    train, test = examples.where(~held), examples.where(held)
    if test.where(F.col("label") == 1).isEmpty() or test.where(F.col("label") == 0).isEmpty():
        return float("nan")
    model = fitted(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def score_active(examples: DataFrame, active: DataFrame) -> DataFrame:
    """Fit on every labelled example and score the active dogs that are still adoptable."""
    model = fitted(examples)
    scored = model.transform(features(active.where(F.col("status") == "adoptable")))
    return scored.select("animals_id", "organization_id", "age", "primary_breed",
                         vector_to_array("probability").getItem(1).alias("adoption_probability"))
