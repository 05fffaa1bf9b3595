"""Predicting which applicants will be blacklisted soon."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, hour, least, lit, when

from instalake.functions.times import interval_literal, timestamp_literal
from instalake.operators.decisions import listed_phones
from instalake.operators.joins import lookup_join
from instalake.plans.fraud.velocity import phone_activity
from instalake.plans.learning.traits import fit_feature_pipeline, log_bucket, traits
from instalake.sources.datasets import read_tables
from instalake.workspace import materialize, new_scratch_path

HORIZON = timedelta(days=30)
TRAIN_BEFORE = datetime(2024, 4, 1)

# Counts keep growing after training, so cap each one at a top bucket that the model has already seen.
_FEATURE_CAPS = {"last_day": 16, "iins_last_day": 4, "so_far": 256, "at_night": 32}


def build_labeled_examples(
    applications: DataFrame, blacklist: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return applications whose phone was not yet blacklisted, with `label` 1 if it was added within `horizon`.

    The features in `traits` are point-in-time: they use only the application and its phone's activity up to then.
    """
    listed_at = col("listed_at")
    received_at = col("received_at")
    is_unlisted = listed_at.isNull() | (listed_at > received_at)
    activity = phone_activity(
        applications, so_far=lit(True), at_night=hour(received_at) < 6
    )
    examples = (
        lookup_join(applications, listed_phones(blacklist), ["ctn"])
        .where(is_unlisted)
        .join(activity, "application_id")
    )
    features = traits(
        quarter_of_day=floor(hour(received_at) / 6),
        income=log_bucket(col("income")),
        **{
            name: log_bucket(least(name, lit(cap)))
            for name, cap in _FEATURE_CAPS.items()
        },
    )
    label = when(listed_at <= received_at + interval_literal(horizon), 1).otherwise(0)
    return examples.select(
        "application_id", received_at, label.alias("label"), features.alias("traits")
    )


def train_risk_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the examples' features.

    One pseudo-observation per class keeps the fit finite when the training set is small, single-class or empty.
    """
    aggregated = examples.groupBy("traits").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    prior = examples.sparkSession.range(1).select(
        lit(["prior"]).alias("traits"), lit(0.5).alias("label"), lit(2).alias("weight")
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.02, tol=1e-4
    )
    return fit_feature_pipeline(materialize(aggregated.unionByName(prior)), regression)


def with_predicted_risk(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `risk`, the predicted probability of being blacklisted."""
    return model.transform(examples).select(
        *examples.columns, col("prediction").alias("risk")
    )


def run_risk_model(
    applications: DataFrame,
    blacklist: DataFrame,
    model_path: str,
    train_before: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Train on examples before `train_before`, save the model for `PipelineModel.load`, and score later examples.

    To avoid label leakage, scoring starts one `horizon` after the cutoff, when the last training label is known.
    """
    examples = materialize(build_labeled_examples(applications, blacklist, horizon))
    model = train_risk_model(
        examples.where(col("received_at") < timestamp_literal(train_before))
    )
    model.save(model_path)
    holdout = examples.where(
        col("received_at") >= timestamp_literal(train_before + horizon)
    )
    return with_predicted_risk(holdout, model).select("application_id", "label", "risk")


def listing_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on data through the first quarter of 2024 and score all examples from May onward."""
    applications, blacklist = read_tables(spark, data_dir, "applications", "blacklist")
    return run_risk_model(
        applications, blacklist, new_scratch_path(spark, "risk-model"), TRAIN_BEFORE
    )
