"""Categorical features encoded as 'name=value' tokens (traits). Tokens not seen during training are ignored."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, floor, lit, log2, when

from instalake.functions.prices import is_finite

# CountVectorizer caps its vocabulary size; this limit is high enough that no token is dropped.
_MAX_FEATURES = 2**31 - 1


def traits(**features: Column) -> Column:
    """Build an array with one 'name=value' token per feature, treating null as a separate category."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def log_bucket(amount: Column, steps_per_doubling: int = 1) -> Column:
    """Return the amount's log-scale bucket if it is positive and finite, otherwise 'none'."""
    bucket = floor(log2(amount) * steps_per_doubling).cast("string")
    return when(is_finite(amount) & (amount > 0), bucket).otherwise("none")


def fit_feature_pipeline(
    training_data: DataFrame, estimator: Estimator
) -> PipelineModel:
    """Vectorize `traits` and fit the estimator. Features should have bounded cardinality, such as buckets or sizes."""
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_FEATURES, binary=True
    )
    return Pipeline(stages=[vectorizer, estimator]).fit(training_data)
