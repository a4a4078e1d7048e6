"""Logistic regression with a per-visitor holdout split, shared by binary classification jobs."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from logtally.functions.hashing import in_hash_sample
from logtally.storage.scratch import materialize

HOLDOUT_FRACTION = 0.25


def is_held_out(visitor_hash_col: str) -> Column:
    """Check whether a visitor is in the holdout set. Hashing keeps all their rows in one split."""
    return in_hash_sample(visitor_hash_col, HOLDOUT_FRACTION)


def train_classifier(
    train_df: DataFrame,
    label_col: str,
    featurizers: list[Transformer],
    prior_weight: float,
    path: str,
) -> None:
    """Fit and save a model of the boolean `label_col`. Featurizers must output a `features` vector.

    Regularization is weighted as `prior_weight` examples, so it weakens as the training set grows.
    If either class has no examples, the model predicts the smoothed positive rate for every row.
    """
    training = materialize(
        train_df.withColumn("target", col(label_col).cast("double")),
        positives=count_if(label_col),
    )
    positive_count = training.observed["positives"]
    if positive_count in (0, training.count):
        base_rate = (positive_count + 1) / (training.count + 2)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, DOUBLE({base_rate}) AS share FROM __THIS__"
            )
        ]
    else:
        reg_param = prior_weight / training.count
        stages = [
            *featurizers,
            LogisticRegression(labelCol="target", regParam=reg_param, maxIter=30),
        ]
    Pipeline(stages=stages).fit(training.rows).save(path)


def predict_probability(df: DataFrame, output_col: str, model_path: str) -> DataFrame:
    """Add the positive-class probability predicted by a model saved by `train_classifier`."""
    scored_df = PipelineModel.load(model_path).transform(df)
    is_constant = "probability" not in scored_df.columns
    probability = (
        col("share") if is_constant else vector_to_array(col("probability"))[1]
    )
    return scored_df.select(*df.columns, probability.alias(output_col))
