"""Predict which purchases will be returned, using the pseudonymized e-commerce log."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, when, zeroifnull

from logtally.domains import ECOMMERCE
from logtally.functions.numbers import positive_amount_or_null
from logtally.functions.text import normalize_text
from logtally.learning.behaviour import named
from logtally.learning.classifier import (
    is_held_out,
    train_classifier,
    predict_probability,
)
from logtally.operators.privacy import pseudonymize
from logtally.operators.rows import filter_not_null
from logtally.quality.cleaning import MAX_AGE

_CATEGORICAL_COLUMNS = (
    "membership",
    "accessed_from",
    "gender",
    "country",
    "network_protocol",
)
_NUM_HASH_FEATURES = 4096
_PURCHASE_COLUMNS = ("ip_hash", "accessed_date", "sales")


def _numeric_features() -> dict[str, Column]:
    """Build features only from data known at purchase time, flagging missing or invalid values."""
    age = when(col("age").between(0, MAX_AGE), col("age"))
    duration = when(col("duration_secs") >= 0, col("duration_secs"))
    return {
        "log_sales": log1p("sales"),
        "known_age": zeroifnull(age),
        "lacks_age": age.isNull(),
        "log_duration": zeroifnull(log1p(duration)),
        "lacks_duration": duration.isNull(),
    }


def build_purchase_features(logs: DataFrame) -> DataFrame:
    """Return each purchase with its features and `was_returned` label (null if unknown)."""
    returned = normalize_text("returned")
    purchases = filter_not_null(logs, "ip").filter(
        positive_amount_or_null("sales").isNotNull()
    )
    return pseudonymize(purchases, ECOMMERCE).select(
        *_PURCHASE_COLUMNS,
        when(returned.isin("yes", "no"), returned == "yes").alias("was_returned"),
        *named(
            _numeric_features()
            | {name: normalize_text(name) for name in _CATEGORICAL_COLUMNS}
        ),
    )


def predict_held_out_returns(logs: DataFrame, model_path: str) -> DataFrame:
    """Train on three quarters of the visitors, save the model, and score the held-out purchases.

    Feature hashing avoids building a vocabulary, so invalid or unseen categories need no handling.
    """
    purchases = filter_not_null(build_purchase_features(logs), "was_returned")
    featurizers = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_COLUMNS),
            outputCol="hashed",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(
            inputCols=[*_numeric_features(), "hashed"], outputCol="features"
        ),
    ]
    held_out = is_held_out("ip_hash")
    train_df = purchases.filter(~held_out)
    train_classifier(
        train_df, "was_returned", featurizers, prior_weight=20, path=model_path
    )
    scored = predict_probability(
        purchases.filter(held_out), "return_probability", model_path
    )
    return scored.select(*_PURCHASE_COLUMNS, "was_returned", "return_probability")


def score_purchases(logs: DataFrame, model_path: str) -> DataFrame:
    """Predict `return_probability` for every purchase in a new log using a saved model."""
    scored = predict_probability(
        build_purchase_features(logs), "return_probability", model_path
    )
    return scored.select(*_PURCHASE_COLUMNS, "return_probability")
