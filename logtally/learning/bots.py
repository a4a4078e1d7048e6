"""Bot detection from request logs, including bots that spoof a browser user agent."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_and,
    bool_or,
    col,
    count_if,
    log1p,
    substring_index,
    when,
)

from logtally.domains import REQUEST
from logtally.functions.agents import ROBOT, device_class
from logtally.functions.text import normalize_text
from logtally.functions.times import HOUR, MINUTE, time_bucket_index, utc_hour
from logtally.functions.uris import extract_uri_path
from logtally.learning.behaviour import behaviour_counts, named
from logtally.learning.classifier import (
    is_held_out,
    train_classifier,
    predict_probability,
)
from logtally.operators.privacy import pseudonymize_in_place
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize

# Browsers load these static assets along with a page; most bots do not.
_ASSET_TYPES = ("css", "js", "png", "jpg", "jpeg", "gif", "svg", "webp", "ico", "woff2")
_LAST_NIGHT_HOUR = 7
# Counts are log-transformed, so small distinct-count sketches are accurate enough.
_APPROX_DISTINCT_RSD = 0.1


def build_visitor_features(logs_df: DataFrame) -> DataFrame:
    """Build one feature row per `client_ip_hash`: log-transformed counts and per-request ratios."""
    uri_path = extract_uri_path("uri")
    count_exprs = behaviour_counts() | {
        "pages": approx_count_distinct(uri_path, _APPROX_DISTINCT_RSD),
        "active_minutes": approx_count_distinct(
            time_bucket_index("request_ts", MINUTE), _APPROX_DISTINCT_RSD
        ),
        "active_hours": approx_count_distinct(
            time_bucket_index("request_ts", HOUR), _APPROX_DISTINCT_RSD
        ),
        "declared_robot": count_if(device_class(col("agent")) == ROBOT),
        "names_platform": count_if(col("agent").contains("(")),
        "assets": count_if(substring_index(uri_path, ".", -1).isin(*_ASSET_TYPES)),
        "with_query": count_if(col("uri").contains("?")),
        "home_page": count_if(uri_path == "/"),
        "revalidated": count_if(col("status_code").between(300, 399)),
        "at_night": count_if(utc_hour("request_ts") <= _LAST_NIGHT_HOUR),
    }
    visitors_df = (
        filter_not_null(logs_df, "client_ip")
        .withColumn("agent", normalize_text("user_agent"))
        .groupBy("client_ip")
        .agg(*named(count_exprs))
    )
    log_counts = {f"log_{name}": log1p(name) for name in count_exprs}
    ratios = {f"{name}_share": col(name) / col("requests") for name in count_exprs}
    del ratios["requests_share"]
    return pseudonymize_in_place(
        visitors_df.select("client_ip", *named(log_counts | ratios)), REQUEST
    )


def get_unanimous_labels(verdicts_df: DataFrame) -> DataFrame:
    """Return a `label` per pseudonymized visitor, null unless all non-null verdicts agree."""
    label = when(bool_and("is_bot") == bool_or("is_bot"), bool_or("is_bot")).alias(
        "label"
    )
    return pseudonymize_in_place(verdicts_df.groupBy("client_ip").agg(label), REQUEST)


def classify_visitors(
    logs_df: DataFrame, verdicts_df: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled visitors outside the holdout set, save the model and score all visitors."""
    features_df = build_visitor_features(logs_df)
    visitors_df = materialize(
        features_df.join(
            get_unanimous_labels(verdicts_df), "client_ip_hash", "left"
        ).withColumn("held_out", is_held_out("client_ip_hash"))
    ).rows
    assembler = VectorAssembler(inputCols=features_df.columns[1:], outputCol="features")
    train_df = filter_not_null(visitors_df, "label").filter(~col("held_out"))
    train_classifier(train_df, "label", [assembler], prior_weight=5, path=model_path)
    scored_df = predict_probability(visitors_df, "bot_score", model_path)
    return scored_df.select("client_ip_hash", "label", "held_out", "bot_score")


def score_visitors(logs_df: DataFrame, model_path: str) -> DataFrame:
    """Predict each visitor's `bot_score`. Logs should span about as long as the training data."""
    scored_df = predict_probability(
        build_visitor_features(logs_df), "bot_score", model_path
    )
    return scored_df.select("client_ip_hash", "bot_score")
