"""Machine learning jobs over the tables in a data directory. `store` is the model output path."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logtally.learning import anomalies, bots, forecast, returns, segments, templates
from logtally.operators.events import union_events
from logtally.sources.tables import both_logs, ecommerce_logs, read_table, request_logs
from logtally.storage.parquet import write_parquet
from logtally.storage.scratch import materialize, scratch_path

FORECAST_START = datetime(2025, 3, 24, tzinfo=UTC)


def bot_classifier(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict each visitor's bot probability with a model trained on labelled IP addresses."""
    labels = read_table(spark, data_dir, "visitor_labels")
    model_path = store or scratch_path(spark, "bot-model")
    return bots.classify_visitors(request_logs(spark, data_dir), labels, model_path)


def return_prediction(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict the return probability of purchases made by held-out visitors."""
    model_path = store or scratch_path(spark, "return-model")
    return returns.predict_held_out_returns(ecommerce_logs(spark, data_dir), model_path)


def shopper_segments(
    spark: SparkSession, data_dir: str, count: int = segments.DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Cluster shoppers by visit frequency, duration and spending."""
    return segments.cluster_shoppers(ecommerce_logs(spark, data_dir), count)


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_START,
    history_days: int = forecast.HISTORY_DAYS,
) -> DataFrame:
    """Forecast one week of hourly volume for each log, alongside the actual values."""
    return forecast.forecast_volume(
        union_events(*both_logs(spark, data_dir)), start, history_days
    )


def visitor_anomaly_scores(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rank visitor-days by anomaly score and report the main reason for each score."""
    visitor_days = materialize(
        anomalies.aggregate_visitor_days(request_logs(spark, data_dir))
    ).rows
    model_path = store or scratch_path(spark, "normal-days")
    model = write_parquet(anomalies.fit_baseline_histograms(visitor_days), model_path)
    return anomalies.rank_visitor_days(
        anomalies.score_visitor_days(visitor_days, model)
    )


def uri_template_mining(
    spark: SparkSession,
    data_dir: str,
    min_anchor_paths: int = templates.TemplateRules.min_anchor_paths,
    min_section_share: float = templates.TemplateRules.min_section_share,
    min_values: int = templates.TemplateRules.min_values,
) -> DataFrame:
    """Mine route templates from the URIs and compute request audit metrics per template."""
    rules = templates.TemplateRules(min_anchor_paths, min_section_share, min_values)
    return templates.metrics_by_template(request_logs(spark, data_dir), rules)
