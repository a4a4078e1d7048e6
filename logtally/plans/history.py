"""SCD Type 2 history of the URI metrics table, including every version overwritten by upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from logtally.functions.times import utc_date
from logtally.operators.metrics import audit_metrics
from logtally.operators.rows import filter_not_null


def uri_metrics_history(logs: DataFrame) -> DataFrame:
    """Reconstruct the row each daily run would have stored per URI, with its validity period.

    A run covers the rows that landed on its UTC date, `valid_from`. `valid_to` is the date of the
    next run that included the URI, or null for the current version (`is_current`).
    """
    runs = filter_not_null(logs, "uri").groupBy(
        "uri", utc_date("landed_at").alias("valid_from")
    )
    versions = runs.agg(*audit_metrics("client_ip"))
    valid_to = lead("valid_from").over(Window.partitionBy("uri").orderBy("valid_from"))
    return versions.withColumn("valid_to", valid_to).select(
        "uri",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *versions.drop("uri", "valid_from").columns,
    )
