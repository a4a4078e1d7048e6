"""Re-identification risk and differentially private counts for the e-commerce log."""

import math
from secrets import SystemRandom

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, zeroifnull

from logtally.functions.numbers import floor_to
from logtally.operators.rows import filter_not_null
from logtally.sources.literals import literal_frame

MIN_VISITORS = 5
EPSILON = 1.0
PUBLIC_TIERS = ("Business", "Guest", "Normal", "Premium", "Trial")

_YEARS_PER_AGE_BAND = 10


def reidentification_risk(
    logs: DataFrame, min_visitors: int = MIN_VISITORS
) -> DataFrame:
    """Check k-anonymity by counting visitors per age band, gender, country and tier.

    A group is `at_risk` if it has fewer than `min_visitors` visitors: hashing the IP address does
    not protect them from re-identification.
    """
    age_band = floor_to(col("age").cast("long"), _YEARS_PER_AGE_BAND).alias("age_band")
    return (
        filter_not_null(logs, "ip")
        .groupBy(age_band, "gender", "country", "membership")
        .agg(count("*").alias("accesses"), count_distinct("ip").alias("visitors"))
        .withColumn("at_risk", col("visitors") < min_visitors)
    )


def private_tier_counts(logs: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """Count visitors per public tier, adding Laplace noise for epsilon-differential privacy.

    Each IP counts only toward its latest tier, so it changes a single count by one. Tiers come from
    a fixed list, since data-dependent output rows would themselves leak information. Noise is
    sampled once per call from the system's secure RNG, so re-evaluating the result consumes no
    additional privacy budget and the query plan exposes no seed.
    """
    if not 0 < epsilon < math.inf:
        raise ValueError("epsilon must be positive and finite")
    latest_tiers = (
        filter_not_null(logs, "ip", "accessed_date")
        .filter(col("membership").isin(*PUBLIC_TIERS))
        .groupBy("ip")
        .agg(
            F.max(struct("accessed_date", "membership"))["membership"].alias(
                "membership"
            )
        )
    )
    sample = SystemRandom().expovariate
    noise = literal_frame(
        logs.sparkSession,
        [
            {"membership": tier, "noise": sample(epsilon) - sample(epsilon)}
            for tier in PUBLIC_TIERS
        ],
        "membership STRING, noise DOUBLE",
    )
    return noise.join(
        latest_tiers.groupBy("membership").count(), "membership", "left"
    ).select(
        "membership",
        (zeroifnull("count") + col("noise")).alias("noisy_visitors"),
        lit(float(epsilon)).alias("epsilon"),
    )
