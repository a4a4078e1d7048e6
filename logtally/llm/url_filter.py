"""Allow or block URLs using manual rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Features,
gradients and scores are all Spark SQL expressions; only the fixed-size model state is held on the
driver.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    transform,
    translate,
    when,
)

from logtally.llm.corpus import nest_rows, unnest_rows
from logtally.llm.fitting import minimize
from logtally.storage.scratch import materialize, scratch_scope

_NGRAM_SIZES = (3, 4, 5)
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 20_000
# Reserved buckets: the bias term, present for every URL, and a sentinel for aggregating the loss.
_BIAS, _LOSS = 0, -1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Host and path together, as in `example.net/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        in_domain = concat(lit("."), host).endswith(_lower_ascii(lit(f".{self.host}")))
        return in_domain & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _url_part(url, 2)


@dataclass(frozen=True, eq=False)
class UrlModel:
    """A logistic regression URL classifier with one weight per hash bucket."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        num_buckets: int = 2**13,
        l2_penalty: float = 1e-4,
        max_iter: int = 25,
    ) -> "UrlModel":
        """Train on the `url` column and `blocked` label using L-BFGS with L2 regularisation.

        Both classes get equal total weight, regardless of imbalance. Duplicate rows count once per
        occurrence, and unlabelled rows are ignored. With no labelled rows, every URL scores 0.5.
        """
        url = col("url")
        blocked = col("blocked").cast("boolean").alias("blocked")
        features_df = (
            labelled_df.filter(blocked.isNotNull())
            .groupBy(url_host(url).alias("host"), url_path(url).alias("path"), blocked)
            .count()
            .withColumn("grams", _hash_ngrams(col("host"), col("path"), num_buckets))
        )
        with scratch_scope(labelled_df.sparkSession):
            examples = materialize(
                features_df.select("grams", "blocked", "count"),
                blocked=F.sum(when(col("blocked"), col("count"))),
                allowed=F.sum(when(~col("blocked"), col("count"))),
            )
            class_count = when(col("blocked"), examples.observed["blocked"] or 1)
            sample_weight = (
                col("count")
                / class_count.otherwise(examples.observed["allowed"] or 1)
                / 2
            )
            num_partitions = max(ceil(examples.count / _EXAMPLES_PER_TASK), 1)
            weighted_df = examples.rows.withColumn("share", sample_weight).coalesce(
                num_partitions
            )

            def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
                loss, gradient = cls(weights)._loss(weighted_df)
                return (
                    loss + l2_penalty / 2 * weights @ weights,
                    gradient + l2_penalty * weights,
                )

            return cls(minimize(objective, np.zeros(num_buckets), max_iter))

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        return _sigmoid(self._margin(_hash_ngrams(host, path, len(self.weights))))

    def _margin(self, ngrams: Column) -> Column:
        """Compute the logit: bias + sum(n-gram weights) / sqrt(n-gram count)."""
        weight_strings = split(
            lit(",".join(f"{weight:.9g}" for weight in self.weights)), ","
        )

        def scaled_sum(weights: Column) -> Column:
            return aggregate(
                ngrams,
                array(lit(0.0), lit(0.0)),
                lambda acc, ngram: array(acc[0] + weights[ngram], acc[1] + 1),
                lambda acc: acc[0] / sqrt(greatest(acc[1], lit(1.0))),
            )

        # Spark parses the weights once per plan, but evaluates local DataFrames before that step.
        # Binding them to a lambda variable means at worst one parse per row, not one per n-gram.
        scaled_sums = transform(array(weight_strings.cast("array<double>")), scaled_sum)
        return scaled_sums[0] + float(self.weights[_BIAS])

    def _loss(self, examples_df: DataFrame) -> tuple[float, np.ndarray]:
        """Compute the weighted log loss and its gradient in a single aggregation."""
        margin = col("margin")
        label = col("blocked").cast("double")
        loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
        residual = _sigmoid(margin) - label
        term = (
            when(col("bucket") == _LOSS, loss)
            .when(col("bucket") == _BIAS, residual)
            .otherwise(residual / sqrt(F.size("grams")))
        )
        bucket_sums = dict(
            examples_df.withColumn("margin", self._margin(col("grams")))
            .withColumn(
                "bucket", explode(concat(array(lit(_LOSS), lit(_BIAS)), "grams"))
            )
            .groupBy("bucket")
            .agg(F.sum(col("share") * term))
            .collect()
        )
        total_loss = bucket_sums.pop(_LOSS, 0.0)
        gradient = np.zeros_like(self.weights)
        gradient[list(bucket_sums)] = list(bucket_sums.values())
        return total_loss, gradient


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict` and `block_probability`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    URL is blocked when its probability exceeds `threshold`. Null or malformed URLs get an empty
    host and path and are classified by the model. No shuffle or deduplication is performed.
    Existing columns with the output names are overwritten.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    parsed_df = nest_rows(
        pages_df, host=url_host(col("url")), path=url_path(col("url"))
    )
    scored_df = parsed_df.withColumns(
        {
            "rule": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "probability": model.block_probability(host, path),
        }
    )
    model_verdict = when(col("probability") > threshold, "block").otherwise("allow")
    return unnest_rows(
        scored_df,
        host=host,
        path=path,
        rule=col("rule")[0],
        verdict=coalesce(col("rule")[1], model_verdict),
        block_probability=col("probability"),
    )


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url.cast("string"), _URL_PATTERN, group), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash_ngrams(host: Column, path: Column, num_buckets: int) -> Column:
    """Hash each character n-gram to a bucket, using separate namespaces for the host and path."""

    def hash_part(part: str, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        patterns = [lit(f"(?s)(?=(.{{{size}}}))") for size in _NGRAM_SIZES]
        ngrams = concat(*[regexp_extract_all(padded, pattern) for pattern in patterns])
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), num_buckets - 1) + 1
        )

    return concat(hash_part("host", host), hash_part("path", _lower_ascii(path)))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
