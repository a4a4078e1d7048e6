"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs
only the normal equations, which are accumulated per partition. Aggregating them per fold also gives
the cross-validation models. Isotonic regression on their out-of-fold scores then maps scores to
probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from logtally.llm.corpus import select_texts, sanitize_text
from logtally.llm.fitting import fit_isotonic_regression
from logtally.llm.tasks import map_batches, map_rows, slices
from logtally.llm.text_statistics import STATISTICS, compute_text_statistics
from logtally.operators.joins import lookup_join
from logtally.storage.scratch import materialize, scratch_scope

_NUM_FOLDS = 5
_EXAMPLES_PER_TASK = 50_000
_CALIBRATION_BINS = 200
# Clip z-scores so that extreme outliers still resemble the low-quality training examples.
_MAX_Z_SCORE = 4.0
# Floor the standard deviation so that scaling does not over-amplify near-constant ratios.
_MIN_STDDEV = 0.02
_KERNEL_WIDTH = len(STATISTICS) ** 0.5


@dataclass(frozen=True, eq=False)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features: a cosine and a sine per frequency, plus an intercept."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_frequencies: int = 128,
        penalty: float = 0.1,
        max_labels: int = 1_000_000,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit the model on documents whose `doc_id` has a `quality` label of 0 or 1.

        If more than `max_labels` ids are labelled, about that many are sampled by hash. A few
        hundred weights do not benefit from more data, and the sampled labels can be broadcast to
        avoid shuffling the texts.

        Features come from the text only. Multiple labels for an id are averaged, and null ids and
        labels are ignored. If there is only one class, every text gets that label as its score. If
        there are no labelled documents, every text scores 0.5.
        """
        with scratch_scope(docs.sparkSession):
            training_set = materialize(
                _build_training_examples(docs, labels, max_labels)
            )
            n_tasks = max(ceil(training_set.count / _EXAMPLES_PER_TASK), 1)
            examples = training_set.rows.coalesce(n_tasks)
            features = _sample_fourier_features(examples, n_frequencies, seed)
            if not training_set.count:
                return cls(
                    features, np.zeros(features.width), (np.zeros(1), np.full(1, 0.5))
                )
            by_fold = _normal_equations(examples, features)
            total = by_fold.sum(axis=0)
            cv_weights = np.array(
                [_solve_ridge(total - fold, penalty) for fold in by_fold]
            )
            return cls(
                features,
                _solve_ridge(total, penalty),
                _calibrate(examples, features, cv_weights),
            )

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is of good quality. The text must not be null."""

        def predict(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for chunk in slices(texts):
                statistics = np.array(
                    [compute_text_statistics(text) for text in chunk.to_pylist()]
                )
                scores.append(self.features(statistics) @ self.weights)
            return pa.array(
                np.interp(np.concatenate(scores), *self.calibration).clip(0, 1)
            )

        # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
        return arrow_udf(predict, "DOUBLE").asNondeterministic()(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a `score` column with the quality score of each row's full text.

    Null text is scored as empty text, and identical texts get the same score. No shuffle is needed.
    """
    return docs.withColumn("score", model.score(sanitize_text()))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose score is at least `threshold`, leaving their columns unchanged."""
    return docs.filter(model.score(sanitize_text()) >= threshold)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return `label`, `fold` and `statistics` per labelled row. Duplicate texts share a fold."""

    def featurize(label: float, fold: int, text: str) -> Iterator[tuple]:
        yield label, fold, compute_text_statistics(text)

    quality = col("quality").cast("double")
    targets = materialize(
        labels.filter(quality.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg(quality).alias("label"))
    )
    if targets.count > max_labels:
        targets = targets.rows.filter(
            pmod(xxhash64("doc_id"), lit(targets.count)) < max_labels
        )
    labelled = lookup_join(select_texts(docs), targets, ["doc_id"])
    with_folds = labelled.select(
        "label", pmod(F.hash("text"), _NUM_FOLDS).alias("fold"), "text"
    )
    return map_rows(
        with_folds, featurize, "label DOUBLE, fold INT, statistics ARRAY<DOUBLE>"
    )


def _statistics_matrix(examples: pa.RecordBatch) -> np.ndarray:
    return examples["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _sample_fourier_features(
    examples: DataFrame, n_frequencies: int, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    means, stddevs = examples.agg(
        array(*[zeroifnull(avg(column)) for column in columns]),
        array(*[zeroifnull(stddev_pop(column)) for column in columns]),
    ).first()
    freqs = np.random.default_rng(seed).normal(
        0, 1 / _KERNEL_WIDTH, (len(columns), n_frequencies)
    )
    return FourierFeatures(np.array(means), np.maximum(stddevs, _MIN_STDDEV), freqs)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold."""
    shape = (_NUM_FOLDS, features.width, features.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features(_statistics_matrix(batch)), batch["label"].to_numpy()]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the labels on the out-of-fold scores."""

    def score_out_of_fold(batch: pa.RecordBatch) -> Iterator[list]:
        weights = cv_weights[batch["fold"].to_numpy()]
        yield [
            (features(_statistics_matrix(batch)) * weights).sum(axis=1),
            batch["label"],
        ]

    clipped = least(greatest("ridge", lit(-1.0)), lit(2.0))
    bins = (
        map_batches(examples, score_out_of_fold, "ridge DOUBLE, label DOUBLE")
        .groupBy(floor(clipped * _CALIBRATION_BINS))
        .agg(count("*"), F.sum(clipped), F.sum("label"))
        .collect()
    )
    return fit_isotonic_regression(row[1:] for row in sorted(bins))
