import numpy as np
import pytest

from logtally.llm.fitting import fit_isotonic_regression
from logtally.llm.quality import (
    FourierFeatures,
    QualityModel,
    filter_by_quality_score,
    score_quality,
)
from logtally.llm.queries import quality_scores
from logtally.llm.text_statistics import STATISTICS, compute_text_statistics
from logtally.sources.literals import literal_frame
from tests.llm.corpora import (
    collect_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    generate_words,
)


def make_labels_df(spark, rows):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return literal_frame(spark, records, "doc_id BIGINT, quality INT")


def generate_document_text(doc_id):
    """Generate synthetic prose, or low-quality text for every fourth ID."""
    num_words = 40 + doc_id * 7 % 200
    if doc_id % 4:
        return generate_text(num_words, doc_id)
    return (
        "$$$ ".join(generate_words(num_words, doc_id))
        if doc_id % 8
        else "buy " * num_words
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(i, generate_document_text(i)) for i in range(200)])
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return QualityModel.fit(with_colliding_columns(docs), make_labels_df(spark, labels))


def test_statistics_are_computed_over_full_text():
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics("Go go go go.\n\nGo go go go.\n#1"),
            strict=True,
        )
    )
    assert stats["top_word_share"] == 6 / 9
    assert stats["repeated_line_share"] == 1 / 3
    assert stats["finished_line_share"] == 2 / 3
    assert stats["repeated_trigram_share"] == 2 / 7
    assert stats["symbol_share"] == stats["digit_share"] == 1 / 29
    assert not any(compute_text_statistics(""))


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 5000)))(
        points
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_adjacent_violators():
    x, y = fit_isotonic_regression([(1, 0, 0), (1, 1, 1), (3, 6, 0), (2, 6, 2)])
    assert (x.tolist(), y.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_filter_drops_unseen_low_quality_text_and_preserves_prose(spark, model):
    docs = with_colliding_columns(
        documents(spark, [(i, generate_document_text(i)) for i in range(300, 400)])
    )
    assert collect_rows(filter_by_quality_score(docs, model, 0.3)) == collect_rows(
        docs.filter("doc_id % 4 > 0")
    )


def test_label_sampling_changes_model_but_not_predictions(spark, model):
    docs = documents(spark, [(i, generate_document_text(i)) for i in range(200)])
    labels = make_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(200)])
    sampled_model = QualityModel.fit(docs, labels, max_labels=100)
    assert not np.allclose(sampled_model.features.centre, model.features.centre)
    assert collect_rows(
        filter_by_quality_score(docs, sampled_model, 0.3)
    ) == collect_rows(docs.filter("doc_id % 4 > 0"))


def test_edge_case_scores_are_probabilities_that_depend_only_on_text(spark, model):
    scored = score_quality(
        with_colliding_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert len(scored) == len(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored)
    score_by_text = {row.text or "": row.score for row in scored}
    assert all(
        row.score == pytest.approx(score_by_text[row.text or ""]) for row in scored
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_too_few_labels_produce_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, None), (3, generate_text(50, 1))])
    model = QualityModel.fit(docs, make_labels_df(spark, labels))
    assert {row.score for row in score_quality(docs, model).collect()} == {score}


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = (
        quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) < 0.03
