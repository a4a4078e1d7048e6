import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from logtally.llm.fitting import minimize
from logtally.llm.url_filter import UrlModel, UrlRule, classify_urls
from logtally.sources.literals import literal_frame
from tests.llm.corpora import get_physical_plan, with_colliding_columns, generate_words

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "ab.test", "/"),
    UrlRule("block", "Test", "/abc"),
]
NEUTRAL_MODEL = UrlModel(np.zeros(16))

# All URLs are synthetic test data.
CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/#y",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
    ("http://notexample.net/en/a", "notexample.net", "/en/a", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("x://net/go://example.net/en/", "net", "/go://example.net/en/", "net/", "block"),
    ("http://ab.test/abc", "ab.test", "/abc", "Test/abc", "block"),
    ("http://ÄB.example/a\nb#c", "Äb.example", "/a\nb", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        "http://a.example/" + "😀é" * 40_000,
        "a.example",
        "/" + "😀é" * 40_000,
        None,
        "allow",
    ),
]


def make_labels_df(spark, rows):
    records = [{"url": url, "blocked": blocked} for url, blocked in rows]
    return literal_frame(spark, records, "url STRING, blocked BOOLEAN")


def generate_urls(count, seed):
    rng = random.Random(seed)
    for site, page in zip(
        generate_words(count, seed), generate_words(count, seed + 100)
    ):
        category = rng.choices(["fine", "bad host", "bad path"], [8, 1, 1])[0]
        site += rng.choice(["casino", "-poker"]) if category == "bad host" else ""
        page = f"buy-pills/{page}" if category == "bad path" else page
        yield f"https://{site}.example/{page}/{rng.randrange(9999)}", category != "fine"


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_colliding_columns(
        make_labels_df(spark, [(case[0], None) for case in CASES])
    )
    classified_df = classify_urls(
        pages_df.withColumn("host", lit(1)), RULES, NEUTRAL_MODEL
    )
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES
    )


def test_model_classifies_unseen_urls_and_rules_override_it(spark):
    model = UrlModel.fit(
        make_labels_df(spark, [*generate_urls(400, 1), (None, False), ("x", None)])
    )
    holdout_df = make_labels_df(spark, generate_urls(400, 2))
    predictions = classify_urls(holdout_df, [], model).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 396
    overridden_rows = classify_urls(
        holdout_df, [UrlRule("allow", "example")], model
    ).collect()
    assert {row.verdict for row in overridden_rows} == {"allow"}


def test_empty_input_yields_zero_weights_and_no_rows(spark):
    model = UrlModel.fit(make_labels_df(spark, []))
    assert not model.weights.any()
    assert classify_urls(make_labels_df(spark, []), RULES, model).collect() == []


def test_classify_urls_avoids_shuffle_and_python_udfs(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    plan = get_physical_plan(classify_urls(pages_df, RULES, NEUTRAL_MODEL))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_url_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "example")


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 0.2])
    optimum = np.array([3.0, -1.0, 5.0])

    def objective(point):
        return curvature @ (point - optimum) ** 2 / 2, curvature * (point - optimum)

    assert minimize(objective, np.zeros(3), 40) == pytest.approx(optimum, abs=1e-3)
