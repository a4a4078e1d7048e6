"""Tests for ML jobs: holdout accuracy, synthetic patterns, data leakage and edge cases."""

import math
import random
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, nullif

from logtally.functions.hashing import sha256_hex
from logtally.learning import anomalies, bots, queries, returns
from logtally.learning.forecast import forecast_volume
from logtally.learning.segments import cluster_shoppers
from logtally.learning.templates import mine_uri_templates
from logtally.operators.events import union_events
from logtally.reports import read_topic_sql
from logtally.security.queries import scanner_suspects
from logtally.sources.tables import ecommerce_logs, read_table, request_logs
from tests.builders import (
    access,
    at,
    multiset,
    make_df,
    request,
    request_log,
    collect_rows,
    shop_log,
)
from tests.comparison import assert_same_table, run_sql


def expected(query_name: str, data_dir: str):
    return run_sql(read_topic_sql("learning", query_name), data_dir)


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        (scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / num_negatives
    )


def test_detects_bots_in_holdout_set_without_label_leakage(spark, sample_dir, tmp_path):
    logs = request_logs(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "visitor_labels")
    scored_pdf = bots.classify_visitors(logs, labels_df, f"{tmp_path}/model").toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.label.notna()]
    assert area_under_roc(holdout_pdf.label, holdout_pdf.bot_score) > 0.9

    is_held_out = sha256_hex("client_ip") < "4"
    flipped_labels_df = labels_df.withColumn("is_bot", col("is_bot") != is_held_out)
    bots.classify_visitors(logs, flipped_labels_df, f"{tmp_path}/flipped")
    rescored = dict(bots.score_visitors(logs, f"{tmp_path}/flipped").collect())
    assert rescored == pytest.approx(
        dict(zip(scored_pdf.client_ip_hash, scored_pdf.bot_score)), abs=1e-9
    )


def test_every_visitor_gets_bot_score_on_edge_case_input(spark, odd_dir):
    scored_df = queries.bot_classifier(spark, odd_dir)
    assert_same_table(
        scored_df.drop("bot_score"), expected("labelled_visitors", odd_dir)
    )
    assert all(0 <= row.bot_score <= 1 for row in scored_df.collect())


def test_bot_score_is_constant_for_single_class_training_data(spark, tmp_path):
    addresses = [f"10.0.0.{i}" for i in range(20)]
    rows = [
        request(client_ip=ip) for i, ip in enumerate(addresses) for _ in range(i + 1)
    ]
    labels_df = make_df(
        spark, "client_ip STRING, is_bot BOOLEAN", [(ip, False) for ip in addresses]
    )
    scored_df = bots.classify_visitors(
        request_log(spark, *rows), labels_df, f"{tmp_path}/model"
    )
    ((score,),) = collect_rows(scored_df, "bot_score")
    assert 0 < score < 0.1


def test_return_model_is_predictive_and_calibrated_on_holdout_set(
    spark, sample_dir, tmp_path
):
    shop_df = ecommerce_logs(spark, sample_dir)
    model_path = f"{tmp_path}/model"
    scored_pdf = returns.predict_held_out_returns(shop_df, model_path).toPandas()
    assert area_under_roc(scored_pdf.was_returned, scored_pdf.return_probability) > 0.7
    assert scored_pdf.return_probability.mean() == pytest.approx(
        scored_pdf.was_returned.mean(), abs=0.04
    )

    excluded_columns = ("returned", "returned_amount", "language", "pay_method")
    masked_df = shop_df.withColumns(
        {name: nullif(name, name) for name in excluded_columns}
    )
    assert collect_rows(returns.score_purchases(masked_df, model_path)) == collect_rows(
        returns.score_purchases(shop_df, model_path)
    )


def test_every_holdout_purchase_gets_probability_on_edge_case_input(spark, odd_dir):
    scored_df = queries.return_prediction(spark, odd_dir)
    assert_same_table(
        scored_df.drop("return_probability"), expected("held_out_purchases", odd_dir)
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_rows(scored_df, "return_probability")
    )


def test_four_segments_explain_over_half_of_the_variance(spark, sample_dir):
    visitors_pdf = queries.shopper_segments(spark, sample_dir).toPandas()
    features = np.log1p(
        visitors_pdf[["accesses", "secs_per_access", "sales_per_access"]]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    by_segment = features.groupby(visitors_pdf.segment)
    assert sorted(by_segment.groups) == [0, 1, 2, 3]
    assert ((features - by_segment.transform("mean")) ** 2).to_numpy().mean() < 0.5
    assert by_segment.mean().sales_per_access.is_monotonic_increasing


def test_every_shopper_gets_segment_on_edge_case_input(spark, odd_dir):
    segmented_df = queries.shopper_segments(spark, odd_dir)
    assert_same_table(
        segmented_df.drop("segment"), expected("shopping_habits", odd_dir)
    )
    assert all(row.segment in range(4) for row in segmented_df.collect())


def test_shoppers_with_identical_features_share_one_segment(spark):
    shop_df = shop_log(spark, *[access(ip=f"10.0.0.{i}") for i in range(7)])
    assert collect_rows(cluster_shoppers(shop_df), "segment") == {(0,): 7}


def test_forecast_outperforms_historical_mean_baseline(spark, sample_dir):
    forecast = (
        queries.traffic_forecast(spark, sample_dir)
        .toArrow()
        .drop_columns("actual_rows")
    )
    hourly_volume = forecast.join(
        expected("hourly_volume", sample_dir), ["log_domain", "hour_start"]
    )
    assert hourly_volume.num_rows == 336
    for _, domain_pdf in hourly_volume.to_pandas().groupby("log_domain"):
        absolute_error = (domain_pdf.actual_rows - domain_pdf.forecast_rows).abs().sum()
        assert (
            absolute_error
            < 0.9 * (domain_pdf.actual_rows - domain_pdf.past_mean).abs().sum()
        )


def test_forecast_is_robust_to_past_spikes_and_ignores_future_data(spark):
    baseline_rows = [
        request(request_ts=at(hours=hour)) for hour in range(21 * 24) for _ in range(2)
    ]
    spike_rows = [
        request(request_ts=at(days=day, hours=12))
        for day in (3, 21)
        for _ in range(500)
    ]
    events = union_events(
        request_log(spark, *baseline_rows, *spike_rows), shop_log(spark)
    )
    forecast_pdf = (
        forecast_volume(events, at(days=21)).toPandas().set_index("log_domain")
    )
    assert forecast_pdf.actual_rows.sum() == 500
    assert list(forecast_pdf.forecast_rows["request"]) == pytest.approx(
        [2] * 168, rel=0.1
    )
    assert list(forecast_pdf.forecast_rows["ecommerce"]) == [0] * 168


def test_forecast_covers_every_hour_on_edge_case_input(spark, odd_dir):
    forecast_df = queries.traffic_forecast(spark, odd_dir)
    expected_counts = expected("hourly_volume", odd_dir).drop_columns("past_mean")
    assert_same_table(forecast_df.drop("forecast_rows"), expected_counts)
    assert all(0 <= row.forecast_rows < math.inf for row in forecast_df.collect())


def test_injected_attacks_rank_above_normal_traffic_with_expected_reason(spark):
    rng = random.Random(5)
    normal_rows = [
        request(
            client_ip=f"visitor-{visitor}",
            request_ts=at(seconds=rng.randrange(1800)),
            uri=f"/{rng.randrange(8)}",
            status_code=rng.choice([200] * 30 + [404, 500, 500]),
        )
        for visitor in range(300)
        for _ in range(rng.randrange(1, 15))
    ]
    scan_rows = [
        request(client_ip="scan", uri=f"/x{i}", status_code=404) for i in range(40)
    ]
    brute_force_rows = [
        request(client_ip="guess", uri="/login", status_code=401) for _ in range(12)
    ]
    rare_method_rows = [request(client_ip="trace", method="TRACE")]
    model = anomalies.fit_baseline_histograms(
        anomalies.aggregate_visitor_days(request_log(spark, *normal_rows))
    )
    visitor_days_df = anomalies.aggregate_visitor_days(
        request_log(
            spark, *normal_rows, *scan_rows, *brute_force_rows, *rare_method_rows
        )
    )
    ranked_df = anomalies.rank_visitor_days(
        anomalies.score_visitor_days(visitor_days_df, model)
    )

    top_df = ranked_df.where("anomaly_rank <= 2")
    assert collect_rows(top_df, "anomaly_rank", "missing", "refused") == multiset(
        (1, 40, 0), (2, 0, 12)
    )
    assert collect_rows(ranked_df.where("rare_methods > 0"), "main_reason") == multiset(
        ("rare_methods",)
    )


def test_visitor_days_flagged_by_scanner_rule_have_higher_anomaly_scores(
    spark, sample_dir
):
    flagged_df = scanner_suspects(spark, sample_dir).select(
        "client_ip_hash", "log_date", "missing_uris"
    )
    scored_df = queries.visitor_anomaly_scores(spark, sample_dir)
    visitor_days_pdf = scored_df.join(
        flagged_df, ["client_ip_hash", "log_date"], "left"
    ).toPandas()
    assert (
        area_under_roc(
            visitor_days_pdf.missing_uris.notna(), visitor_days_pdf.anomaly_score
        )
        > 0.95
    )


def test_every_visitor_day_is_ranked_by_score_on_edge_case_input(spark, odd_dir):
    scored_pdf = queries.visitor_anomaly_scores(spark, odd_dir).toPandas()
    valid_df = request_logs(spark, odd_dir).dropna(subset=["client_ip", "request_ts"])
    assert scored_pdf.requests.sum() == valid_df.count()
    assert list(scored_pdf.anomaly_rank) == list(
        scored_pdf.anomaly_score.rank(method="min", ascending=False)
    )


def test_visitor_day_page_hour_and_minute_metrics_are_exact(spark):
    rows = [
        request(request_ts=at(seconds=30 * n), uri=f"/{n % 777}?a") for n in range(2880)
    ]
    visitor_days_df = anomalies.aggregate_visitor_days(
        request_log(spark, *rows, request(client_ip="b", uri=None))
    )
    metrics = collect_rows(
        visitor_days_df, "requests", "pages", "active_hours", "requests_per_minute"
    )
    assert metrics == multiset((2880, 777, 24, 2.0), (1, 0, 1, 1.0))


def test_distinct_page_count_computes_no_other_aggregates_per_page(spark):
    visitor_days_df = anomalies.aggregate_visitor_days(
        request_log(spark, request(), request(uri="/other"))
    )
    plan = visitor_days_df._jdf.queryExecution().executedPlan().toString()
    page_aggregates = re.findall(
        r"Aggregate\(keys?=\[[^]]*page#[^]]*], functions=\[([^]]*)]", plan
    )
    assert set(page_aggregates) == {""}


def test_template_literals_are_preserved_as_endpoints_and_traffic_grow(spark):
    names = ["".join(letters) for letters in product("ghijklmnop", repeat=2)]
    expected_templates = {
        f"/{site}/{name}/{resource_id}": f"/{site}/{name}/{{int}}"
        for site, num_endpoints in (("api", 50), ("rest", 51), ("wide", 100))
        for name in [site + suffix for suffix in names[:num_endpoints]]
        for resource_id in range(20)
    }
    expected_templates |= {
        "/api/status/all": "/api/status/all",
        "/?lang=pt": "/?lang=pt",
    }
    baseline_uris = [*expected_templates, *["/api/status/all", "/?lang=pt"] * 100]
    # Simulate the additional misspelled requests that come with higher traffic.
    misspelled_uris = [
        uri for name in names[:8] for uri in (f"/api/status/{name}", f"/?lang={name}")
    ]
    for uris in (baseline_uris, baseline_uris * 10 + misspelled_uris):
        actual = mine_uri_templates(
            request_log(spark, *[request(uri=uri) for uri in uris])
        ).collect()
        assert {
            row.uri: row.template for row in actual
        }.items() >= expected_templates.items()


def test_recovers_templates_from_synthetic_uris(spark):
    rng = random.Random(9)

    def make_word():
        return "".join(rng.choices("ghijklmnop", k=8))

    def make_order_uri():
        return f"/api/v2/user/{rng.randrange(3)}/order/f{rng.getrandbits(99):x}"

    def make_search_uri():
        return rng.choice(
            [f"/find?q={make_word()}&lang=pt", f"/find?lang=pt&q={make_word()}"]
        )

    uri_factories = {
        "/item/{int}": lambda: f"/item/{rng.randrange(999)}",
        "/api/v2/user/{int}/order/{hex}": make_order_uri,
        "/docs/{word}/{word}": lambda: f"/docs/{make_word()}/{make_word()}",
        "/find?lang=pt&q={value}": make_search_uri,
    }
    expected_templates = {
        make_uri(): template
        for template, make_uri in uri_factories.items()
        for _ in range(90)
    }
    static_uris = [
        "/",
        "/item/new",
        "/cart",
        "/login",
        "/about",
        "/help",
        "/terms",
        "/jobs",
        "/cart/done",
    ]
    expected_templates |= {uri: uri for uri in static_uris}
    authors = [make_word() for _ in range(60)]
    post_uris = [
        f"/user/{author}/post/{post_id}" for author in authors for post_id in range(25)
    ]
    expected_templates |= dict.fromkeys(post_uris, "/user/{word}/post/{int}")
    expected_templates["/leave?email=someone@mail.example"] = "/leave?email={value}"

    actual = mine_uri_templates(
        request_log(spark, *[request(uri=uri) for uri in expected_templates])
    ).collect()
    assert {row.uri: row.template for row in actual} == expected_templates
    variables = {
        row.template: (row.variable_segments, row.variable_parameters) for row in actual
    }
    assert variables["/api/v2/user/{int}/order/{hex}"] == ([4, 6], [])
    assert variables["/find?lang=pt&q={value}"] == ([], ["q"])


def test_every_request_maps_to_one_template_on_edge_case_input(spark, odd_dir):
    templates_pdf = queries.uri_template_mining(spark, odd_dir).toPandas()
    logs = request_logs(spark, odd_dir)
    assert templates_pdf.template.is_unique
    assert templates_pdf.total_accesses.sum() == logs.count()
    assert (
        templates_pdf.distinct_uris.sum()
        == logs.select("uri").dropna().distinct().count()
    )
