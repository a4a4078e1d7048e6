"""Learn route templates from the URIs themselves, such as '/product/{int}?ref={value}'.

The idea is that of frequent-word log clustering (Vaarandi, 2003). A word that many different served
paths have in the same place is an anchor. Paths with the same anchors and the same kinds of text
between them form a family, and a place in a family is a variable if its traffic is spread over many
values. Decisions rest on distinct paths and on shares of the traffic, so more of the same traffic
changes none. All of this is counting: no two paths are compared, and depth does not matter.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    format_string,
    get,
    lit,
    log,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    when,
    xxhash64,
)

from logtally.functions.hashing import sha256_bytes
from logtally.functions.status import is_non_error
from logtally.functions.text import is_full_match
from logtally.functions.uris import (
    REDACTED,
    extract_uri_path,
    extract_query_string,
    redacted,
)
from logtally.operators.joins import lookup_join, with_group_values
from logtally.operators.metrics import audit_metrics, sum_columns
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize

_INT = "int"
_HEX = "hex"
_CODE = "code"
_WORD = "word"
_SEGMENT_KEYS = ["length", "position", "segment"]


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for detecting anchors and variables.

    An anchor must occur in `min_anchor_paths` served paths and in `min_section_share` of the paths
    under its directory's frequent words. Value counts are weighted by traffic share, so rare values
    have little effect. Static pages such as '/cart' and '/login' share no anchor and must not be
    mistaken for a variable, so unanchored words require `min_unanchored_values`.
    """

    min_anchor_paths: int = 20
    min_section_share: float = 0.001
    min_values: int = 5
    min_id_values: int = 2
    min_unanchored_values: int = 100


def mine_uri_templates(
    logs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Map each distinct `uri` to its `template`, path template, and path and query variables."""
    served = coalesce(bool_or(is_non_error()), lit(False)).alias("served")
    uris = (
        filter_not_null(logs, "uri")
        .groupBy("uri")
        .agg(served, count("*").alias("requests"))
    )
    uris = materialize(uris.withColumn("path", extract_uri_path("uri"))).rows
    paths = uris.groupBy("path").agg(
        bool_or("served").alias("served"), *sum_columns("requests")
    )
    with_path_template = lookup_join(
        uris, _build_path_templates(paths, rules), ["path"]
    )
    return with_path_template.join(
        _build_query_templates(uris, rules), "uri", "left"
    ).select(
        "uri",
        concat_ws("?", "path_template", "query_template").alias("template"),
        "path_template",
        "variable_segments",
        coalesce("variable_parameters", array()).alias("variable_parameters"),
    )


def metrics_by_template(
    logs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Compute audit metrics per mined template. Requests without a URI get a null template."""
    uris = materialize(mine_uri_templates(logs, rules))
    # Use max because a literal request for '/product/{int}' has the same template but no variables.
    metadata_aggs = [
        F.max(name).alias(name) for name in uris.rows.drop("uri", "template").columns
    ]
    metadata = uris.rows.groupBy("template").agg(
        *metadata_aggs, count("*").alias("distinct_uris")
    )
    keyed = lookup_join(
        logs, uris.narrowed(uris.rows.select("uri", "template")), ["uri"], "left"
    )
    metrics = keyed.groupBy("template").agg(*audit_metrics("client_ip"))
    return metadata.join(metrics, "template", "right").fillna({"distinct_uris": 0})


def _classify_segment(segment: Column) -> Column:
    return (
        when(is_full_match(segment, "[0-9]++"), _INT)
        .when(is_full_match(segment, "[0-9a-fA-F-]{8,}+"), _HEX)
        .when(segment.rlike("[0-9]"), _CODE)
        .otherwise(_WORD)
    )


def _explode_segments(paths: DataFrame) -> DataFrame:
    """Return one row per segment of each `path_id`, with its `kind`, `parent` and `child`."""
    parts = col("parts")
    segments = paths.withColumn("parts", split("path", "/")).select(
        "*", posexplode(parts).alias("position", "segment")
    )
    derived_columns = {
        "length": array_size(parts),
        "parent": get(parts, col("position") - 1),
        "child": get(parts, col("position") + 1),
        "kind": _classify_segment(col("segment")),
    }
    return segments.withColumns(derived_columns).drop("path", "parts")


def _find_anchors(segments: DataFrame, rules: TemplateRules) -> DataFrame:
    """Find frequent words that name a site section, regardless of the number of sibling sections.

    A word is treated as an identifier instead if most of its paths continue with a segment shared
    by many other words, like 'ann' in '/user/ann/post/7', or if its directory share is too small.
    """
    parent = xxhash64("parent")
    transitions = materialize(
        segments.filter(col("served") & (col("kind") == _WORD) & (col("segment") != ""))
        .groupBy(*_SEGMENT_KEYS, "child")
        .agg(
            count("*").alias("paths"),
            F.min(parent).alias("low"),
            F.max(parent).alias("high"),
        )
    ).rows
    frequent_children = (
        transitions.groupBy(*_SEGMENT_KEYS)
        .agg(F.sum("paths").alias("child_paths"))
        .filter(col("child_paths") >= rules.min_anchor_paths)
        .selectExpr(
            "length", "position - 1 AS position", "segment AS child", "child_paths"
        )
    )
    has_one_parent = (F.min("low") == F.max("high")) & (col("position") > 1)
    folder_key = when(has_one_parent, F.min("low")).otherwise(
        xxhash64("position", "segment")
    )
    is_shared_child = col("child_paths") >= rules.min_values * col("paths")
    shared_paths = F.sum(when(is_shared_child, col("paths")).otherwise(0))
    candidates = (
        lookup_join(
            transitions, frequent_children, ["length", "position", "child"], "left"
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            *sum_columns("paths"),
            shared_paths.alias("shared_paths"),
            folder_key.alias("folder"),
        )
        .filter(col("paths") >= rules.min_anchor_paths)
        .filter(col("shared_paths") <= col("paths") / 2)
    )
    folder_total = F.sum("paths").alias("folder_paths")
    with_totals = with_group_values(
        candidates, ["length", "position", "folder"], folder_total
    )
    sections = with_totals.filter(
        col("paths") >= rules.min_section_share * col("folder_paths")
    )
    return sections.select(*_SEGMENT_KEYS, col("segment").alias("anchor"))


def _value_perplexity(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Compute the perplexity (effective number of distinct values) per key, as `values`.

    Each value is weighted by the square root of its request count, so that one dominant value
    cannot mask a long tail.
    """
    weight = sqrt("requests")
    entropy = log(F.sum(weight)) - F.sum(weight * log(weight)) / F.sum(weight)
    value_counts = df.groupBy(*keys, value_col).agg(*sum_columns("requests"))
    return value_counts.groupBy(*keys).agg(F.round(exp(entropy)).alias("values"))


def _assign_path_families(paths: DataFrame, rules: TemplateRules) -> DataFrame:
    """Explode paths into segments and label each segment with its path's `family`."""
    segments = _explode_segments(paths)
    path_window = Window.partitionBy("path_id")
    segment_signature = xxhash64("position", "kind", col("segment") == "", "anchor")
    path_signature = bit_xor(segment_signature).over(path_window)
    may_be_fixed_page = col("served") & (count("anchor").over(path_window) == 0)
    return lookup_join(
        segments, _find_anchors(segments, rules), _SEGMENT_KEYS, "left"
    ).select(
        "path_id",
        "position",
        "segment",
        "kind",
        "requests",
        xxhash64(path_signature, may_be_fixed_page).alias("family"),
        may_be_fixed_page.alias("may_be_fixed_page"),
    )


def _build_path_templates(paths: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each `path` with its `path_template` and the positions of its `variable_segments`."""
    paths = materialize(paths.withColumn("path_id", sha256_bytes("path"))).rows
    segments = materialize(_assign_path_families(paths, rules)).rows
    kind = col("kind")
    min_perplexity = (
        when(kind.isin(_INT, _HEX), rules.min_id_values)
        .when((kind == _WORD) & col("may_be_fixed_page"), rules.min_unanchored_values)
        .otherwise(rules.min_values)
    )
    variables = (
        _value_perplexity(
            segments, ["family", "position", "kind", "may_be_fixed_page"], "segment"
        )
        .filter(col("values") >= min_perplexity)
        .select("family", "position", format_string("{%s}", "kind").alias("variable"))
    )
    part = struct("position", coalesce("variable", "segment").alias("text"))
    variable_position = when(col("variable").isNotNull(), col("position"))
    templates = (
        lookup_join(segments, variables, ["family", "position"], "left")
        .groupBy("path_id")
        .agg(
            array_join(sort_array(collect_list(part))["text"], "/").alias(
                "path_template"
            ),
            sort_array(collect_list(variable_position)).alias("variable_segments"),
        )
    )
    return paths.join(templates, "path_id").drop("path_id", "served")


def _build_query_templates(uris: DataFrame, rules: TemplateRules) -> DataFrame:
    """Build the sorted `query_template` and `variable_parameters` for each `uri` with parameters.

    A parameter is a variable if its name takes many values across the site, or if its value is
    redacted as personal data. Text without an '=' is treated as the value of an unnamed parameter.
    """
    parameter = col("parameter")
    parameters = (
        uris.filter(col("uri").contains("?"))
        .withColumn(
            "parameter", explode(split(extract_query_string(redacted(col("uri"))), "&"))
        )
        .filter(parameter != "")
        .withColumn("label", regexp_extract(parameter, "^[^=]*+=", 0))
    )
    variable_labels = (
        _value_perplexity(parameters, ["label"], "parameter")
        .select("label", (col("values") >= rules.min_values).alias("varies"))
        .filter("varies")
    )
    is_variable = col("varies") | parameter.endswith(f"={REDACTED}")
    text = when(is_variable, concat("label", lit("{value}"))).otherwise(parameter)
    name = when(is_variable, substring_index("label", "=", 1))
    return (
        lookup_join(parameters, variable_labels, ["label"], "left")
        .groupBy("uri")
        .agg(
            array_join(sort_array(collect_set(text)), "&").alias("query_template"),
            sort_array(collect_set(name)).alias("variable_parameters"),
        )
    )
