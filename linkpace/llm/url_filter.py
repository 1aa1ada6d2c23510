"""URL-based page filtering: static rules first, then a path template tree learned from labelled pages.

The tree has one root per host and one level per path segment. Numbers and identifiers are replaced with wildcards.
Segments that are rare, or whose bad-page rate does not differ significantly from their parent's, are merged into `*`,
and significant siblings with similar rates are merged with each other. A template is rejected if its smoothed
bad-page rate reaches a threshold. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    translate,
    when,
)

from linkpace.llm.arrays import temp_column_name
from linkpace.llm.scratch import Materializer, keep, scratch_tables
from linkpace.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning and rejecting path templates.

    A segment is merged into the wildcard unless it has at least `min_pages` pages and a bad-label rate at least
    `min_z` standard errors from its parent's. The remaining siblings are merged if their purities fall in the same
    one of `purity_bands` equal-width bins. Purity is the bad-label rate, smoothed with `prior_labels` pseudo-counts
    at the parent's purity. A template with at least `min_labels` labels and a purity of at least `reject_at` is
    rejected. `levels` is the maximum depth; the last level treats the rest of the path as a single segment.
    """

    min_pages: int = 5
    min_z: float = 3.0
    purity_bands: int = 4
    prior_labels: float = 2.0
    min_labels: int = 5
    reject_at: float = 0.75
    levels: int = 6


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` columns based on each page's `url`.

    `is_bad` is the page label, or null for unlabelled pages. `rule` is the host and path of the longest matching
    rule, or null if none matches; ties go to the longer host. A matching rule determines the verdict. Other pages
    are blocked if their template is rejected, and allowed otherwise.

    A URL that is null or lacks `://` gets an empty host and path, which form a regular template. No template is
    rejected if there are no labels. Duplicate rows are counted separately. Existing columns with the same names as
    the output columns are overwritten.
    """
    host = translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    path_shape = regexp_replace(
        regexp_replace(_extract_url_part(2), _IDENTIFIER_PATTERN, "{id}"),
        "[0-9]+",
        "{n}",
    )
    key_col = temp_column_name()
    prediction_col = temp_column_name()
    keyed_pages = pages.withColumn(
        key_col, struct(host.alias("host"), path_shape.alias("shape"))
    )
    with scratch_tables(pages.sparkSession) as materialize:
        shape_counts = (
            keyed_pages.select(f"{key_col}.*", is_bad.alias("is_bad"))
            .groupBy("host", "shape")
            .agg(
                count("*").alias("pages"),
                count("is_bad").alias("labelled"),
                count_if("is_bad").alias("bad"),
            )
        )
        templates = _build_template_tree(materialize(shape_counts), config, materialize)
        is_rejected = (col("purity") >= config.reject_at) & (
            col("support") >= config.min_labels
        )
        prediction = struct(
            "template",
            "purity",
            when(is_rejected, BLOCK).otherwise(ALLOW).alias("verdict"),
        )
        predictions = keep(
            templates.select(
                struct("host", "shape").alias(key_col), prediction.alias(prediction_col)
            )
        )
    parsed = lookup_join(keyed_pages, predictions, [key_col], "left").withColumns(
        {"host": host, "path": _extract_url_part(2)}
    )
    rule = _match_longest_rule(rules)
    return parsed.withColumns(
        {
            "rule": rule["name"],
            "verdict": coalesce(rule["verdict"], col(prediction_col)["verdict"]),
            "template": col(prediction_col)["template"],
            "purity": col(prediction_col)["purity"],
        }
    ).drop(key_col, prediction_col)


def is_low_quality(
    html: Column, min_letters: int = 200, min_letter_ratio: float = 0.8
) -> Column:
    """Return a weak label that flags pages with too little visible text or too many symbols. Null for null input."""
    visible_text = regexp_replace(
        html,
        r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<[^<>]*>",
        "",
    )
    non_whitespace = regexp_replace(
        regexp_replace(visible_text, r"&#?\w+;", "&"), r"\s+", ""
    )
    letter_count = length(regexp_replace(non_whitespace, r"\P{L}+", ""))
    return letter_count < greatest(
        lit(min_letters), min_letter_ratio * length(non_whitespace)
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    ):
        is_match = ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
    return matched_rule


def _build_template_tree(
    shape_counts: DataFrame, config: TemplateTreeConfig, materialize: Materializer
) -> DataFrame:
    """Map each host and path shape to its `template`, with the template's `purity` and `support` (label count)."""
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    purity = (col("bad") + config.prior_labels * col("prior")) / (
        col("labelled") + config.prior_labels
    )
    global_bad_rate = shape_counts.selectExpr(
        "coalesce(try_divide(sum(bad), sum(labelled)), 0)"
    ).first()[0]
    segments = F.slice(split("shape", "/", config.levels + 1), 2, config.levels)
    paths = shape_counts.withColumns(
        {
            "segments": segments,
            "template": lit(""),
            "prior": lit(float(global_bad_rate)),
        }
    )
    result, node_keys = None, ["host", "template"]
    for level in range(config.levels + 1):
        # A path that ends at a node becomes a child with an empty step, which is never merged.
        paths = paths.withColumn(
            "step", coalesce(concat(lit("/"), get("segments", level)), lit(""))
        )
        children = materialize(
            paths.groupBy(*node_keys, "step").agg(
                *sum_exprs, F.max("prior").alias("prior")
            )
        )
        parents = children.groupBy(*node_keys).agg(
            *sum_exprs, F.max("prior").alias("prior")
        )
        parents = materialize(
            parents.select(
                *node_keys,
                purity.alias("prior"),
                col("labelled").alias("parent_labelled"),
            )
        )
        children = lookup_join(children.drop("prior"), parents, node_keys).withColumn(
            "purity", purity
        )
        paths = lookup_join(
            paths.drop("prior"),
            materialize(_merge_siblings(children, config, materialize)),
            [*node_keys, "step"],
        )
        paths = materialize(
            paths.withColumn("template", concat("template", "branch")).drop("branch")
        )
        leaves = paths.filter("step = ''").select(
            "host", "shape", "template", "purity", "support"
        )
        result = leaves if result is None else result.unionByName(leaves)
        paths = paths.filter("step != ''").drop("purity", "support")
        if paths.isEmpty():
            break
    return result


def _merge_siblings(
    children: DataFrame, config: TemplateTreeConfig, materialize: Materializer
) -> DataFrame:
    """Assign each child node a `branch`: `/*`, its own step, or a name shared with siblings of similar purity."""
    # Variance of a child's bad-label count if its labels were sampled at random from its parent's.
    variance = expr(
        "labelled * prior * (1 - prior) * (1 - try_divide(labelled, parent_labelled))"
    )
    is_significant = (variance > 0) & (
        expr("abs(bad - labelled * prior)") >= config.min_z * sqrt(variance)
    )
    band = least(
        floor(col("purity") * config.purity_bands), lit(config.purity_bands - 1)
    )
    should_split = (
        is_significant & (col("pages") >= config.min_pages) & (col("step") != "")
    )
    children = children.withColumn("band", when(should_split, band).otherwise(-1))
    group_keys = ["host", "template", "band"]
    # Paths never contain `#`, so the generated names cannot collide with a real segment.
    name_expr = expr(
        "if(count(*) = 1 AND min(step) != '/*', min(step), concat(min(step), '#', count(*))) AS name"
    )
    named = lookup_join(
        children,
        materialize(children.filter("band >= 0").groupBy(*group_keys).agg(name_expr)),
        group_keys,
        "left",
    )
    branch_sql = "if(step = '', '', coalesce(name, '/*')) AS branch"
    return named.selectExpr(
        "host", "template", "step", "prior", "purity", "labelled AS support", branch_sql
    )
