"""Batch evaluation of a service request log.

Results are capped at `MAX_LIMIT` groups, so queries can be served from precomputed pages. A page holds the record
counts of a table's first groups, for one link or for all links. Requests are deduplicated so that each distinct
query is evaluated against its page only once.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract, when

from linkpace.functions.numeric import time_bucket
from linkpace.operators.limits import DEFAULT_LIMIT, MAX_LIMIT, top_n, top_n_per_group
from linkpace.operators.skew import lookup_join
from linkpace.schemas import WINDOW_SECONDS
from linkpace.workspace import materialize

# HTTP response status codes.
OK = 200
NOT_FOUND = 404
BAD_LIMIT = 422

_QUERY_KEY = ("page", "link", "row_limit")

_REQUEST_PAGE_EXPR = """
    CASE endpoint
        WHEN '/stats' THEN 'all steps'
        WHEN '/stats/{link}' THEN 'link steps'
        WHEN '/window-stats' THEN if(link IS NULL, 'all windows', 'link windows')
        WHEN '/summary' THEN 'summary'
    END"""


def answer_requests(
    requests: DataFrame, stats: DataFrame, keep: tuple[str, ...] = ("request_id",)
) -> DataFrame:
    """Compute each data request's `status`, number of groups returned (`row_count`) and total `records` in them.

    The request columns in `keep` come first in the output. `stats` holds the per-timestep statistics and is
    scanned several times, so pass a materialized table.
    """
    queries = _parse_requests(requests, keep)
    query_counts = materialize(
        _compute_query_counts(queries.select(*_QUERY_KEY).distinct(), stats)
    )
    status_expr = f"""CASE WHEN row_limit IS NULL THEN {BAD_LIMIT}
                      WHEN page = 'link steps' AND row_count IS NULL THEN {NOT_FOUND}
                      ELSE {OK} END"""
    return (
        lookup_join(queries, query_counts, _QUERY_KEY, "left")
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *keep,
            "status",
            f"if(status = {OK}, coalesce(row_count, 0), NULL) AS row_count",
            f"if(status = {OK}, coalesce(records, 0), NULL) AS records",
        )
    )


def summarize_request_outcomes(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Aggregate request counts and response row counts by endpoint and status."""
    return (
        answer_requests(requests, stats, keep=("endpoint",))
        .groupBy("endpoint", "status")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(row_count = 0) AS empty_answers"),
            expr("coalesce(sum(row_count), 0) AS rows_sent"),
            expr("coalesce(max(row_count), 0) AS largest_answer"),
        )
    )


def _parse_requests(requests: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Parse each data request into `page`, `link` (empty for all links) and `row_limit` (null if invalid)."""
    data_requests = requests.selectExpr("*", f"{_REQUEST_PAGE_EXPR} AS page").filter(
        "page IS NOT NULL"
    )
    parsed_limit = regexp_extract("row_limit", r"\A0*([0-9]{1,9})\z", 1).try_cast("int")
    return data_requests.select(
        *keep,
        "page",
        expr("if(startswith(page, 'link'), link, '') AS link"),
        when(expr("row_limit IS NULL OR page = 'summary'"), DEFAULT_LIMIT)
        .when(parsed_limit.between(1, MAX_LIMIT), parsed_limit)
        .alias("row_limit"),
    )


def _compute_query_counts(queries: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute `row_count` and `records` for the distinct `queries` that match at least one group."""
    query_counts = (
        queries.dropna()
        .join(_build_pages(stats), ["page", "link"])
        .selectExpr(
            *_QUERY_KEY,
            "bigint(least(row_limit, size(counts))) AS row_count",
            "aggregate(slice(counts, 1, row_limit), 0L, (total, vcount) -> total + vcount) AS records",
        )
    )
    link_totals = stats.groupBy("link").agg(expr("sum(vcount) AS vcount"))
    return query_counts.union(
        link_totals.selectExpr(
            "'summary'", "''", str(DEFAULT_LIMIT), "count(*)", "sum(vcount)"
        )
    )


def _build_pages(stats: DataFrame) -> DataFrame:
    """Build one row per `page` and `link`, with the ordered record `counts` of its first `MAX_LIMIT` groups."""
    step_counts = stats.selectExpr("t AS time", "link", "vcount")
    window_counts = stats.groupBy(
        time_bucket(WINDOW_SECONDS).alias("time"), "link"
    ).agg(expr("sum(vcount) AS vcount"))
    counts_expr = expr(
        "sort_array(collect_list(struct(position, vcount))).vcount AS counts"
    )
    pages = []
    for table, group_counts in (("steps", step_counts), ("windows", window_counts)):
        top_overall = top_n(group_counts, ["time", "link"], MAX_LIMIT).withColumn(
            "link", lit("")
        )
        top_per_link = top_n_per_group(group_counts, ["link"], ["time"], MAX_LIMIT)
        for scope, top_rows in (("all", top_overall), ("link", top_per_link)):
            pages.append(
                top_rows.groupBy("link")
                .agg(counts_expr)
                .withColumn("page", lit(f"{scope} {table}"))
            )
    return reduce(DataFrame.union, pages)
