"""Jobs that persist statistics for the captured messages and serve lookups from the stored tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkpace.functions.codec import decode_positions
from linkpace.operators.limits import DEFAULT_LIMIT, MAX_LIMIT
from linkpace.operators.speed_stats import step_stats, window_stats
from linkpace.plans import shared_sql as sql
from linkpace.plans.common import BATCH_CUTS, BRIDGE_LINK, LIVE_START, OutputLayout
from linkpace.schemas import SPEED_FIELDS
from linkpace.serving import export, lookups
from linkpace.serving.requests import answer_requests, summarize_request_outcomes
from linkpace.sources.dataset import Dataset
from linkpace.sources.folders import Folder
from linkpace.sources.store import STATS, Store
from linkpace.streaming.consumer import start_step_stats_sink
from linkpace.streaming.replay import replay_capture

_STORED_SQL = f"""
WITH {sql.RECORDS_CTE},
stats AS (SELECT t, link, {sql.SPEED_AGGREGATES} FROM records GROUP BY ALL),
window_stats AS (SELECT {sql.bucket_sql(30)} AS window_start, link, {sql.SPEED_AGGREGATES} FROM records GROUP BY ALL)"""


def _store_with_step_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = OutputLayout(spark, output_dir).store()
    store.stats.replace(step_stats(Dataset(spark, data_dir).records(SPEED_FIELDS)))
    return store


def serve_step_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
    cuts: Sequence[datetime] = (LIVE_START, BATCH_CUTS[1]),
) -> DataFrame:
    """Stream per-timestep statistics into a changelog, then query the earliest timesteps.

    Each arrival time in `cuts` starts a new micro-batch. Returns the latest row for up to `limit` groups, ordered
    by time and link and numbered by `position`. A limit outside 1 to 500 is rejected.
    """
    output = OutputLayout(spark, output_dir)
    topic = output.capture_topic()
    store = output.store()
    records = decode_positions(topic.read_stream(output.checkpoint), SPEED_FIELDS)
    stats_sink = start_step_stats_sink(records, store, output.continuously())
    replay_capture(Dataset(spark, data_dir).messages(), cuts, topic, stats_sink.query)
    return lookups.query_stats(store, limit)


SERVE_STEP_STATS_SQL = f"""{_STORED_SQL}
SELECT *, CAST(row_number() OVER (ORDER BY t, link) AS INT) AS position FROM stats QUALIFY position <= 20"""


def serve_link_step_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    link: str = BRIDGE_LINK,
    limit: int = MAX_LIMIT,
) -> DataFrame:
    """Query the earliest stored per-timestep statistics for one link.

    Returns up to `limit` groups, ordered by time and numbered by `position`. The link must match exactly, and a
    link with no statistics raises an error.
    """
    return lookups.query_link_stats(
        _store_with_step_stats(spark, data_dir, output_dir), link, limit
    )


SERVE_LINK_STEP_STATS_SQL = f"""{_STORED_SQL}
SELECT *, CAST(row_number() OVER (ORDER BY t) AS INT) AS position
FROM stats WHERE link = '{BRIDGE_LINK}' QUALIFY position <= 500"""


def serve_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    link: str = BRIDGE_LINK,
) -> DataFrame:
    """Query stored window statistics with and without a link filter.

    Unions three lookups, labelled by `request`: 'all' has no filter, 'one' filters on `link`, and 'empty' filters
    on the empty string, which is matched literally. An unknown link returns no rows.
    """
    store = OutputLayout(spark, output_dir).store()
    store.window_stats.replace(
        window_stats(Dataset(spark, data_dir).records(SPEED_FIELDS))
    )
    results = {
        "all": lookups.query_window_stats(store),
        "one": lookups.query_window_stats(store, link, MAX_LIMIT),
        "empty": lookups.query_window_stats(store, ""),
    }
    labelled_results = [
        result.select(
            lit(request).alias("request"), "position", *store.window_stats.schema.names
        )
        for request, result in results.items()
    ]
    return reduce(DataFrame.union, labelled_results)


SERVE_WINDOW_STATS_SQL = f"""{_STORED_SQL},
asked (request, wanted, row_limit) AS (VALUES ('all', NULL, 20), ('one', '{BRIDGE_LINK}', 500), ('empty', '', 20))
SELECT request, CAST(row_number() OVER (PARTITION BY request ORDER BY window_start, link) AS INT) AS position,
       window_stats.*
FROM asked JOIN window_stats ON wanted IS NULL OR link = wanted QUALIFY position <= row_limit"""


def serve_link_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each link's speeds over the entire raw store, fastest first.

    Returns one row per link, ordered by `position`. The mean is computed over records, not over timestep means.
    """
    store = OutputLayout(spark, output_dir).store()
    store.load_raw(Dataset(spark, data_dir).records())
    return lookups.query_summary(store)


SERVE_LINK_SUMMARY_SQL = f"""
WITH {sql.RECORDS_CTE} SELECT *, {sql.SPEED_RANK_EXPR} FROM (SELECT link, {sql.SUMMARY_AGGREGATES} FROM records GROUP BY link)"""


def export_summary_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw store's full link summary as JSON Lines, fastest first, for clients outside Spark.

    Reads the export back and returns each line's `position`, raw text as `value`, five fields and reported `count`.
    """
    output = OutputLayout(spark, output_dir)
    store = output.store()
    export_folder = Folder(spark, output.path("summary"))
    store.load_raw(Dataset(spark, data_dir).records())
    export.export_summary(store, export_folder)
    return export.read_exported_summary(export_folder)


def step_stats_envelope(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Wrap the per-timestep lookup result in an API response envelope.

    Returns one row with the `count` of groups after applying the limit, and the groups as `data`.
    """
    return lookups.build_result_envelope(
        serve_step_stats(spark, data_dir, output_dir, limit)
    )


STEP_STATS_ENVELOPE_SQL = f"""{_STORED_SQL}
SELECT count(*) AS count, list(page ORDER BY t, link) AS data
FROM (SELECT * FROM stats ORDER BY t, link LIMIT 20) page"""


def link_response_envelopes(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Precompute the per-link lookup response for every link, to populate a cache.

    Returns one row per link with its first `limit` timesteps in order as `data`, and their `count`.
    """
    records = Dataset(spark, data_dir).records(SPEED_FIELDS)
    return lookups.build_link_envelopes(step_stats(records), limit)


LINK_RESPONSE_ENVELOPES_SQL = f"""{_STORED_SQL}
SELECT link, least(count(*), 20) AS count, list(stats ORDER BY t)[:20] AS data
FROM stats WHERE link IS NOT NULL GROUP BY link"""


def answer_lookup_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a log of service requests in one batch, to verify the service or measure response sizes.

    Returns one row per data request with its `status` (200, 404 for an unknown link, 422 for an invalid limit)
    and, for 200, the number of groups returned and their underlying record count.
    """
    store = _store_with_step_stats(spark, data_dir, output_dir)
    return answer_requests(Dataset(spark, data_dir).requests(), store.read_table(STATS))


ANSWER_LOOKUP_REQUESTS_SQL = f"""{_STORED_SQL},
offered AS (
    SELECT '/stats' AS endpoint, NULL AS wanted, vcount, row_number() OVER (ORDER BY t, link) AS place FROM stats
    UNION ALL
    SELECT '/stats/{{link}}', [link], vcount, row_number() OVER (PARTITION BY link ORDER BY t) FROM stats
    UNION ALL
    SELECT '/window-stats', NULL, vcount, row_number() OVER (ORDER BY window_start, link) FROM window_stats
    UNION ALL
    SELECT '/window-stats', [link], vcount, row_number() OVER (PARTITION BY link ORDER BY window_start)
    FROM window_stats
    UNION ALL
    SELECT '/summary', NULL, count(*), 0 FROM records GROUP BY link),
asked AS (
    SELECT request_id, endpoint,
           CASE WHEN endpoint NOT IN ('/stats', '/summary') AND link IS NOT NULL THEN [link] END AS wanted,
           CASE WHEN row_limit IS NULL OR endpoint = '/summary' THEN 20
                WHEN regexp_full_match(row_limit, '[0-9]+') AND TRY_CAST(row_limit AS INT) BETWEEN 1 AND 500
                THEN CAST(row_limit AS INT) END AS allowed
    FROM lookup_requests WHERE endpoint IN ('/stats', '/stats/{{link}}', '/window-stats', '/summary')),
answers AS (
    SELECT request_id, count(vcount) AS found, CAST(coalesce(sum(vcount), 0) AS BIGINT) AS covered,
           CASE WHEN allowed IS NULL THEN 422
                WHEN asked.endpoint = '/stats/{{link}}' AND count(vcount) = 0 THEN 404 ELSE 200 END AS status
    FROM asked LEFT JOIN (SELECT * FROM offered WHERE place <= 500) page
      ON page.endpoint = asked.endpoint AND page.wanted IS NOT DISTINCT FROM asked.wanted AND place <= allowed
    GROUP BY request_id, asked.endpoint, allowed)
SELECT request_id, status, if(status = 200, found, NULL) AS row_count, if(status = 200, covered, NULL) AS records
FROM answers"""


def lookup_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize client errors, empty responses and response volume by endpoint.

    Returns one row per endpoint and status with the number of requests, empty responses and rows sent.
    """
    store = _store_with_step_stats(spark, data_dir, output_dir)
    return summarize_request_outcomes(
        Dataset(spark, data_dir).requests(), store.read_table(STATS)
    )


LOOKUP_REQUEST_OUTCOMES_SQL = f"""
SELECT endpoint, status, count(*) AS requests, count(*) FILTER (row_count = 0) AS empty_answers,
       CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows_sent, coalesce(max(row_count), 0) AS largest_answer
FROM ({ANSWER_LOOKUP_REQUESTS_SQL}) JOIN lookup_requests USING (request_id) GROUP BY endpoint, status"""
