"""Jobs for platoon trajectory analysis: trips, routes, turns, stops and following gaps."""

from pyspark.sql import DataFrame, SparkSession

from linkpace.plans import shared_sql as sql
from linkpace.plans.common import BRIDGE_LINK
from linkpace.sources.dataset import Dataset
from linkpace.traffic import driving, flows, overview, passages, tracks, trips


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trajectory log to one row per trip.

    Each row has the origin, destination, platoon size, departure time, wait time, `outcome` ('arrived',
    'abandoned' or 'unfinished'), travel time, link count and mean speed.
    """
    data = Dataset(spark, data_dir)
    return trips.summarize_trips(data.log(), data.links())


TRIP_SUMMARIES_SQL = """
SELECT name, min(orig) AS orig, min(dest) AS dest, max(dn) AS dn, min(t) AS first_t,
       min(t) FILTER (on_road) - min(t) AS wait_seconds,
       CASE WHEN bool_or(link = 'arrived') THEN 'arrived' WHEN bool_or(link = 'abandoned') THEN 'abandoned'
            ELSE 'unfinished' END AS outcome,
       min(t) FILTER (link = 'arrived') - min(t) FILTER (on_road) AS travel_seconds,
       count(DISTINCT link) FILTER (on_road) AS link_count,
       avg(v) FILTER (on_road AND isfinite(v) AND v >= 0) AS mean_speed
FROM trajectory_log LEFT JOIN (SELECT link, true AS on_road FROM road_links) USING (link)
WHERE name IS NOT NULL AND isfinite(t) GROUP BY name"""


def run_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run by trip outcome, for comparing scenarios.

    Returns one row per outcome: trip and vehicle counts, vehicle time and distance travelled, and the delay
    relative to free flow, in seconds and as a share of vehicle time.
    """
    data = Dataset(spark, data_dir)
    return overview.summarize_by_outcome(data.log(), data.links())


RUN_OUTCOME_REPORT_SQL = f"""
WITH {sql.READINGS_CTE},
driven AS (
    SELECT name, sum(5 * dn) AS seconds, sum(5 * dn * v) AS metres,
           sum(5 * dn * (free_flow_speed - v) / free_flow_speed) FILTER (v < free_flow_speed) AS lost
    FROM readings WHERE dn > 0 AND free_flow_speed > 0 GROUP BY name)
SELECT outcome, count(*) AS trips, CAST(coalesce(sum(dn), 0) AS BIGINT) AS vehicles,
       CAST(coalesce(sum(seconds), 0) AS BIGINT) AS vehicle_seconds, coalesce(sum(metres), 0) AS vehicle_metres,
       coalesce(sum(lost), 0) AS delay_seconds, delay_seconds / sum(seconds) AS delay_share
FROM ({TRIP_SUMMARIES_SQL}) LEFT JOIN driven USING (name) GROUP BY outcome"""


def od_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination (OD) travel time matrix.

    Returns one row per OD pair with trips: trip and vehicle counts, and the mean, exact median and exact 95th
    percentile duration of completed trips. Durations include the wait before departure.
    """
    return trips.compute_travel_time_matrix(Dataset(spark, data_dir).log())


OD_TRAVEL_TIME_MATRIX_SQL = f"""
WITH {sql.TRIPS_CTE}
SELECT orig, dest, count(*) AS trips, CAST(coalesce(sum(dn), 0) AS BIGINT) AS vehicles,
       count(seconds) AS completed_trips, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(50 * count(seconds) + 99) // 100] AS median_seconds,
       list(seconds ORDER BY seconds)[(95 * count(seconds) + 99) // 100] AS p95_seconds
FROM trips WHERE orig IS NOT NULL AND dest IS NOT NULL GROUP BY orig, dest"""


def demand_vs_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned demand with actual departures.

    Returns one row per origin, destination and five-minute period with demand or departures. Each demand slot is
    prorated across the periods it overlaps.
    """
    data = Dataset(spark, data_dir)
    return trips.compare_demand_to_departures(data.demand(), data.log())


DEMAND_VS_DEPARTURES_SQL = f"""
WITH {sql.TRIPS_CTE},
planned AS (
    SELECT orig, dest, period_start, sum(demand * overlap) AS vehicles
    FROM (SELECT *, least(times.t_end, period_start + 300) - greatest(times.t_start, period_start) AS overlap
          FROM (SELECT *, unnest(range(0, 3600, 300)) AS period_start FROM demand_slots))
    WHERE isfinite(times.t_start) AND isfinite(times.t_end) AND isfinite(demand) AND demand > 0 AND overlap > 0
    GROUP BY ALL),
departed AS (
    SELECT orig, dest, {sql.bucket_sql(300, "first_t")} AS period_start, count(*) AS n, sum(dn) AS vehicles
    FROM trips WHERE first_t >= 0 AND first_t < 3600 GROUP BY ALL)
SELECT orig, dest, period_start, coalesce(planned.vehicles, 0) AS planned_vehicles,
       coalesce(n, 0) AS departed_trips, CAST(coalesce(departed.vehicles, 0) AS BIGINT) AS departed_vehicles
FROM planned FULL JOIN departed USING (orig, dest, period_start) WHERE orig IS NOT NULL AND dest IS NOT NULL"""


def link_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into link traversals with entry time and travel time.

    Returns one row per platoon and `visit_no`. The next link and the travel time are null for a platoon's last
    visit.
    """
    data = Dataset(spark, data_dir)
    return tracks.build_traversals(data.log(), data.links())


LINK_TRAVERSALS_SQL = f"""
WITH {sql.visits_cte()}
SELECT name, CAST(visit_no AS INT) AS visit_no, link, entered_t, last_t, readings,
       lead(link) OVER trip AS next_link, lead(entered_t) OVER trip - entered_t AS travel_seconds
FROM visits WINDOW trip AS (PARTITION BY name ORDER BY entered_t)"""


def cumulative_link_counts(
    spark: SparkSession, data_dir: str, width: int = 60
) -> DataFrame:
    """Compute cumulative entry and exit curves per link, from which load and travel time can be derived.

    Returns one row per link and window with an entry or exit: both counts, their running totals, and the platoons
    on the link at the end of the window. Trips still in progress when the run ends have no exit from their last link.
    """
    data = Dataset(spark, data_dir)
    return passages.compute_cumulative_counts(data.log(), data.links(), width)


CUMULATIVE_LINK_COUNTS_SQL = f"""
WITH stays AS (
    SELECT link, {sql.bucket_sql(60, "entered_t")} AS came,
           {sql.bucket_sql(60, "coalesce(entered_t + travel_seconds, last_t + 5)")} AS went,
           next_link IS NOT NULL OR EXISTS (
               FROM trajectory_log later WHERE later.name = visit.name AND isfinite(t) AND t > last_t
               AND later.link IN ('arrived', 'abandoned')) AS has_left
    FROM ({LINK_TRAVERSALS_SQL}) visit),
counted AS (
    SELECT link, window_start, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits
    FROM (SELECT link, came AS window_start, count(*) AS entries FROM stays GROUP BY ALL)
    FULL JOIN (SELECT link, went AS window_start, count(*) AS exits FROM stays WHERE has_left GROUP BY ALL)
    USING (link, window_start))
SELECT *, CAST(sum(entries) OVER so_far AS BIGINT) AS total_entries,
       CAST(sum(exits) OVER so_far AS BIGINT) AS total_exits, total_entries - total_exits AS platoons_on_link
FROM counted WINDOW so_far AS (PARTITION BY link ORDER BY window_start)"""


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time reliability metrics for each link.

    Returns one row per link: median and 95th percentile traversal time, `buffer_index` ((p95 - median) / median)
    and `planning_time_index` (p95 / free-flow time).
    """
    data = Dataset(spark, data_dir)
    return passages.compute_travel_time_reliability(data.log(), data.links())


TRAVEL_TIME_RELIABILITY_SQL = f"""
SELECT link, count(*) AS passages,
       list(travel_seconds ORDER BY travel_seconds)[(50 * count(*) + 99) // 100] AS median_seconds,
       list(travel_seconds ORDER BY travel_seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
       (p95_seconds - median_seconds) / median_seconds AS buffer_index,
       p95_seconds * free_flow_speed / nullif(length, 0) AS planning_time_index
FROM ({LINK_TRAVERSALS_SQL}) JOIN road_links USING (link)
WHERE next_link IS NOT NULL GROUP BY link, length, free_flow_speed"""


def route_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the routes of completed trips and compute each route's share of traffic.

    Returns one row per `route` (links joined by '>'): its start and end nodes, trip count, mean duration and
    `share` of the trips between those nodes.
    """
    data = Dataset(spark, data_dir)
    return flows.summarize_completed_routes(data.log(), data.links())


ROUTE_SHARES_SQL = f"""
WITH {sql.visits_cte()},
driven AS (
    SELECT string_agg(link, '>' ORDER BY visit_no) AS route, arg_min(start_node, visit_no) AS from_node,
           arg_max(end_node, visit_no) AS to_node, max(last_t) - min(entered_t) AS seconds
    FROM visits WHERE name IN (SELECT name FROM trajectory_log WHERE link = 'arrived') GROUP BY name)
SELECT route, from_node, to_node, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_node, to_node) AS share, avg(seconds) AS mean_seconds
FROM driven GROUP BY route, from_node, to_node"""


def turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count turning movements at each junction, for signal timing and lane design.

    Returns one row per 15-minute window, approach and exit, with the turn count and its `share` of the approach.
    """
    data = Dataset(spark, data_dir)
    return flows.count_turns(data.log(), data.links())


TURNING_MOVEMENTS_SQL = f"""
WITH {sql.track_cte()},
counted AS (
    SELECT {sql.bucket_sql(900)} AS window_start, previous.link AS from_link, link AS to_link, start_node AS node,
           count(*) AS turns
    FROM track WHERE link != previous.link AND start_node = previous.end_node GROUP BY ALL)
SELECT *, turns / sum(turns) OVER (PARTITION BY window_start, from_link) AS share FROM counted"""


def selected_link_flows(
    spark: SparkSession, data_dir: str, link: str = BRIDGE_LINK
) -> DataFrame:
    """Run a select link analysis to find the upstream and downstream links that closing `link` would affect.

    Returns one row per other link used by platoons that traverse `link`: the total platoon count, how many of
    them also use `link`, and how many of those were observed before and after entering `link`.
    """
    data = Dataset(spark, data_dir)
    return flows.compute_select_link_flows(data.log(), data.links(), link)


SELECTED_LINK_FLOWS_SQL = f"""
WITH seen AS (
    SELECT name, link, t, min(t) FILTER (link = '{BRIDGE_LINK}') OVER (PARTITION BY name) AS entry_t
    FROM trajectory_log JOIN road_links USING (link) WHERE name IS NOT NULL AND isfinite(t))
SELECT link, count(DISTINCT name) AS platoons, count(DISTINCT name) FILTER (entry_t IS NOT NULL) AS users,
       count(DISTINCT name) FILTER (t < entry_t) AS users_before,
       count(DISTINCT name) FILTER (t > entry_t) AS users_after, users / platoons AS user_share
FROM seen WHERE link != '{BRIDGE_LINK}' GROUP BY link HAVING users > 0"""


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stop episodes of each platoon.

    Returns one row per stop with its start time, link and duration, and whether the platoon resumed moving.
    """
    data = Dataset(spark, data_dir)
    return driving.find_standstills(data.log(), data.links())


STOP_EPISODES_SQL = f"""
WITH {sql.track_cte("isfinite(v) AND v >= 0", "link, v")},
numbered AS (
    SELECT *, max(t) FILTER (v > 0) OVER (PARTITION BY name) AS last_moving_t,
           row_number() OVER (PARTITION BY name ORDER BY t)
               - row_number() OVER (PARTITION BY name, link, v = 0 ORDER BY t) AS spell
    FROM track)
SELECT name, min(t) AS start_t, link, count(*) AS readings, max(t) - min(t) + 5 AS stop_seconds,
       coalesce(last_moving_t > max(t), false) AS resumed
FROM numbered WHERE v = 0 GROUP BY name, link, spell, last_moving_t"""


def leader_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Following gaps and near-collisions per road.

    A platoon's leader is the next one ahead on its road at the same time. Returns one row per road with the mean
    and least gap and `close_calls`, the gaps that would close within three seconds.
    """
    data = Dataset(spark, data_dir)
    return driving.compute_following_gaps(data.log(), data.links())


LEADER_GAPS_SQL = f"""
WITH {sql.track_cte("isfinite(v) AND v >= 0 AND isfinite(x)", "link, x, v")},
spots AS (SELECT link, t, x, arg_min(v, name) AS v FROM kept GROUP BY ALL),
followed AS (
    SELECT kept.link, spots.x - kept.x AS gap, kept.v - spots.v AS closing
    FROM kept ASOF JOIN spots ON kept.link = spots.link AND kept.t = spots.t AND kept.x < spots.x)
SELECT link, count(*) AS followers, avg(gap) AS mean_gap, min(gap) AS min_gap,
       count(*) FILTER (gap < 3 * closing) AS close_calls
FROM followed GROUP BY link"""


def virtual_detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a detector at each link's midpoint, for comparison with real detector counts.

    Returns one row per link and five-minute window with crossings: platoon and vehicle counts, and the arithmetic
    and harmonic mean speed.
    """
    data = Dataset(spark, data_dir)
    return driving.count_midpoint_crossings(data.log(), data.links())


VIRTUAL_DETECTOR_COUNTS_SQL = f"""
WITH {sql.track_cte("isfinite(x) AND dn > 0", "link, x, dn")}
SELECT link, {sql.bucket_sql(300)} AS window_start, count(*) AS crossings, CAST(sum(dn) AS BIGINT) AS vehicles,
       avg((x - previous.x) / (t - previous.t)) AS mean_speed,
       1 / avg((t - previous.t) / (x - previous.x)) AS harmonic_speed
FROM track WHERE link = previous.link AND previous.x < length / 2 AND x >= length / 2
GROUP BY link, window_start"""
