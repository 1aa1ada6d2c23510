"""Jobs that compute road-level traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from linkpace.plans import shared_sql as sql
from linkpace.plans.common import OutputLayout
from linkpace.schemas import SPEED_FIELDS
from linkpace.sources.dataset import Dataset
from linkpace.traffic import congestion, grids, overview, roads, sketches


def link_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all roads by total vehicle delay relative to free flow, to prioritize congestion relief.

    Returns one row per road, including unused roads, with vehicle time, vehicle distance, delay and delay rank.
    Ties share a rank.
    """
    dataset = Dataset(spark, data_dir)
    return roads.rank_by_delay(dataset.log(), dataset.links())


LINK_DELAY_RANKING_SQL = """
SELECT link, CAST(coalesce(sum(5 * dn), 0) AS BIGINT) AS vehicle_seconds,
       coalesce(sum(5 * dn * v), 0) AS vehicle_metres,
       coalesce(sum(5 * dn * (free_flow_speed - v)) FILTER (v < free_flow_speed), 0) / free_flow_speed
           AS delay_seconds,
       rank() OVER (ORDER BY delay_seconds DESC) AS delay_rank
FROM road_links LEFT JOIN (SELECT * FROM trajectory_log WHERE dn > 0 AND isfinite(v) AND v >= 0) USING (link)
WHERE free_flow_speed > 0 GROUP BY link, free_flow_speed"""


def slowest_links_per_window(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Find the roads with the lowest ratio of mean to free-flow speed in each five-minute window.

    Returns the `top` roads per window, ranked slowest first by `position`, among those with at least five readings.
    """
    dataset = Dataset(spark, data_dir)
    return roads.find_slowest_links(dataset.log(), dataset.links(), top)


SLOWEST_LINKS_PER_WINDOW_SQL = f"""
WITH {sql.READINGS_CTE},
ratios AS (
    SELECT {sql.bucket_sql(300)} AS window_start, link, count(*) AS records, avg(v) AS mean_speed,
           avg(v) / free_flow_speed AS speed_ratio
    FROM readings WHERE free_flow_speed > 0 GROUP BY window_start, link, free_flow_speed HAVING records >= 5)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY speed_ratio, link) AS INT) AS position,
       link, records, mean_speed, speed_ratio
FROM ratios QUALIFY position <= 10"""


def link_flow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of each road's fundamental diagram, for use in capacity estimation.

    Returns one row per road and 30-second window: density in vehicles per metre, flow in vehicles per second,
    space-mean speed, and `saturation`, the density as a fraction of jam density.
    """
    dataset = Dataset(spark, data_dir)
    return roads.compute_flow_density(dataset.log(), dataset.links())


LINK_FLOW_DENSITY_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT link, {sql.bucket_sql(30)} AS window_start, sum(5 * dn) / (30 * length) AS density,
       sum(5 * dn * v) / (30 * length) AS flow, flow / density AS space_mean_speed,
       density / nullif(greatest(jam_density * coalesce(number_of_lanes, 1), 0), 0) AS saturation
FROM readings WHERE dn > 0 AND length > 0 GROUP BY link, window_start, length, jam_density, number_of_lanes"""


def network_fundamental_diagram(
    spark: SparkSession, data_dir: str, width: int = 60
) -> DataFrame:
    """Compute the network fundamental diagram, which shows when adding vehicles stops increasing production.

    Returns one row per window: the mean numbers of vehicles driving and waiting to depart, `production` in
    vehicle-metres per second, the counts of used and congested roads, and the mean speed.
    """
    dataset = Dataset(spark, data_dir)
    return overview.compute_network_load(dataset.log(), dataset.links(), width)


NETWORK_FUNDAMENTAL_DIAGRAM_SQL = f"""
WITH {sql.READINGS_CTE},
used AS (
    SELECT {sql.bucket_sql(60)} AS window_start, sum(dn) / 12 AS vehicles, sum(dn * v) / sum(dn) AS speed,
           speed < free_flow_speed / 2 AS slow
    FROM readings WHERE dn > 0 GROUP BY window_start, link, free_flow_speed),
queued AS (
    SELECT {sql.bucket_sql(60)} AS window_start, sum(dn) / 12 AS waiting
    FROM trajectory_log WHERE link = 'at_origin' AND isfinite(t) AND dn > 0 GROUP BY window_start)
SELECT window_start, coalesce(sum(vehicles), 0) AS driving_vehicles, coalesce(max(waiting), 0) AS waiting_vehicles,
       coalesce(sum(vehicles * speed), 0) AS production, count(speed) AS used_links,
       count(*) FILTER (slow) AS congested_links, sum(vehicles * speed) / sum(vehicles) AS mean_speed
FROM used FULL JOIN queued USING (window_start) GROUP BY window_start"""


def fit_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each road by fitting a linear regression of speed on density.

    Returns one row per road with at least two distinct densities: the `intercept` (speed at zero density), the
    `slope`, and R-squared.
    """
    dataset = Dataset(spark, data_dir)
    return roads.speed_density_fit(dataset.log(), dataset.links())


FIT_SPEED_DENSITY_SQL = f"""
WITH {sql.READINGS_CTE},
samples AS (
    SELECT link, sum(dn) / length AS density, avg(v) AS speed
    FROM readings WHERE dn > 0 AND length > 0 GROUP BY link, length, t)
SELECT link, count(*) AS points, regr_intercept(speed, density) AS intercept, regr_slope(speed, density) AS slope,
       CASE WHEN count(DISTINCT speed) > 1 THEN regr_r2(speed, density) END AS r_squared
FROM samples GROUP BY link HAVING count(DISTINCT density) > 1"""


def gap_filled_link_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 30-second speed series for each road from the live run, for routing and charts.

    Returns one row per road and window of the run. `source` is 'observed', 'carried' (forward-filled for up to two
    minutes), or 'free_flow'.
    """
    dataset = Dataset(spark, data_dir)
    return roads.fill_speed_gaps(dataset.records(SPEED_FIELDS), dataset.links())


GAP_FILLED_LINK_SPEEDS_SQL = f"""
WITH {sql.RECORDS_CTE},
observed AS (
    SELECT link, {sql.bucket_sql(30)} AS seen_start, count(*) AS seen, avg(v) AS seen_speed
    FROM records WHERE isfinite(v) AND t >= 0 AND t < 3600 GROUP BY ALL),
grid AS (SELECT link, free_flow_speed, unnest(range(0, 3600, 30)) AS window_start FROM road_links)
SELECT grid.link, window_start, if(seen_start = window_start, seen, 0) AS records,
       if(window_start - seen_start <= 120, seen_speed, free_flow_speed) AS speed,
       CASE WHEN seen_start = window_start THEN 'observed' WHEN window_start - seen_start <= 120 THEN 'carried'
            ELSE 'free_flow' END AS source
FROM grid ASOF LEFT JOIN observed ON grid.link = observed.link AND window_start >= seen_start"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect congestion episodes on each road, with their duration and severity.

    An episode is a run of consecutive 30-second windows below half the free-flow speed. Returns one row per
    episode with its start, end, record count, mean speed and lowest window speed.
    """
    dataset = Dataset(spark, data_dir)
    return congestion.find_congestion_episodes(dataset.log(), dataset.links())


CONGESTION_EPISODES_SQL = f"""
WITH {sql.READINGS_CTE},
slow AS (
    SELECT link, {sql.bucket_sql(30)} AS window_start, count(*) AS n, sum(v) AS total, avg(v) AS speed
    FROM readings GROUP BY link, free_flow_speed, window_start HAVING speed < free_flow_speed / 2),
numbered AS (
    SELECT *, window_start - 30 * row_number() OVER (PARTITION BY link ORDER BY window_start) AS episode FROM slow)
SELECT link, min(window_start) AS start_t, max(window_start) + 30 AS end_t, CAST(sum(n) AS BIGINT) AS records,
       sum(total) / sum(n) AS mean_speed, min(speed) AS worst_speed
FROM numbered GROUP BY link, episode"""


def queue_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each road's standing queues, to find those at risk of spilling back into the upstream junction.

    Returns one row per road that had a queue: the number of queued timesteps, the mean and maximum queue length
    measured from the road's end, the peak time, and the maximum platoon count.
    """
    dataset = Dataset(spark, data_dir)
    return congestion.summarize_queues(dataset.log(), dataset.links())


QUEUE_LENGTHS_SQL = f"""
WITH {sql.READINGS_CTE},
queues AS (
    SELECT link, t, length - min(x) AS reach, count(DISTINCT name) AS platoons
    FROM readings WHERE name IS NOT NULL AND v = 0 AND x BETWEEN 0 AND length GROUP BY link, length, t)
SELECT link, count(*) AS queued_steps, avg(reach) AS mean_reach, max(reach) AS max_reach,
       first(t ORDER BY reach DESC, t) AS peak_t, max(platoons) AS max_platoons
FROM queues GROUP BY link"""


def time_space_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each road's time-space diagram, in which jams appear as bands propagating upstream.

    Returns one row per road, one-minute window and 100-metre segment with readings, giving the exact median speed
    and the share of stopped readings.
    """
    dataset = Dataset(spark, data_dir)
    return grids.build_time_space_grid(dataset.log(), dataset.links())


TIME_SPACE_SPEED_GRID_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT link, {sql.bucket_sql(60)} AS window_start, {sql.bucket_sql(100, "x")} AS x_start, count(*) AS records,
       median(v) AS median_speed, count(*) FILTER (v = 0) / count(*) AS stopped_share
FROM readings WHERE x BETWEEN 0 AND length GROUP BY link, window_start, x_start"""


def map_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate map coordinates for each reading and aggregate into a speed heatmap.

    Returns one row per five-minute window and 250-metre cell with readings, giving the record count, distinct road
    count and mean speed.
    """
    dataset = Dataset(spark, data_dir)
    return grids.build_speed_heatmap(dataset.log(), dataset.links(), dataset.nodes())


MAP_SPEED_GRID_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT {sql.bucket_sql(300)} AS window_start,
       CAST(floor((a.x + ((b.x - a.x) * readings.x) / length) / 250) AS BIGINT) AS cell_x,
       CAST(floor((a.y + ((b.y - a.y) * readings.x) / length) / 250) AS BIGINT) AS cell_y,
       count(*) AS records, count(DISTINCT link) AS link_count, avg(v) AS mean_speed
FROM readings JOIN road_nodes a ON a.node = start_node JOIN road_nodes b ON b.node = end_node
WHERE readings.x BETWEEN 0 AND length AND length > 0 AND isfinite(a.x + a.y + b.x + b.y) GROUP BY ALL"""


def approx_distinct_platoons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct platoon counts from compact stored sketches, which can be merged without rescanning the log.

    Returns a rollup at three `level`s: per link and five-minute window, per link, and overall. `records` is exact,
    and `platoons` has a standard error below 1%.
    """
    table = OutputLayout(spark, output_dir).table("platoon_sketches")
    return sketches.estimate_distinct_platoons(
        table.replace(sketches.build_platoon_sketches(Dataset(spark, data_dir).log()))
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds for each link, as used in speed-limit studies.

    Returns one row per link of the live run. Each estimate is an observed speed within 0.1% of the true rank.
    """
    return sketches.estimate_speed_percentiles(
        Dataset(spark, data_dir).records(("link", "v"))
    )
