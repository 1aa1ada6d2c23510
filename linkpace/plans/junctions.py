"""Jobs that evaluate approach performance and signal timing plans at signalled junctions."""

from pyspark.sql import DataFrame, SparkSession

from linkpace.plans import shared_sql as sql
from linkpace.sources.dataset import Dataset
from linkpace.traffic import signals

# The `signalled` CTE selects readings on links whose end node has a valid signal plan.
_SIGNALLED_SQL = f"""
WITH {sql.READINGS_CTE},
signalled AS (
    SELECT readings.*, node, signal_plan, list_sum(signal_plan) AS cycle
    FROM readings JOIN road_nodes ON node = end_node
    WHERE list_min(signal_plan) > 0 AND list_count(signal_plan) = len(signal_plan))"""


def signal_phase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic near the stop line during green and red phases to check signal compliance.

    Returns one row per signalled approach and `light`, covering the last 100 metres of the approach: total and
    stopped reading counts, and mean speed.
    """
    data = Dataset(spark, data_dir)
    return signals.compute_phase_stats(data.log(), data.links(), data.nodes())


SIGNAL_PHASE_STATS_SQL = f"""{_SIGNALLED_SQL},
phased AS (SELECT *, t - floor(t / cycle) * cycle AS phase FROM signalled WHERE x BETWEEN length - 100 AND length)
SELECT link,
       if(signal_group = len([n FOR n IN range(len(signal_plan)) IF list_sum(signal_plan[:n + 1]) <= phase]),
          'green', 'red') AS light,
       node, count(*) AS records, count(*) FILTER (v = 0) AS stopped_records, avg(v) AS mean_speed
FROM phased GROUP BY ALL"""


def infer_signal_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each signal's cycle length from the periodicity of upstream stops, to audit its configured plan.

    Returns one row per signal with at least 100 stopped readings: the planned and estimated cycle length. The
    estimate ranges from 20 to 150 seconds and is computed independently of the plan.
    """
    data = Dataset(spark, data_dir)
    return signals.audit_cycles(data.log(), data.links(), data.nodes())


def signal_split_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count split failures (green phases too short to clear the queue) to find candidates for retiming.

    Returns one row per signalled approach: the number of cycles with traffic, and the count and share of those in
    which a platoon was still stopped during the last green timestep.
    """
    data = Dataset(spark, data_dir)
    return signals.count_cycle_failures(data.log(), data.links(), data.nodes())


SIGNAL_SPLIT_FAILURES_SQL = f"""{_SIGNALLED_SQL},
greens AS (
    SELECT link, node, t, v, list_sum(signal_plan[:signal_group + 1]) AS first_end,
           floor((t - first_end + signal_plan[signal_group + 1]) / cycle) * cycle + first_end AS green_end
    FROM signalled WHERE signal_group BETWEEN 0 AND len(signal_plan) - 1)
SELECT link, node, count(DISTINCT green_end) AS cycles,
       count(DISTINCT green_end) FILTER (v = 0 AND t >= green_end - 5 AND t < green_end) AS failed_cycles,
       failed_cycles / cycles AS failure_share
FROM greens GROUP BY link, node"""


def junction_service_levels(
    spark: SparkSession, data_dir: str, width: int = 900
) -> DataFrame:
    """Assign each signalled junction a level of service (A to F) based on delay per vehicle.

    Returns one row per junction and window: the vehicle count on its approaches, the delay per vehicle in seconds
    relative to free flow, and the `service_level`.
    """
    data = Dataset(spark, data_dir)
    return signals.compute_service_levels(data.log(), data.links(), data.nodes(), width)


JUNCTION_SERVICE_LEVELS_SQL = f"""{_SIGNALLED_SQL},
platoons AS (
    SELECT node, {sql.bucket_sql(900)} AS window_start, max(dn) AS size,
           sum(5 * dn * (free_flow_speed - least(v, free_flow_speed)) / free_flow_speed) AS lost
    FROM signalled WHERE name IS NOT NULL AND dn > 0 AND free_flow_speed > 0 GROUP BY node, window_start, name),
delays AS (
    SELECT node, window_start, CAST(sum(size) AS BIGINT) AS vehicles,
           round(sum(lost) / sum(size), 9) AS delay_per_vehicle
    FROM platoons GROUP BY node, window_start)
SELECT *, 'ABCDEF'[1 + len([bound FOR bound IN [10, 20, 35, 55, 80] IF delay_per_vehicle > bound])] AS service_level
FROM delays"""
