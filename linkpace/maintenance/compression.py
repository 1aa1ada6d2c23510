"""Compress a log by dropping readings that can be interpolated from the remaining ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, explode, expr, sort_array, struct

from linkpace.functions.numeric import is_finite
from linkpace.traffic.tracks import build_tracks

# Longer visits are simplified in chunks of this many readings, which bounds the work per reading and per task.
_MAX_SEGMENT_POINTS = 256


def simplify_trajectories(
    log: DataFrame, links: DataFrame, tolerance_metres: float = 10.0
) -> DataFrame:
    """Return the fewest readings per link visit needed to linearly interpolate the rest within `tolerance_metres`.

    Each visit keeps its first and last reading. Very long visits also keep the endpoints of each chunk.
    """
    if not tolerance_metres >= 0:
        raise ValueError("the tolerance must be 0 or more")
    numbered = (
        build_tracks(log.filter(is_finite("x")), links, ["x"])
        .previous(previous_link="link")
        .running("visit_no", "sum", "if(link <=> previous_link, 0, 1)")
        .running("place", "sum", "1")
        .running("first_place", "max", "if(link <=> previous_link, 0, place)")
        .rows
    )
    chunks = numbered.groupBy(
        "name",
        "visit_no",
        "link",
        expr(f"(place - first_place) div {_MAX_SEGMENT_POINTS}"),
    )
    return (
        chunks.agg(sort_array(collect_list(struct("t", "x"))).alias("points"))
        .withColumn("best", explode(array(expr(_min_segments_sql(tolerance_metres)))))
        .select("*", explode(expr(_BACKTRACK_SQL)).alias("kept"))
        .selectExpr(
            "name",
            "points[kept].t AS t",
            "int(visit_no) AS visit_no",
            "link",
            "points[kept].x AS x",
        )
    )


def _min_segments_sql(tolerance: float) -> str:
    """Build SQL that computes the minimum number of line segments needed to reach each element of `points`.

    Each result is encoded as that count times `_MAX_SEGMENT_POINTS`, plus the start index of the last segment.
    Scanning backwards from a point, each intermediate point narrows the range of slopes that stay within tolerance.
    """
    dt_sql = "(points[j].t - points[i].t)"
    dx_sql = "(points[j].x - points[i].x)"
    candidate_sql = (
        f"(best[i] - best[i] % {_MAX_SEGMENT_POINTS} + {_MAX_SEGMENT_POINTS} + i)"
    )
    merge_sql = f"""struct(
        greatest(cone.low, ({dx_sql} - double('{tolerance}')) / {dt_sql}) AS low,
        least(cone.high, ({dx_sql} + double('{tolerance}')) / {dt_sql}) AS high,
        if(i = j - 1 OR ({dx_sql} / {dt_sql} >= cone.low AND {dx_sql} / {dt_sql} <= cone.high),
           least(cone.fewest, {candidate_sql}), cone.fewest) AS fewest)"""
    initial_sql = f"struct(double('-inf') AS low, double('inf') AS high, {_MAX_SEGMENT_POINTS**2 + _MAX_SEGMENT_POINTS} AS fewest)"
    min_cost_sql = f"aggregate(sequence(j - 1, 0, -1), {initial_sql}, (cone, i) -> {merge_sql}).fewest"
    return f"""aggregate(sequence(0, size(points) - 1), array_repeat(0, 0),
                         (best, j) -> array_append(best, if(j = 0, 0, {min_cost_sql})))"""


_BACKTRACK_SQL = f"""aggregate(points, array(size(points) - 1),
                             (kept, point) -> if(kept[0] = 0, kept, array_prepend(kept, best[kept[0]] % {_MAX_SEGMENT_POINTS})))"""
