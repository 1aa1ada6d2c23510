"""Shared DuckDB SQL fragments for the reference queries defined alongside the jobs."""


def bucket_sql(width: int, column: str = "t") -> str:
    """Return SQL that floors `column` to a multiple of `width`, yielding null for non-finite values."""
    return f"CASE WHEN isfinite({column}) THEN CAST(floor({column} / {width}) * {width} AS BIGINT) END"


def _numeric_field_sql(field: str) -> str:
    is_number = f"json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN CAST(body ->> '$.{field}' AS DOUBLE) END AS {field}"


# `records`: one row per message with its `body` (null unless a JSON object), nine parsed fields and `batch_no`.
RECORDS_CTE = f"""
texts AS (SELECT *, try(decode(value)) AS text FROM position_messages),
bodies AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM texts),
records AS MATERIALIZED (
    SELECT msg_partition, msg_offset, arrived_at, value, body,
           body ->> '$.name' AS name, body ->> '$.orig' AS orig, body ->> '$.dest' AS dest,
           body ->> '$.link' AS link,
           CASE WHEN json_type(body, '$.dn') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.dn' AS INT) END AS dn,
           {_numeric_field_sql("t")}, {_numeric_field_sql("x")}, {_numeric_field_sql("s")}, {_numeric_field_sql("v")},
           CASE WHEN arrived_at < TIMESTAMPTZ '2025-03-10 08:03:00+00' THEN 0
                WHEN arrived_at < TIMESTAMPTZ '2025-03-10 08:06:00+00' THEN 1
                WHEN arrived_at < TIMESTAMPTZ '2025-03-10 08:09:00+00' THEN 2 ELSE 3 END AS batch_no
    FROM bodies)"""

FIELDS = "name, dn, orig, dest, t, link, x, s, v"
MOVING_FILTER = "v > 0 AND NOT isnan(v)"
REPLAYED_SUBQUERY = (
    f"(SELECT * FROM trajectory_log WHERE {MOVING_FILTER} AND NOT isnan(t))"
)
SPEED_AGGREGATES = (
    "count(*) AS vcount, avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed"
)
SUMMARY_AGGREGATES = "avg(v) AS average_speed, min(v) AS min_speed, max(v) AS max_speed, count(*) AS vehicle_records"
SPEED_RANK_EXPR = """row_number() OVER (
    ORDER BY average_speed IS NULL, isnan(average_speed), average_speed DESC, link NULLS LAST) AS position"""

# `readings`: log rows with a finite time and a finite, non-negative speed, joined to their road links.
READINGS_CTE = """
readings AS (
    SELECT * FROM trajectory_log JOIN road_links USING (link) WHERE isfinite(t) AND isfinite(v) AND v >= 0)"""

# `trips`: one row per platoon.
TRIPS_CTE = """
trips AS (
    SELECT name, min(orig) AS orig, min(dest) AS dest, max(dn) AS dn, min(t) AS first_t,
           min(t) FILTER (link = 'arrived') - min(t) AS seconds
    FROM trajectory_log WHERE name IS NOT NULL AND isfinite(t) GROUP BY name)"""


def track_cte(condition: str = "true", dedup_order: str = "link") -> str:
    """Build the `track` CTE: road readings deduplicated by name and time, with the prior one as struct `previous`."""
    return f"""
kept AS (
    SELECT * FROM trajectory_log JOIN road_links USING (link)
    WHERE name IS NOT NULL AND isfinite(t) AND {condition}
    QUALIFY row_number() OVER (PARTITION BY name, t ORDER BY {dedup_order}) = 1),
track AS (
    SELECT *, lag(struct_pack(t, link, x, v, end_node)) OVER (PARTITION BY name ORDER BY t) AS previous
    FROM kept)"""


def visits_cte(condition: str = "true", dedup_order: str = "link") -> str:
    """Build the `visits` CTE, which groups each platoon's consecutive readings on the same road into one row."""
    return f"""{track_cte(condition, dedup_order)},
numbered AS (
    SELECT *, count(*) FILTER (link IS DISTINCT FROM previous.link)
              OVER (PARTITION BY name ORDER BY t) AS visit_no
    FROM track),
visits AS (
    SELECT name, visit_no, link, start_node, end_node, length,
           min(t) AS entered_t, max(t) AS last_t, count(*) AS readings
    FROM numbered GROUP BY ALL)"""
