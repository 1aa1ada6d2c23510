"""Schemas and constants for the traffic data. Units are metres and seconds."""

# A position record is one reading of one platoon (a group of vehicles that travel together).
POSITION_TYPES = {
    "name": "string",  # platoon ID
    "dn": "int",  # number of vehicles in the platoon
    "orig": "string",  # trip origin node
    "dest": "string",  # trip destination node
    "t": "double",  # seconds since the start of the run
    "link": "string",  # current road link, or a status value
    "x": "double",  # position along the link
    "s": "double",  # spacing to the platoon ahead
    "v": "double",  # speed
}
POSITION_FIELDS = tuple(POSITION_TYPES)

# The only fields required to compute speed statistics.
SPEED_FIELDS = ("t", "link", "v")


def position_schema(fields: tuple[str, ...] = POSITION_FIELDS) -> str:
    """Return the DDL schema for the given position record fields (all by default)."""
    return ", ".join(f"{field} {POSITION_TYPES[field]}" for field in fields)


POSITION_SCHEMA = position_schema()
MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, arrived_at timestamp, value binary"
)
ROAD_NODE_SCHEMA = "node string, x double, y double, signal_plan array<int>"
ROAD_LINK_SCHEMA = (
    "link string, start_node string, end_node string, length double, free_flow_speed double, "
    "jam_density double, number_of_lanes int, signal_group int"
)
DEMAND_SLOT_SCHEMA = "orig string, dest string, times struct<t_start: double, t_end: double>, demand double"
LOOKUP_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, endpoint string, link string, row_limit string"

_SPEED_MEASURES = "vcount bigint, vspeed double, min_speed double, max_speed double"
STEP_STATS_SCHEMA = f"t double, link string, {_SPEED_MEASURES}"
STEP_KEY = ("t", "link")
WINDOW_STATS_SCHEMA = f"window_start bigint, link string, {_SPEED_MEASURES}"
WINDOW_KEY = ("window_start", "link")

# Sort columns that define a total order over a topic's messages, earliest first.
ARRIVAL_ORDER = ("arrived_at", "msg_partition", "msg_offset")

# Sentinel values of `link` for platoons that are not on a road.
STATUS_LINKS = ("at_origin", "arrived", "abandoned")

STEP_SECONDS = 5
WINDOW_SECONDS = 30
RUN_SECONDS = 3600
