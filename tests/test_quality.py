"""Test stored audit outputs and compare field type profiling with Python's JSON parser."""

import json
from collections import Counter

from linkpace.plans import quality
from linkpace.quality import log_audit, topic_audit
from linkpace.quality.quarantine import ValidatedMessages
from linkpace.schemas import POSITION_FIELDS
from tests.support import (
    NAN,
    assert_rows,
    connect_duckdb,
    make_links_df,
    make_log_df,
    make_messages_df,
    make_nodes_df,
    make_reading,
    make_road,
)

JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def profile_fields_in_python(payloads) -> list[tuple]:
    counts = Counter()
    for payload in filter(None, payloads):
        try:
            parsed = json.loads(payload.decode())
        except ValueError:
            continue
        if isinstance(parsed, dict):
            counts.update(
                (field, JSON_TYPES.get(type(value), "null"))
                for field, value in parsed.items()
            )
    return [
        (field, json_type, count, field in POSITION_FIELDS)
        for (field, json_type), count in counts.items()
    ]


def test_field_profile_matches_python_for_edge_case_payloads(spark):
    # Synthetic payloads, some intentionally malformed.
    payloads = [
        b'{"a": "5", "b": 5, "c": 5.0, "d": 5e0, "e": -0, "f": 123456789012345678901234567890, "g": 1e999}',
        b'{"a": NaN, "b": "NaN", "c": -Infinity, "d": "true", "e": true, "f": false, "g": null, "h": "null"}',
        b'{"a": [1, {"inner": 2}], "b": "[1]", "c": {"inner": "x"}, "d": "{", "": "", "T": 1, "t": 1}',
        b'{"twice": 1, "other": 2, "twice": "again", "twice": null, "\\u0074": 1, "t": "escaped and plain"}',
        b'{"q\\"uote": "ends with \\\\", "next": 1}',
        json.dumps({"long": '\\"' * 20_000, "ünï": 1}, ensure_ascii=False).encode(),
        b'{"cut": "short',
        b'{"a": 1} tail',
        b'{"t":5,"link":"AB","v":3},"x":1',
        b'{"t":5,"link":"AB","v":3},"_whole":true} junk',
        b'{"t": 5, "x": +INF}',
        b'{"v": "+INF", "name": 1.50, "_seal": 1}',
        b'{"a": "\xff"}',
        b'[{"a": 1}]',
        b"{}",
        None,
    ]
    assert_rows(
        topic_audit.profile_field_types(make_messages_df(spark, payloads)),
        profile_fields_in_python(payloads),
    )


def test_field_profile_matches_python_for_captured_topic(spark, tiny_dir):
    payloads = [
        payload
        for (payload,) in connect_duckdb(tiny_dir)
        .sql("SELECT value FROM position_messages")
        .fetchall()
    ]
    assert_rows(
        quality.payload_field_census(spark, tiny_dir),
        profile_fields_in_python(payloads),
    )


def test_accepts_valid_messages_and_quarantines_invalid_payloads_unchanged(
    spark, tmp_path
):
    # Synthetic payloads, all intentionally invalid.
    invalid_payloads = {
        None: "empty",
        b"": "empty",
        b" ": "malformed",
        b'{"link": "\xff"}': "malformed",
        b'{"t":5,"link":"AB","v":3},"x":1': "malformed",
        b'{"t":5,"link":"AB","v":3},"_whole":true} junk': "malformed",
        b'{"t":5,"link":"AB","v":3,"x":+INF}': "malformed",
        b'{"t":5,"link":"AB","v":"NaN"}': "bad_speed",
        b"{}": "bad_time",
        b'{"t": "5", "link": "AB", "v": 1}': "bad_time",
        b'{"t": 5, "link": null}': "no_link",
        b'{"t": 5, "link": "", "v": NaN}': "bad_speed",
    }
    store = ValidatedMessages(spark, tmp_path)
    store.write(
        make_messages_df(spark, [*invalid_payloads, make_reading(v=-1.0, dn="five")])
    )
    assert_rows(store.quarantined().select("value", "reason"), invalid_payloads.items())
    assert_rows(store.accepted(), [make_reading(v=-1.0, dn=None)])


def test_invalid_rows_list_all_violated_rules(spark):
    log_df = make_log_df(
        spark,
        [
            make_reading(name="fine", x=100, v=40),
            make_reading(name="waiting", link="at_origin", x=-1, v=-1),
            make_reading(name=None, t=NAN, dn=0),
            make_reading(name="lost", dest="Z", link="ab", x=None),
            make_reading(name="wild", x=100.25, v=40.25),
        ],
    )
    invalid_df = log_audit.find_invalid_rows(
        log_df, make_links_df(spark, [make_road("A", "B")]), make_nodes_df(spark, "AB")
    )
    assert_rows(
        invalid_df.select("name", "broken_rules"),
        [
            (None, ["no_name", "bad_time", "bad_size"]),
            ("lost", ["unknown_node", "unknown_link"]),
            ("wild", ["off_link", "bad_speed"]),
        ],
    )
