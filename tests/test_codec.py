"""Tests that decoding drops no messages and encoding is lossless."""

import json

import pytest

from linkpace.functions.codec import decode_positions, encode_positions
from linkpace.plans import records
from linkpace.schemas import POSITION_FIELDS
from tests.support import (
    INF,
    NAN,
    assert_rows,
    connect_duckdb,
    make_log_df,
    make_messages_df,
    make_reading,
)

# Synthetic payloads, most of them deliberately malformed, paired with the expected non-null fields.
DECODE_CASES = [
    (b'{"t": 5, "link": " K0Q0 "}', {"t": 5.0, "link": " K0Q0 "}),
    (b'\n{ "v" :\r\n1e1 }\t', {"v": 10.0}),
    (b'{"name": 8, "link": true}', {"name": "8", "link": "true"}),
    (b'{"dn": 5.0, "x": 1}', {"x": 1.0}),
    (b'{"dn": 3000000000, "x": 1}', {"x": 1.0}),
    (b'{"v": "50", "x": 1}', {"x": 1.0}),
    (b'{"v": [1], "t": {"t": 2}, "s": false, "x": 1}', {"x": 1.0}),
    (b'{"v": NaN, "t": Infinity, "x": -Infinity}', {"v": NAN, "t": INF, "x": -INF}),
    (b'{"T": 5, "lane": 2, "dn": 4}', {"dn": 4}),
    (b'{"t": 1, "t": 2}', {"t": 2.0}),
    ('{"name": "Ψ \\u00e9\\""}'.encode(), {"name": 'Ψ é"'}),
    (
        b'{"v": "NaN", "t": "Infinity", "s": "+INF", "x": NaN, "link": "NaN"}',
        {"x": NAN, "link": "NaN"},
    ),
    (b'{"\\u0076" : "\\u004eaN", "t": 1e999, "dn": 2}', {"t": INF, "dn": 2}),
    (
        b'{"name": 1.50, "link": 1e3, "orig": -0, "v": 2.5}',
        {"name": "1.50", "link": "1e3", "orig": "-0", "v": 2.5},
    ),
    (
        b'{"name": NaN, "link": false, "orig": [1.5], "dn": "5"}',
        {"name": "NaN", "link": "false", "orig": "[1.5]"},
    ),
    (b'{"name": "+INF 1.50 \\": 2", "x": 1}', {"name": '+INF 1.50 ": 2', "x": 1.0}),
    (b'{"_seal": 1, "x": 1}', {"x": 1.0}),
    (b'{"t": 5, "x": +INF}', {}),
    (b'{"t": 5, "other": [-INF]}', {}),
    (b'{"t": 5, "x": +Infinity}', {}),
    (b'{"t":5,"link":"AB","v":3},"x":1', {}),
    (b'{"t":5,"link":"AB","v":3},"_whole":true} junk', {}),
    (b'{"t": 5},{"_seal": 0}]} junk', {}),
    (b'{"t": 5},{"t": 6}', {}),
    (b'{"t": 5}],"_pair":[{"t": 6}', {}),
    (b'{"name": "a", "t": ', {}),
    (b'{"dn": 5.0, "name": "a', {}),
    (b'{"t": 5} and more', {}),
    (b'{"t": 5}{"t": 6}', {}),
    (b'{"t": 5}}', {}),
    (b'{"t": 5,}', {}),
    (b"{'t': 5}", {}),
    (b'{"name": "\xff", "t": 5}', {}),
    (b'[{"t": 5}]', {}),
    (b"plain text", {}),
    (b"null", {}),
    (b"", {}),
    (None, {}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    messages_df = make_messages_df(spark, [payload for payload, _ in DECODE_CASES])
    return {
        row.msg_offset: row[:-1]
        for row in decode_positions(messages_df, keep=("msg_offset",)).collect()
    }


@pytest.mark.parametrize(
    "offset",
    range(len(DECODE_CASES)),
    ids=[repr(payload) for payload, _ in DECODE_CASES],
)
def test_decodes_expected_fields(decoded, offset):
    assert_rows(
        [decoded[offset]],
        [[DECODE_CASES[offset][1].get(field) for field in POSITION_FIELDS]],
    )


def test_decoding_field_subset_matches_full_decode(spark):
    messages_df = make_messages_df(spark, [payload for payload, _ in DECODE_CASES])
    assert_rows(
        decode_positions(messages_df, ("t", "x")),
        decode_positions(messages_df).select("t", "x"),
    )


def test_encoding_writes_nulls_and_unquoted_non_finite_numbers(spark):
    edge_case = make_reading(
        name='x,"t":"NaN"', orig=None, dest="12", t=NAN, x=-INF, s=0.1 + 0.2, v=1e300
    )
    (payload,) = encode_positions(make_log_df(spark, [edge_case])).first()
    assert "\n" not in payload
    assert list(json.loads(payload)) == list(POSITION_FIELDS)
    assert_rows([json.loads(payload)], [edge_case])


def test_full_log_round_trips(spark, awkward_dir):
    encoded_df = records.encoded_log(spark, awkward_dir)
    expected = connect_duckdb(awkward_dir).sql("FROM trajectory_log").fetchall()
    assert_rows([json.loads(row.value) for row in encoded_df.collect()], expected)
    assert_rows(decode_positions(encoded_df), expected)
