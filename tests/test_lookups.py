"""Tests for individual lookups: limits, unknown links, history and result envelopes."""

import json

import pytest

from linkpace.operators.speed_stats import step_stats, window_stats
from linkpace.plans import serving
from linkpace.serving import lookups
from linkpace.session import overridden
from linkpace.sources.store import Store
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_log_df,
    get_physical_plan,
    make_reading,
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build a store with 30 timesteps of one link and an empty-string link; a second batch updates the first timestep."""
    store = Store(spark, tmp_path_factory.mktemp("store"))
    batches = [
        [*(make_reading(t=30 * n) for n in range(30)), make_reading(t=5, link="")],
        [make_reading(t=0), make_reading(t=0, v=30)],
    ]
    for batch_id, batch in enumerate(batches):
        store.stats.append(step_stats(make_log_df(spark, batch)), batch_id)
        store.window_stats.append(window_stats(make_log_df(spark, batch)), batch_id)
    return store


def test_default_limit_is_twenty_and_storage_columns_are_excluded(store):
    result_df = lookups.query_stats(store)
    assert result_df.columns == [
        "t",
        "link",
        "vcount",
        "vspeed",
        "min_speed",
        "max_speed",
        "position",
    ]
    assert [row.position for row in result_df.collect()] == list(range(1, 21))


@pytest.mark.parametrize("limit", [0, -1, 501, 2.0, "20", True, None])
def test_rejects_invalid_limit_even_for_unknown_link(store, limit):
    with pytest.raises(ValueError):
        lookups.query_stats(store, limit)
    with pytest.raises(ValueError):
        lookups.query_link_stats(store, "unknown", limit)
    with pytest.raises(ValueError):
        lookups.query_window_stats(store, None, limit)


def test_superseded_rows_appear_only_in_history(store):
    assert_rows(
        lookups.query_link_stats(store, "AB", 2).select("t", "vcount"),
        [(0.0, 2), (30.0, 1)],
    )
    history_df = lookups.query_link_stats(store, "AB", 2, history=True)
    assert_rows(
        history_df,
        [(0.0, "AB", 1, 10.0, 10.0, 10.0, 1), (0.0, "AB", 2, 20.0, 10.0, 30.0, 2)],
    )


@pytest.mark.parametrize("link", ["ab", "AB ", None])
def test_step_stats_lookup_raises_for_unknown_link(store, link):
    with pytest.raises(lookups.LinkNotFoundError, match=repr(link)):
        lookups.query_link_stats(store, link)


def test_window_stats_lookup_is_empty_for_unknown_link(store):
    assert_rows(
        lookups.build_result_envelope(lookups.query_window_stats(store, "ab")),
        [(0, [])],
    )


def test_empty_string_is_valid_link_name(store):
    assert_rows(lookups.query_window_stats(store, "").select("link"), [("",)])


def test_envelope_counts_rows_after_limit_and_preserves_order(store):
    envelope = lookups.build_result_envelope(
        lookups.query_link_stats(store, "AB", 3), "AB"
    ).first()
    assert (envelope.link, envelope["count"], [row.t for row in envelope.data]) == (
        "AB",
        3,
        [0, 30, 60],
    )


def test_empty_store_returns_empty_summary(spark, tmp_path):
    assert lookups.query_summary(Store(spark, tmp_path)).isEmpty()


def test_lookup_pushes_down_filter_and_avoids_full_sort(store):
    plan = get_physical_plan(lookups.query_window_stats(store, "AB"))
    assert "EqualTo(link,AB)" in plan and "TakeOrderedAndProject" in plan


def test_exported_summary_is_complete_and_ordered_across_part_files(
    spark, awkward_dir, tmp_path
):
    expected = (
        connect_duckdb(awkward_dir).sql(serving.SERVE_LINK_SUMMARY_SQL).fetchall()
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = (
            serving.export_summary_json(spark, awkward_dir, str(tmp_path))
            .orderBy("position")
            .collect()
        )
    part_files = sorted(tmp_path.glob("summary/part-*"))
    assert len(part_files) > 1 and "".join(
        file.read_text() for file in part_files
    ) == "".join(f"{row.value}\n" for row in rows)
    assert_rows(
        [(*json.loads(row.value).values(), row.position) for row in rows], expected
    )
    assert_rows([(*row[2:-1], row.position) for row in rows], expected)
    assert {row["count"] for row in rows} == {len(expected)}


def test_lookup_on_compacted_store_pushes_down_upper_time_bound(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.stats.append(
        step_stats(make_log_df(spark, [make_reading(t=t) for t in range(2000)])), 0
    )
    store.stats.compact()
    store.stats.append(
        step_stats(make_log_df(spark, [make_reading(t=-1), make_reading(t=3, v=7)])), 1
    )
    result_df = lookups.query_stats(store, limit=500)
    assert_rows(
        result_df.select("t", "vspeed"),
        [(t, 7 if t == 3 else 10) for t in range(-1, 499)],
    )
    assert "LessThanOrEqual(t,499.0)" in get_physical_plan(result_df)
