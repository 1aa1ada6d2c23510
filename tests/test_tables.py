"""Tests for table storage under retries, failed writes and reruns."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from linkpace import workspace
from linkpace.maintenance import backfill, merging, probes
from linkpace.maintenance.archive import LogArchive
from linkpace.operators.positions import snapshot_at
from linkpace.plans import maintenance
from linkpace.sources.dataset import Dataset
from linkpace.sources.folders import Folder
from linkpace.sources.store import Store
from linkpace.sources.tables import Changelog, VersionedTable
from linkpace.streaming.control import Schedule, start_appending
from tests.support import (
    assert_rows,
    connect_duckdb,
    frame,
    make_log_df,
    make_messages_df,
    get_physical_plan,
    make_reading,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def changelog(spark, tmp_path):
    table = Changelog(spark, tmp_path / "table", KEY_VALUE_SCHEMA, ["key"])
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, 1)]), 0)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("a", None), ("b", 2)]), 1)
    return table


def test_returns_latest_row_per_key_including_nulls(changelog):
    assert_rows(changelog.latest(), [("a", None), ("b", 2), (None, 1)])


def test_batch_append_is_idempotent(spark, changelog):
    changelog.append(frame(spark, KEY_VALUE_SCHEMA, [("a", None), ("b", 2)]), 1)
    assert changelog.history().count() == 4


def test_missing_changelog_is_empty_and_missing_versioned_table_raises(spark, tmp_path):
    assert (
        Changelog(spark, tmp_path / "none", KEY_VALUE_SCHEMA, ["key"])
        .latest()
        .isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path / "none").read()


def test_compaction_is_idempotent_and_allows_later_appends(spark, changelog):
    compacted_rows = [("a", None, 1, 1), ("b", 2, 1, 0), (None, 1, 0, 0)]
    assert_rows(changelog.compact(), compacted_rows)
    assert_rows(changelog.compact(), compacted_rows)
    changelog.append(frame(spark, KEY_VALUE_SCHEMA, [("a", 3)]), 2)
    assert_rows(changelog.latest(), [("a", 3), ("b", 2), (None, 1)])
    assert_rows(changelog.compact(), [("a", 3, 2, 2), *compacted_rows[1:]])


def test_compaction_deduplicates_on_disk_and_preserves_history(changelog, tmp_path):
    changelog.compact()
    assert_rows(
        pq.read_table(tmp_path / "table", columns=["key", "value"]).to_pylist(),
        changelog.latest(),
    )
    assert_rows(
        changelog.history(), [("a", 1, 0), (None, 1, 0), ("a", None, 1), ("b", 2, 1)]
    )
    assert changelog.holds(1) and changelog.last_batch_id() == 1


def test_scheduled_compaction_does_not_break_in_flight_reads(spark, changelog):
    for batch_id in (2, 3, 4):
        changelog.append(frame(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
        pre_compaction_df = changelog.latest()
        changelog.compact(while_read=True)
        assert_rows(pre_compaction_df, [("a", batch_id), ("b", 2), (None, 1)])


def test_history_stream_includes_compacted_batches(spark, changelog, tmp_path):
    changelog.compact()
    changelog.append(frame(spark, KEY_VALUE_SCHEMA, [("a", 3)]), 2)
    copy_query = start_appending(
        changelog.history_stream(),
        Folder(spark, tmp_path / "copy"),
        Schedule(f"{tmp_path}/state"),
    )
    assert_rows(copy_query.final(), changelog.history())


def test_replace_archives_versions_from_previous_runs(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_application", lambda _: "an earlier run")
        table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    for value in (2, 3):
        table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", value)]))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_superseded",
        "version=3",
    ]
    assert_rows(spark.read.parquet(str(tmp_path)), [("a", 3, 3)])
    assert_rows(spark.read.parquet(str(tmp_path / "_superseded/version=1")), [("a", 1)])


def test_interrupted_compaction_preserves_all_keys(changelog, monkeypatch):
    def fail_publish(*_):
        raise OSError("made-up failure between writing and publishing")

    monkeypatch.setattr(Folder, "publish_as", fail_publish)
    with pytest.raises(OSError):
        changelog.compact()
    assert_rows(changelog.latest(), [("a", None), ("b", 2), (None, 1)])


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = VersionedTable(spark, tmp_path)
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table.replace(frame(spark, KEY_VALUE_SCHEMA, []), partition_by=["key"])
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.read().isEmpty()
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_load_raw_rejects_overwrite(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.load_raw(make_log_df(spark, [make_reading()]))
    with pytest.raises(FileExistsError):
        store.load_raw(make_log_df(spark, [make_reading()]))


def test_backfill_overwrites_streamed_rows_and_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path)
    log_df = make_log_df(
        spark, [make_reading(v=10), make_reading(v=20), make_reading(v=0)]
    )
    store.stats.append(
        backfill.rebuild_step_stats(
            make_log_df(spark, [make_reading(link="old")]), store
        ),
        0,
    )
    for _ in range(2):
        assert_rows(
            backfill.rebuild_step_stats(log_df, store),
            [(0.0, "AB", 2, 15.0, 10.0, 20.0)],
        )
        assert_rows(
            spark.read.parquet(str(tmp_path / "stats")).select("link", "vcount"),
            [("AB", 2)],
        )


def test_merge_run_is_idempotent_and_excludes_null_speeds_from_average(spark, tmp_path):
    first_run_df = make_log_df(
        spark,
        [
            make_reading(link=None, v=10),
            make_reading(link="old"),
            make_reading(t=3000),
            make_reading(t=None),
        ],
    )
    merging.merge_run(first_run_df, "first", tmp_path)
    second_run_df = make_log_df(
        spark,
        [make_reading(link=None, v=v) for v in (20, None, None)]
        + [make_reading(link="new", v=None)],
    )
    expected = [
        (0, None, 4, 15.0, 10.0, 20.0, "updated"),
        (0, "old", 1, 10.0, 10.0, 10.0, "kept"),
        (3000, "AB", 1, 10.0, 10.0, 10.0, "kept"),
        (None, "AB", 1, 10.0, 10.0, 10.0, "kept"),
        (0, "new", 1, None, None, None, "inserted"),
    ]
    for _ in range(2):
        assert_rows(merging.merge_run(second_run_df, "second", tmp_path), expected)


def test_upsert_handles_out_of_order_and_duplicate_loads(spark, tmp_path):
    early_df = make_messages_df(spark, [make_reading(v=1), make_reading(v=2)])
    late_df = make_messages_df(spark, [make_reading(v=None)], 2)
    for load_id, load_df in (("late", late_df), ("early", early_df), ("late", late_df)):
        result_df = merging.upsert_messages(load_df, load_id, tmp_path)
    assert_rows(result_df.select("v", "versions"), [(None, 3)])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    for load_index, times in enumerate([(0, 1000, 2000), (1000,), (), (2000, 3000)]):
        load_df = make_messages_df(
            spark,
            [make_reading(t=t, v=load_index) for t in times],
            first_offset=10 * load_index,
        )
        result_df = merging.upsert_messages(load_df, f"load {load_index}", tmp_path)
    assert [len(list(tmp_path.glob(f"version={n}/slice=*"))) for n in range(1, 5)] == [
        1,
        1,
        0,
        2,
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 4
    assert_rows(
        result_df.select("t", "v", "versions"),
        [(0, 0, 1), (1000, 1, 2), (2000, 3, 2), (3000, 3, 1)],
    )


def test_archive_partitions_are_sorted_and_pruned_by_snapshot(
    spark, awkward_dir, tmp_path
):
    log_df = Dataset(spark, awkward_dir).log()
    archive = LogArchive(spark, tmp_path)
    archive.write(log_df)
    assert (
        archive.write(log_df).count()
        == log_df.count()
        == spark.read.parquet(str(tmp_path)).count()
    )
    files = list(tmp_path.glob("version=2/slice_start=[-0-9]*/*.parquet"))
    assert files
    for file in files:
        slice_start = int(file.parent.name.partition("=")[2])
        times = pq.ParquetFile(file).read()["t"].to_pylist()
        assert (
            times == sorted(times)
            and slice_start <= times[0]
            and times[-1] < slice_start + 300
        )
    assert_rows(archive.snapshot(1802.5), snapshot_at(log_df, 1802.5))
    assert "PartitionFilters: [isnotnull(slice_start" in get_physical_plan(
        archive.snapshot(1802.5)
    )


def test_probe_sample_keeps_complete_trajectories_near_target_fraction(
    spark, small_dir
):
    all_platoons = (
        connect_duckdb(small_dir)
        .sql(
            """SELECT name, count(*), min(t) FILTER (isfinite(t)), max(t) FILTER (isfinite(t))
           FROM trajectory_log WHERE name IS NOT NULL GROUP BY name"""
        )
        .fetchall()
    )
    sampled_platoons = {
        tuple(row)
        for row in maintenance.sample_probe_platoons(spark, small_dir).collect()
    }
    assert sampled_platoons <= set(all_platoons)
    assert (
        abs(len(sampled_platoons) - 0.1 * len(all_platoons))
        <= 1.2 * len(all_platoons) ** 0.5 + 1
    )


def test_probe_sampling_depends_only_on_name_and_seed(spark):
    def get_sampled_names(log_df, seed):
        return {row.name for row in probes.sample_probes(log_df, 0.5, seed).collect()}

    log_df = make_log_df(
        spark, [make_reading(name=name) for name in [None, *map(str, range(100))]]
    )
    assert (
        get_sampled_names(log_df, 1)
        == get_sampled_names(log_df.union(log_df.withColumn("t", lit(9.0))), 1)
        != get_sampled_names(log_df, 2)
    )
    assert None not in get_sampled_names(log_df, 1) | get_sampled_names(log_df, 2)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
