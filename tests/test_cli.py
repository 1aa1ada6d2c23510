"""End-to-end tests for the CLI, from replay to lookup."""

import json
import re
import signal
from pathlib import Path

import pytest

from linkpace.cli import main
from linkpace.plans.catalog import LIVE_TABLES, all_jobs
from linkpace.sources.folders import Folder
from linkpace.sources.store import Store
from tests.support import assert_rows, make_log_df, make_reading


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("cli")
    log_dir, topic_dir, store_dir, checkpoint_dir = (
        str(base_dir / name) for name in ("log", "topic", "store", "checkpoint")
    )
    make_log_df(
        spark,
        [
            make_reading(t=5, v=10),
            make_reading(t=5, v=30),
            make_reading(t=40, link="BC"),
            make_reading(v=0),
        ],
    ).write.parquet(log_dir)
    assert main(["replay", "--log", log_dir, "--topic", topic_dir, "--pause", "0"]) == 0
    path_args = [
        "--topic",
        topic_dir,
        "--store",
        store_dir,
        "--checkpoint",
        checkpoint_dir,
    ]
    assert main(["consume", *path_args, "--start", "earliest", "--once"]) == 0
    assert main(["compact", "--store", store_dir]) == 0
    return store_dir


def test_lookup_prints_json_response_envelope(store, capsys):
    assert main(["stats", "--store", store, "--link", "AB"]) == 0
    expected_stats = {
        "t": 5.0,
        "link": "AB",
        "vcount": 2,
        "vspeed": 20.0,
        "min_speed": 10.0,
        "max_speed": 30.0,
    }
    assert json.loads(capsys.readouterr().out) == {
        "link": "AB",
        "count": 1,
        "data": [expected_stats],
    }
    assert main(["window-stats", "--store", store]) == 0
    assert [
        row["window_start"] for row in json.loads(capsys.readouterr().out)["data"]
    ] == [0, 30]


@pytest.mark.parametrize(
    ("option", "complaint"), [("--link=XY", "'XY'"), ("--limit=501", "1 to 500")]
)
def test_invalid_lookup_exits_with_error_message(store, capsys, option, complaint):
    assert main(["stats", "--store", store, option]) == 1
    assert complaint in capsys.readouterr().err


def test_summary_saves_to_parquet(spark, store, tmp_path):
    assert main(["summary", "--store", store, "--save", str(tmp_path / "out")]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("position", "link"),
        [(1, "AB"), (2, "BC")],
    )


def test_summary_prints_or_exports_all_rows(spark, tmp_path, capsys):
    Store(spark, tmp_path / "store").load_raw(
        make_log_df(spark, [make_reading(link=str(v), v=v) for v in range(30)])
    )
    assert main(["summary", "--store", str(tmp_path / "store")]) == 0
    *lines, count_line = capsys.readouterr().out.splitlines()
    assert [json.loads(line)["link"] for line in lines] == [
        str(v) for v in reversed(range(30))
    ]
    assert (
        main(
            [
                "summary",
                "--store",
                str(tmp_path / "store"),
                "--export",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        json.loads(capsys.readouterr().out) == json.loads(count_line) == {"count": 30}
    )
    assert (
        "".join(
            file.read_text() for file in sorted(tmp_path.glob("out/part-*"))
        ).splitlines()
        == lines
    )


def test_sigterm_stops_replay_after_current_timestep(
    spark, store, tmp_path, monkeypatch
):
    def publish_and_terminate(staged, target, original_publish=Folder.publish_as):
        original_publish(staged, target)
        signal.raise_signal(signal.SIGTERM)

    monkeypatch.setattr(Folder, "publish_as", publish_and_terminate)
    path_args = [
        f"--log={Path(store).with_name('log')}",
        f"--topic={tmp_path / 'topic'}",
        f"--save={tmp_path / 'report'}",
    ]
    assert main(["replay", *path_args, "--pause=0.2", "--report"]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")),
        [(0.0, 1, 0), (5.0, 2, 2), (40.0, 3, 0)],
    )


def test_run_applies_job_settings_and_rejects_unknown_keys(
    spark, tiny_dir, tmp_path, capsys
):
    assert (
        main(
            [
                "run",
                "preview_log",
                "--data",
                tiny_dir,
                "--set",
                "rows=3",
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    assert main(["run", "preview_log", "--data", tiny_dir, "--set", "colour=red"]) == 1
    assert "it has: rows" in capsys.readouterr().err


def test_jobs_command_lists_job_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Following gaps and near-collisions per road." in capsys.readouterr().out


def test_docs_list_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE) == list(all_jobs())


def test_describe_prints_job_settings(capsys):
    assert main(["describe", "sample_probe_platoons"]) == 0
    assert "--set share=...  (default: 0.1)" in capsys.readouterr().out


def test_status_lists_all_tables_and_fails_on_missing_store(store, capsys):
    assert main(["status", "--store", store]) == 0
    rows = capsys.readouterr().out.replace(" ", "").splitlines()[3:6]
    assert rows == [
        "|raw_data|3|3|40.0|",
        "|stats|2|3|40.0|",
        "|window_stats|2|3|30.0|",
    ]
    assert main(["status", "--store", f"{store}-elsewhere"]) == 1


def run_live_command(table: str, store: str, output_dir: Path, *extra_args: str) -> int:
    topic_arg = f"--topic={Path(store).with_name('topic')}"
    output_args = [
        f"--{name}={output_dir / name}" for name in ("path", "checkpoint", "save")
    ]
    return main(
        [
            "live",
            table,
            topic_arg,
            "--start=earliest",
            "--once",
            *output_args,
            *extra_args,
        ]
    )


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_every_live_table_consumes_from_topic(spark, store, tiny_dir, tmp_path, table):
    expected_row_counts = {
        "sliding-speeds": 8,
        "distinct-summary": 2,
        "busiest-links": 2,
        "latest-positions": 1,
        "movement-sessions": 2,
    }
    assert run_live_command(table, store, tmp_path, "--recorded", tiny_dir) == 0
    assert spark.read.parquet(
        str(tmp_path / "save")
    ).count() == expected_row_counts.get(table, 0)


def test_slowdown_alerts_require_recorded_run(store, tmp_path, capsys):
    assert run_live_command("slowdown-alerts", store, tmp_path) == 1
    assert "recorded run" in capsys.readouterr().err
