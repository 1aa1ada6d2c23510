"""Command-line interface: replay a log, consume a topic, query or maintain a store, or run any job."""

import argparse
import inspect
import json
import logging
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from linkpace import schemas
from linkpace.maintenance.backfill import rebuild_step_stats, rebuild_window_stats
from linkpace.operators.limits import DEFAULT_LIMIT, MAX_LIMIT
from linkpace.plans.catalog import LIVE_TABLES, all_jobs
from linkpace.serving import export, lookups
from linkpace.session import build_session
from linkpace.sources.dataset import Dataset
from linkpace.sources.folders import Folder
from linkpace.sources.mongo import MongoStore
from linkpace.sources.store import Store, TableReader
from linkpace.sources.topics import EARLIEST, LATEST, TopicUnavailableError, open_topic
from linkpace.streaming.consumer import Consumer
from linkpace.streaming.control import Schedule
from linkpace.streaming.recovery import get_table_status
from linkpace.streaming.replay import ReplayProgress, publish_positions, replay_log

# Parsers for `--set` values, keyed by the job parameter's type annotation.
_TYPE_PARSERS = {
    int: int,
    float: float,
    str: str,
    bool: lambda text: text.lower() in ("1", "true", "yes"),
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[datetime]: lambda text: [
        datetime.fromisoformat(part) for part in text.split(",")
    ],
}

# Errors reported as a one-line message instead of a stack trace.
_USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    lookups.LinkNotFoundError,
    TopicUnavailableError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linkpace").setLevel(logging.INFO)
    try:
        args.command(args)
    except _USER_ERRORS as error:
        print(f"linkpace: {error}", file=sys.stderr)
        return 1
    return 0


def _replay(args: argparse.Namespace) -> None:
    """Replay a recorded log onto a topic in time order."""
    spark = _get_or_create_session(args)
    log_df = _read_log(spark, args)
    topic = open_topic(spark, args.topic)
    progress = ReplayProgress(Folder(spark, args.progress)) if args.progress else None
    with _stop_on_signal() as stop_event:
        replay = replay_log(
            log_df, topic, args.pause, args.steps_per_release, stop_event, progress
        )
    if args.report:
        _save_or_show(replay.report().orderBy("t"), args)


def _publish(args: argparse.Namespace) -> None:
    """Publish all moving-vehicle records in a log to a topic in one batch."""
    spark = _get_or_create_session(args)
    publish_positions(_read_log(spark, args), open_topic(spark, args.topic))


def _consume(args: argparse.Namespace) -> None:
    """Consume a topic and update a store's raw records and statistics."""
    spark = _get_or_create_session(args)
    consumer = Consumer(
        open_topic(spark, args.topic),
        Store(spark, args.store),
        _build_schedule(args),
        start=args.start,
        window_seconds=args.window,
        console=args.console,
        mongo=MongoStore(spark, args.mongo) if args.mongo else None,
    )
    with _stop_on_signal() as stop_event:
        consumer.run(stop_event)


def _live(args: argparse.Namespace) -> None:
    """Stream a topic into a live table and show its final state."""
    spark = _get_or_create_session(args)
    schedule = _build_schedule(args)
    messages_df = open_topic(spark, args.topic).read_stream(
        schedule.checkpoint, args.start
    )
    dataset = Dataset(spark, args.recorded) if args.recorded else None
    with _stop_on_signal() as stop_event:
        result_df = (
            LIVE_TABLES[args.table]
            .start(messages_df, args.path, schedule, dataset)
            .final(stop_event)
        )
    _save_or_show(result_df, args)


def _status(args: argparse.Namespace) -> None:
    """Check that a store is readable and show the progress of each table."""
    get_table_status(_open_reader(args)).show(truncate=False)


def _stats(args: argparse.Namespace) -> None:
    """Look up per-timestep statistics."""
    if args.link is None:
        result_df = lookups.query_stats(_open_reader(args), args.limit, args.history)
    else:
        result_df = lookups.query_link_stats(
            _open_reader(args), args.link, args.limit, args.history
        )
    _print_json(lookups.build_result_envelope(result_df, args.link))


def _window_stats(args: argparse.Namespace) -> None:
    """Look up window statistics."""
    result_df = lookups.query_window_stats(
        _open_reader(args), args.link, args.limit, args.history
    )
    _print_json(lookups.build_result_envelope(result_df))


def _summary(args: argparse.Namespace) -> None:
    """Summarise every link of a store, fastest first, as JSON lines followed by their count."""
    store = _open_reader(args)
    if args.save:
        lookups.query_summary(store).write.parquet(args.save)
        return
    count = 0
    if args.export:
        count = export.export_summary(
            store, Folder(_get_or_create_session(args), args.export)
        )
    else:
        for count, line in enumerate(
            export.encode_summary_json(store).toLocalIterator(), 1
        ):
            print(line.value)
    print(json.dumps({"count": count}))


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild a store's statistics from a recorded log."""
    spark = _get_or_create_session(args)
    log_df = _read_log(spark, args)
    store = Store(spark, args.store)
    rebuild_step_stats(log_df, store)
    rebuild_window_stats(log_df, store, args.window)


def _compact(args: argparse.Namespace) -> None:
    """Compact a store's statistics tables, keeping the latest row per key."""
    store = Store(_get_or_create_session(args), args.store)
    store.stats.compact()
    store.window_stats.compact()


def _jobs(args: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Describe a built-in job and list its parameters."""
    job = all_jobs()[args.job]
    print(inspect.getdoc(job))
    for name, parameter in _get_job_parameters(job).items():
        print(f"  --set {name}=...  (default: {parameter.default})")


def _run(args: argparse.Namespace) -> None:
    """Run a built-in job on a dataset."""
    job = all_jobs()[args.job]
    options = _parse_job_options(job, args.set)
    if args.output:
        if "output_dir" not in inspect.signature(job).parameters:
            raise ValueError(
                f"{args.job} stores no tables; use --save to keep its result"
            )
        options["output_dir"] = args.output
    _save_or_show(job(_get_or_create_session(args), args.data, **options), args)


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _TYPE_PARSERS
    }


def _parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    parameters, options = _get_job_parameters(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        options[name] = _TYPE_PARSERS[parameters[name].annotation](raw_value)
    return options


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.local_cores)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(
        args.checkpoint, None if args.once else args.every, args.state_partitions
    )


def _read_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.POSITION_SCHEMA).parquet(args.log)


def _open_reader(args: argparse.Namespace) -> TableReader:
    if args.store.startswith(("mongodb://", "mongodb+srv://")):
        return MongoStore(_get_or_create_session(args), args.store)
    store = Store(_get_or_create_session(args), args.store)
    if not store.folder.exists():
        raise FileNotFoundError(f"there is no store at {args.store}")
    return store


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _print_json(envelope_df: DataFrame) -> None:
    print(
        envelope_df.select(to_json(struct("*"), {"ignoreNullFields": "false"})).first()[
            0
        ]
    )


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so long-running commands can shut down gracefully."""
    event = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


_OPTIONS = {
    "job": {
        "metavar": "JOB",
        "choices": all_jobs(),
        "help": "a name from `linkpace jobs`",
    },
    "table": {"choices": LIVE_TABLES, "help": "the live table to keep"},
    "--data": {"required": True, "help": "folder with the input tables"},
    "--output": {"help": "folder for the tables that the job stores"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job",
    },
    "--path": {"required": True, "help": "folder of the live table"},
    "--recorded": {
        "metavar": "DATA",
        "help": "folder with the input tables, for alerts and incidents",
    },
    "--log": {"required": True, "help": "Parquet file or folder of position records"},
    "--topic": {"required": True, "help": "kafka://<servers>/<name>, or a folder"},
    "--store": {
        "required": True,
        "help": "folder of the store; lookups also take a mongodb:// address",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the consumer's progress and state",
    },
    "--pause": {"type": float, "default": 1.0, "help": "seconds per timestep"},
    "--steps-per-release": {
        "type": int,
        "default": 1,
        "help": "timesteps that are sent together",
    },
    "--progress": {
        "metavar": "PATH",
        "help": "folder in which to save progress, and from which to resume",
    },
    "--export": {
        "metavar": "PATH",
        "help": "write the JSON lines to this new folder instead of printing them",
    },
    "--report": {
        "action": "store_true",
        "help": "afterwards, count the topic's messages per timestep",
    },
    "--start": {
        "choices": (LATEST, EARLIEST),
        "default": LATEST,
        "help": "where a new consumer begins",
    },
    "--every": {"type": float, "default": 0.0, "help": "seconds between micro-batches"},
    "--once": {"action": "store_true", "help": "consume what is there, then end"},
    "--state-partitions": {
        "type": int,
        "help": "tasks that share the state; fixed by the first start",
    },
    "--window": {
        "type": int,
        "default": schemas.WINDOW_SECONDS,
        "help": "seconds per window",
    },
    "--console": {
        "action": "store_true",
        "help": "print the step statistics after every batch",
    },
    "--mongo": {"metavar": "URI", "help": "also copy the tables to this MongoDB"},
    "--link": {"help": "only this link"},
    "--limit": {
        "type": int,
        "default": DEFAULT_LIMIT,
        "help": f"rows to return, 1 to {MAX_LIMIT}",
    },
    "--history": {
        "action": "store_true",
        "help": "include rows that were later superseded",
    },
    "--save": {"metavar": "PATH", "help": "write the whole result there as Parquet"},
    "--rows": {
        "type": int,
        "default": DEFAULT_LIMIT,
        "help": "rows to print when not saving",
    },
}

_STREAMING_OPTIONS = "--topic --checkpoint --start --every --once --state-partitions"

_COMMANDS = {
    "replay": (
        _replay,
        "--log --topic --pause --steps-per-release --progress --report --save --rows",
    ),
    "publish": (_publish, "--log --topic"),
    "consume": (_consume, f"{_STREAMING_OPTIONS} --store --window --console --mongo"),
    "live": (_live, f"table {_STREAMING_OPTIONS} --path --recorded --save --rows"),
    "status": (_status, "--store"),
    "stats": (_stats, "--store --link --limit --history"),
    "window-stats": (_window_stats, "--store --link --limit --history"),
    "summary": (_summary, "--store --export --save"),
    "backfill": (_backfill, "--log --store --window"),
    "compact": (_compact, "--store"),
    "jobs": (_jobs, ""),
    "describe": (_describe, "job"),
    "run": (_run, "job --data --output --set --save --rows"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkpace", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on N cores of this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
