"""Command-line interface to publish a drop folder, load the star schema from a topic, and report on it."""

import argparse
import logging
import os
import pkgutil
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.star import build_load_report
from tillstar.plans.csv_load import LoadState, backfill, run_full_load, load_valid_files
from tillstar.plans.publish import publish_until_invalid
from tillstar.plans.redrive import redrive
from tillstar.plans.strict_load import load_until_invalid
from tillstar.scratch import ScratchSpace
from tillstar.session import session_builder
from tillstar.sinks.database import Database
from tillstar.sinks.database_star import DatabaseStar
from tillstar.sinks.existing_star import ExistingStar
from tillstar.sinks.loads import Load, StarTarget
from tillstar.sinks.parquet_star import ParquetStar
from tillstar.sources.drop_folder import DropFolder
from tillstar.sources.kafka import KafkaTopic
from tillstar.sources.topic import FolderTopic, Topic
from tillstar.streaming.flushing import (
    FLUSH_ROWS,
    FLUSH_SECONDS,
    build_buffered_star_stream,
)
from tillstar.streaming.freshness import compute_table_lags

PASSWORD_ENV_VAR = "TILLSTAR_JDBC_PASSWORD"
POSTGRESQL_DRIVER_CLASS = "org.postgresql.Driver"
OPTIONS = {
    "--folder": dict(required=True, help="the drop folder of CSV files"),
    "--topic": dict(
        required=True, help="a folder, or kafka://host:port[,host:port]/name"
    ),
    "--target": dict(required=True, help="a folder for Parquet tables, or a jdbc: URL"),
    "--state": dict(
        required=True,
        help="a shared folder for progress, the publishing ledger and the quarantine",
    ),
    "--user": dict(
        help=f"the database user; the password is taken from ${PASSWORD_ENV_VAR}"
    ),
    "--schema": dict(help="the database schema, if not the user's default"),
    "--journal": dict(
        help="a shared folder; with it, a database's existing tables are loaded as they are"
    ),
    "--keep-star": dict(
        action="store_true",
        help="load onto the tables' present rows instead of emptying them",
    ),
    "--flush-rows": dict(
        type=int,
        default=FLUSH_ROWS,
        help="a table is written as soon as so many events wait",
    ),
    "--flush-seconds": dict(
        type=float, default=FLUSH_SECONDS, help="and otherwise after this long"
    ),
    "--lenient-order": dict(
        action="store_true",
        help="order Kafka messages without a usable seq header by time",
    ),
    "--group": dict(help="the Kafka consumer group"),
    "--max-batch": dict(
        type=int, metavar="MESSAGES", help="the most Kafka messages in one micro-batch"
    ),
    "--redelivery-window": dict(
        metavar="INTERVAL", help="drop Kafka messages that repeat within, say, '1 hour'"
    ),
    "--strict": dict(
        action="store_true",
        help="take all input from its start, and stop at the first fault",
    ),
    "--follow": dict(
        type=float,
        metavar="SECONDS",
        help="keep running, and look for messages this often",
    ),
    "--replay": dict(
        action="store_true",
        help="read the topic from its start again, which appends its facts again",
    ),
    "--load": dict(help="a name for this load, which makes running it again harmless"),
    "--whole-files": dict(
        action="store_true", help="load a file only if none of its records has a fault"
    ),
    "name": dict(help="the job's function, such as reports.sales.sales_cube"),
    "--data-dir": dict(required=True, help="the folder of input tables"),
    "--output": dict(
        help="a new folder to write the result to, instead of showing its first rows"
    ),
}
_TARGET_OPTIONS = ["--target", "--user", "--schema", "--journal"]
_TOPIC_OPTIONS = [
    "--topic",
    "--group",
    "--max-batch",
    "--redelivery-window",
    "--lenient-order",
]
COMMANDS = {
    "run": ["--folder", *_TOPIC_OPTIONS, *_TARGET_OPTIONS, "--state", "--keep-star"],
    "publish": ["--folder", *_TOPIC_OPTIONS, "--state", "--strict"],
    "load": [
        *_TOPIC_OPTIONS,
        *_TARGET_OPTIONS,
        "--state",
        "--strict",
        "--follow",
        "--replay",
        "--flush-rows",
        "--flush-seconds",
    ],
    "lag": ["--topic", *_TARGET_OPTIONS, "--state"],
    "redrive": [*_TARGET_OPTIONS, "--state"],
    "backfill": ["--folder", *_TARGET_OPTIONS, "--state", "--load", "--whole-files"],
    "report": _TARGET_OPTIONS,
    "reset": [*_TARGET_OPTIONS, "--state"],
    "compact": ["--target"],
    "job": ["name", "--data-dir", "--output"],
}


class Commands:
    """CLI handlers, one method per command. A truthy return value means the command stopped on invalid input."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options

    def run(self) -> None:
        """Start afresh: publish the folder, stream the topic into the star, and count its rows."""
        _show(
            run_full_load(
                self._folder,
                self._topic,
                self._target,
                self._state,
                self._options.keep_star,
            )
        )

    def publish(self) -> bool:
        """Send the records of the files that have not been published yet."""
        if self._options.strict:
            outcome = publish_until_invalid(self._folder, self._topic)
            print(outcome)
            return outcome.stop_file is not None
        print(f"Sent {self._state.publisher(self._topic).run(self._folder)} messages.")
        return False

    def load(self) -> bool:
        """Stream the topic into the star, from where the last load stopped."""
        self._target.create()
        progress = self._state.progress(anew=self._options.replay)
        if self._options.strict:
            outcomes = load_until_invalid(self._topic.read(), self._target, Load.new())
            _show(outcomes)
            return not outcomes.filter("stop_seq IS NOT NULL").isEmpty()
        flush_limits = self._options.flush_rows, self._options.flush_seconds
        job = build_buffered_star_stream(
            self._topic.stream(),
            self._target,
            self._state.quarantine,
            progress,
            *flush_limits,
        )
        if self._options.follow is None:
            job.drain()
        else:
            with job.running(self._options.follow) as query:
                query.awaitTermination()
        self.report()
        return False

    def lag(self) -> None:
        """Show how far each table lags behind a folder topic, whether or not the load is running."""
        _show(
            compute_table_lags(
                FolderTopic(self._spark, self._options.topic),
                self._target,
                self._state.progress(),
            )
        )

    def redrive(self) -> None:
        """Repair what the loads set aside, as far as that can be done, and load it."""
        redrive(self._spark, self._state.quarantine, self._target)
        self.report()

    def backfill(self) -> None:
        """Load the folder straight into the star, without a topic."""
        self._target.create()
        load = Load(self._options.load) if self._options.load else Load.new()
        quarantine = self._state.quarantine
        with ScratchSpace(self._spark) as scratch:
            scan = self._folder.scan(keep=scratch.table)
            if self._options.whole_files:
                report_path = f"{self._options.state}/file-checks/{Load.new().writer}"
                _show(
                    load_valid_files(
                        scan, self._target, quarantine, load, report_path
                    ).filter("NOT loaded")
                )
            else:
                backfill(scan, self._target, quarantine, load)
        self.report()

    def report(self) -> None:
        """Count the rows of the six tables."""
        _show(build_load_report(self._target.count))

    def reset(self) -> None:
        """Empty the six tables, so that the next load begins at the start of the topic."""
        self._target.reset()
        self._state.progress(anew=True)

    def compact(self) -> None:
        """Rewrite the dimensions of a Parquet star, and list the folders that it no longer uses."""
        star = ParquetStar(self._spark, self._options.target)
        star.compact()
        print(*star.unused_folders(), sep="\n")

    def job(self) -> None:
        """Run one job of the library over a folder of input tables."""
        result = pkgutil.resolve_name(f"tillstar.{self._options.name}")(
            self._spark, self._options.data_dir
        )
        if self._options.output:
            result.write.parquet(self._options.output)
        else:
            _show(result)

    @cached_property
    def _state(self) -> LoadState:
        return LoadState(self._spark, self._options.state)

    @cached_property
    def _folder(self) -> DropFolder:
        return DropFolder(self._spark, self._options.folder)

    @cached_property
    def _topic(self) -> Topic:
        options = self._options
        if not options.topic.startswith("kafka://"):
            return FolderTopic(self._spark, options.topic)
        servers, _, name = options.topic.removeprefix("kafka://").partition("/")
        read_options = options.group, options.max_batch, options.redelivery_window
        seq_path = f"{options.state}/numbers"
        return KafkaTopic(
            self._spark,
            servers,
            name,
            *read_options,
            numbers_path=seq_path,
            lenient=options.lenient_order,
        )

    @cached_property
    def _target(self) -> StarTarget:
        target_uri = self._options.target
        if not target_uri.startswith("jdbc:"):
            return ParquetStar(self._spark, target_uri)
        credentials = {
            "user": self._options.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        properties = {name: value for name, value in credentials.items() if value}
        if target_uri.startswith("jdbc:postgresql:"):
            properties["driver"] = POSTGRESQL_DRIVER_CLASS
        database = Database(self._spark, target_uri, properties, self._options.schema)
        return (
            ExistingStar(database, self._options.journal)
            if self._options.journal
            else DatabaseStar(database)
        )


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Turn flat till records into a star schema."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, flags in COMMANDS.items():
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"tillstar {options.command}").getOrCreate()
    )
    return 1 if getattr(Commands(spark, options), options.command)() else 0


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)
