"""The command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from treering.generations import GenerationStore
from treering.named_queries import discover_queries
from treering.plans.analyze import RUN_LABEL, analyze_requests, load_run_output
from treering.plans.backfill import NUM_BATCHES, Backfill
from treering.plans.bundles import BUNDLES_LABEL, publish_bundles
from treering.plans.drafts import DRAFTS_LABEL, measure_drafts
from treering.plans.layout import Prefixes
from treering.plans.promotion import PromotedRuns
from treering.plans.publish import REPORT_LABEL, rebuild_reports
from treering.plans.refresh import DEFAULT_DATABASE, expirable_folders, refresh_buckets
from treering.session import build_session
from treering.sources.request_files import read_prefixes, read_request_files
from treering.sources.tables import SourceExport, read_table


def _read_run_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.config:
        return read_request_files(spark, options.config)
    return read_table(spark, options.lake, "run_requests")


def _load_prefixes(spark: SparkSession, options: Namespace) -> Prefixes:
    return (
        Prefixes(**read_prefixes(spark, options.config))
        if options.config
        else Prefixes()
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Analyse the requested commits and write tables, raw documents, summaries and manifests."""
    job, label = (
        (publish_bundles, BUNDLES_LABEL)
        if options.bundles
        else (analyze_requests, RUN_LABEL)
    )
    source = SourceExport.read(spark, options.lake)
    summaries = job(
        _read_run_requests(spark, options),
        source,
        options.output,
        _load_prefixes(spark, options),
    )
    print(
        f"Analysed {summaries.count()} commits into {GenerationStore(spark, options.output, label).current()}"
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild every requested bucket as Parquet, register it and switch the dashboard views over."""
    inputs = _read_run_requests(spark, options), SourceExport.read(spark, options.lake)
    refresh_buckets(
        *inputs, options.output, options.database, _load_prefixes(spark, options)
    ).show(truncate=False)


def report(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the summaries of the last run into a folder from its tables, without analysing again."""
    reports = rebuild_reports(
        load_run_output(spark, options.output, _load_prefixes(spark, options)),
        options.output,
    )
    print(
        f"Wrote {reports.count()} summaries into {GenerationStore(spark, options.output, REPORT_LABEL).current()}"
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Compute file metrics for all history, going on from wherever an earlier call stopped."""
    source = SourceExport.read(spark, options.lake)
    for batch in Backfill(spark, options.output).steps(
        source.entries, source.blobs, options.batches
    ):
        print(f"Finished batch {batch}", flush=True)


def drafts(spark: SparkSession, options: Namespace) -> None:
    """Measure the files of unfinished commits, and set those aside that do not parse."""
    measure_drafts(
        read_table(spark, options.lake, "draft_files"), options.output
    ).groupBy("status").count().show()
    print(f"Wrote {GenerationStore(spark, options.output, DRAFTS_LABEL).current()}")


def promote(spark: SparkSession, options: Namespace) -> None:
    """Publish the runs in the last output of `run` for outside readers, and make the sound ones current."""
    PromotedRuns(spark, options.root).publish(
        load_run_output(spark, options.output, _load_prefixes(spark, options))
    )


def current(spark: SparkSession, options: Namespace) -> None:
    """Print the folder of a branch's promoted run, or without a repository that of the last `run` into the root."""
    if options.repo is None:
        folder = GenerationStore(spark, options.root, RUN_LABEL).current()
    else:
        folder = PromotedRuns(spark, options.root).current_folder(
            options.repo, options.branch
        )
    if folder is None:
        raise SystemExit("There is no current run.")
    print(folder)


def expirable(spark: SparkSession, options: Namespace) -> None:
    """Print what `promote`, `refresh`, `run`, `report` and `drafts` have superseded below a root. Deletes nothing."""
    for folders in (
        PromotedRuns(spark, options.root).expirable_folders(),
        expirable_folders(spark, options.root),
    ):
        for row in folders.toLocalIterator():
            print(row.path)
    for label in (RUN_LABEL, REPORT_LABEL, DRAFTS_LABEL):
        for folder in GenerationStore(spark, options.root, label).superseded():
            print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a lake folder, and show its first rows or save all of them."""
    result = discover_queries()[options.name](spark, options.lake)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="treering", description="Code-health analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        action: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser

    running = command(run, "lake", "output")
    refreshing = command(refresh, "lake", "output")
    for subparser in (running, refreshing):
        subparser.add_argument(
            "--config",
            help="JSON request files; by default the lake's run_requests table",
        )
    running.add_argument(
        "--bundles", action="store_true", help="give each request a folder of its own"
    )
    refreshing.add_argument("--database", default=DEFAULT_DATABASE)
    for subparser in (command(report, "output"), command(promote, "output", "root")):
        subparser.add_argument(
            "--config", help="the run's request files, if they set prefixes"
        )
    finding = command(current, "root")
    finding.add_argument("--repo")
    finding.add_argument("--branch", default="main")
    command(expirable, "root")
    command(drafts, "lake", "output")
    command(backfill, "lake", "output").add_argument(
        "--batches", type=int, default=NUM_BATCHES
    )
    querying = command(query, "lake")
    querying.add_argument("name", choices=discover_queries(), metavar="NAME")
    querying.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result as Parquet"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or a new one."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
    else:
        options.action(spark or build_session(), options)
