"""The command line: match two lists, run a whole delivery, look up ids, or run any report."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from listweave.plans.jobs.delivery import load_lines, run_delivery
from listweave.plans.jobs.drift import check_schemas
from listweave.plans.jobs.inspection import (
    compare_written_matches,
    list_file_schemas,
    look_up_matches,
)
from listweave.plans.jobs.match_job import PREVIEW_ROWS, run_match_job
from listweave.plans.learning.match_model import score_with_saved_model
from listweave.plans.stages.trace import run_traced_delivery
from listweave.reports import all_reports
from listweave.rules import DEFAULT_RULES, BirthTest, CircaPadding, MatchRules
from listweave.schemas import ENTITY, INDIVIDUAL, LIST_NAMES, MATCHED_TYPES, PARTY_KEY
from listweave.session import build_session
from listweave.sources.deliveries import Delivery, read_delivery
from listweave.sources.list_files import read_list_file
from listweave.sources.lists import combine_lists
from listweave.streaming.files import follow_delivery
from listweave.streaming.job import AVAILABLE_NOW, TriggerConfig
from listweave.workspace import write_table

Command = Callable[[SparkSession, argparse.Namespace], None]

_FILES_HELP = (
    "a delivery folder, or the path of the UK files and that of the OFAC files"
)


def _add_rule_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("matching rules")
    group.add_argument(
        "--max-name-edits", type=int, default=DEFAULT_RULES.max_name_edits
    )
    group.add_argument(
        "--max-country-edits", type=int, default=DEFAULT_RULES.max_country_edits
    )
    group.add_argument(
        "--missing-distance", type=int, default=DEFAULT_RULES.missing_distance
    )
    group.add_argument("--characters-per-edit", type=int)
    group.add_argument("--strict-aliases", action="store_true")
    group.add_argument(
        "--birth-test",
        choices=[test.value for test in BirthTest],
        default=DEFAULT_RULES.birth_test.value,
    )
    group.add_argument(
        "--circa",
        type=int,
        nargs=3,
        default=astuple(DEFAULT_RULES.circa),
        metavar=("DAYS", "MONTHS", "MONTHS"),
        help="padding of an approximate day, month and year",
    )


def _rules(options: argparse.Namespace) -> MatchRules:
    return MatchRules(
        max_name_edits=options.max_name_edits,
        max_country_edits=options.max_country_edits,
        missing_distance=options.missing_distance,
        characters_per_edit=options.characters_per_edit,
        strict_aliases=options.strict_aliases,
        birth_test=BirthTest(options.birth_test),
        circa=CircaPadding(*options.circa),
    )


def _add_trigger_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("streams")
    group.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    group.add_argument(
        "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
    )


def _build_trigger_config(options: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(options.every, options.files_per_batch)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        raise argparse.ArgumentTypeError(
            f"expected NAME=NUMBER, not {text!r}"
        ) from None


def _resolve_delivery(options: argparse.Namespace) -> Delivery:
    if len(options.files) > len(LIST_NAMES):
        raise SystemExit(f"expected {_FILES_HELP}")
    return (
        dict(zip(LIST_NAMES, options.files)) if options.files[1:] else options.files[0]
    )


def _print_rows(df: DataFrame) -> None:
    for row in df.orderBy(df.columns).toLocalIterator():
        print(*row, sep="\t")


def _cmd_match(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = (options.uk_path, options.ofac_path, options.output)
    run_match_job(spark, options.record_type, *paths, _rules(options), options.stages)


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    load_lines(read_delivery(spark, options.delivery_dir), options.output)


def _cmd_match_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    run_delivery(
        spark, options.delivery_dir, options.output, options.types, _rules(options)
    )


def _cmd_follow_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    counts_df = follow_delivery(
        spark, options.delivery_dir, options.output, _build_trigger_config(options)
    )
    counts_df.show(options.rows, truncate=False)


def _cmd_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = (options.match_file, options.ofac_path)
    matches_df = look_up_matches(spark, *paths, options.uk_id, options.ofac_ids)
    matches_df.orderBy("uk_id", "ofac_id").show(options.rows, truncate=False)


def _cmd_schemas(spark: SparkSession, options: argparse.Namespace) -> None:
    _print_rows(list_file_schemas(spark, options.uk_path, options.ofac_path))


def _cmd_drift(spark: SparkSession, options: argparse.Namespace) -> None:
    _print_rows(check_schemas(spark, _resolve_delivery(options), options.output).drift)


def _cmd_trace(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = (options.output, _rules(options), options.database)
    trace_df = run_traced_delivery(spark, _resolve_delivery(options), *settings).trace
    trace_df.orderBy(PARTY_KEY).show(options.rows, truncate=False)


def _cmd_compare(spark: SparkSession, options: argparse.Namespace) -> None:
    source_dfs = (
        read_list_file(spark, path) for path in (options.uk_path, options.ofac_path)
    )
    lists_df = combine_lists(*source_dfs).where("corrupt_text IS NULL")
    comparison = compare_written_matches(
        lists_df, options.matches_dir, options.uk_id, options.ofac_ids
    )
    for df in (*comparison.written.values(), comparison.values):
        df.orderBy(df.columns).show(options.rows, truncate=False)


def _cmd_score(spark: SparkSession, options: argparse.Namespace) -> None:
    write_table(
        score_with_saved_model(spark, options.tables_dir, options.model), options.output
    )


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> None:
    report = all_reports()[options.name]
    accepted_params = inspect.signature(report).parameters
    kwargs = dict(options.set)
    if unknown_params := kwargs.keys() - accepted_params.keys():
        raise SystemExit(
            f"{options.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    if options.output and "output" in accepted_params:
        kwargs["output"] = f"{options.output}/tables"
    if "pace" in accepted_params:
        kwargs["pace"] = _build_trigger_config(options)
    result_df = report(spark, options.tables_dir, **kwargs)
    if options.output:
        result_df = write_table(result_df, f"{options.output}/result")
    result_df.show(options.rows, truncate=False)


def _print_reports() -> None:
    for name, report in sorted(all_reports().items()):
        print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="listweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    for name, record_type in (
        ("match-entities", ENTITY),
        ("match-individuals", INDIVIDUAL),
    ):
        help_text = f"match the {record_type} records of two JSON Lines lists"
        job = add_command(name, _cmd_match, help_text, "uk_path", "ofac_path", "output")
        job.set_defaults(record_type=record_type)
        job.add_argument(
            "--stages", help="folder in which to keep every stage as a table"
        )
        _add_rule_arguments(job)

    dir_args = ("delivery_dir", "output")
    add_command(
        "ingest",
        _cmd_ingest,
        "load a delivery into tables, with a quarantine",
        *dir_args,
    )
    delivery = add_command(
        "match-delivery", _cmd_match_delivery, "load a delivery and match it", *dir_args
    )
    delivery.add_argument(
        "--types", nargs="+", choices=MATCHED_TYPES, default=MATCHED_TYPES
    )
    _add_rule_arguments(delivery)
    follow = add_command(
        "follow-delivery", _cmd_follow_delivery, "load files as they land", *dir_args
    )
    _add_trigger_arguments(follow)

    add_command(
        "schemas",
        _cmd_schemas,
        "print the fields that two lists really have",
        "uk_path",
        "ofac_path",
    )
    add_command(
        "score",
        _cmd_score,
        "score candidates with a saved model",
        "tables_dir",
        "model",
        "output",
    )
    help_text = (
        "show written matches, by default the duplicates, beside their raw OFAC records"
    )
    lookup = add_command("lookup", _cmd_lookup, help_text, "match_file", "ofac_path")
    help_text = (
        "show written matches of both jobs, and which list knows each of their values"
    )
    compare = add_command(
        "compare", _cmd_compare, help_text, "matches_dir", "uk_path", "ofac_path"
    )
    for subparser in (lookup, compare):
        subparser.add_argument("--uk-id", type=int)
        subparser.add_argument("--ofac-ids", type=int, nargs="+")

    drift = add_command(
        "drift", _cmd_drift, "check each delivered file against the declared schema"
    )
    trace = add_command(
        "trace", _cmd_trace, "match delivered files, keep every stage and trace each id"
    )
    for subparser in (drift, trace):
        subparser.add_argument("files", nargs="+", help=_FILES_HELP)
        subparser.add_argument("output")
    trace.add_argument("--database", help="database in which to register the stages")
    _add_rule_arguments(trace)

    report = add_command(
        "report", _cmd_report, "run a job or report on a folder of Parquet tables"
    )
    report.add_argument("name", choices=sorted(all_reports()), metavar="name")
    report.add_argument("tables_dir")
    report.add_argument(
        "--output", help="folder for the result and for the job's own tables"
    )
    report.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=NUMBER",
        help="a parameter of the report's function",
    )
    _add_trigger_arguments(report)
    for subparser in (follow, lookup, compare, trace, report):
        subparser.add_argument(
            "--rows", type=int, default=PREVIEW_ROWS, help="rows to show"
        )
    subparsers.add_parser(
        "reports", help="list the jobs and reports with their purposes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    options = build_parser().parse_args(argv)
    if options.command == "reports":
        _print_reports()
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("listweave").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"listweave {options.command}"
    )
    options.run(spark, options)
