"""Command-line interface: ``python -m tallyforge <command> ...``.

Each command maps to a job's entry point. Paths become positional arguments, and keyword-only
parameters become options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.jobs import (
    comparisons,
    flights,
    ingest,
    rulings,
    social,
    streams,
    taxi,
    tuning,
    upserts,
    wiki,
)
from tallyforge.plans.catalog import get_named_queries
from tallyforge.runtime import get_session


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    return get_named_queries()[name](spark, data_dir)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "taxi-rankings": taxi.rank_taxis_and_drivers,
    "fare-line": taxi.fit_fare_line,
    "fare-descent": taxi.descend_to_fare_line,
    "total-descent": taxi.descend_to_total_paid,
    "long-haul-airlines": flights.find_long_haul_airlines,
    "worst-delays": flights.find_worst_delays,
    "cancellation-days": flights.find_cancellation_days,
    "one-stop-routes": flights.find_one_stop_routes,
    "social-report": social.report_on_network,
    "predict-categories": wiki.predict_text_categories,
    "category-statistics": wiki.summarize_categories,
    "look-up-words": rulings.look_up_words,
    "train-classifier": rulings.train_classifier,
    "ruling-terms": rulings.rank_ruling_terms,
    "evaluate-classifier": rulings.evaluate_classifier,
    "trace-thresholds": tuning.trace_thresholds,
    "tune-classifier": tuning.tune_classifier,
    "compare-optimizers": rulings.compare_optimizers,
    "compare-text-classifiers": comparisons.compare_text_classifiers,
    "compare-wine-models": comparisons.compare_wine_models,
    "compare-price-models": comparisons.compare_price_models,
    "ingest-trips": ingest.ingest_trips,
    "ingest-pages": ingest.ingest_pages,
    "ingest-links": ingest.ingest_links,
    "ingest-corpus": ingest.ingest_corpus,
    "merge-earnings": upserts.merge_earnings,
    "merge-term-index": upserts.merge_term_index,
    "list-superseded": upserts.list_superseded,
    "follow-clean-trips": streams.follow_clean_trips,
    "follow-leaderboards": streams.follow_leaderboards,
    "follow-daily-activity": streams.follow_daily_activity,
    "follow-fare-line": streams.follow_fare_line,
    "follow-flights": streams.follow_flights,
    "follow-word-counts": streams.follow_word_counts,
    "follow-post-activity": streams.follow_post_activity,
    "follow-scoring": streams.follow_scoring,
    "follow-training": streams.follow_training,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per ``COMMANDS`` entry, from its signature and docstring."""
    parser = argparse.ArgumentParser(prog="tallyforge")
    parser.add_argument(
        "--show", type=int, default=60, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet instead"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list-queries", help="List the named queries.")
    for name, job in COMMANDS.items():
        command = commands.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command, num_rows, output_path = (
        arguments.pop(name) for name in ("command", "show", "save")
    )
    if command == "list-queries":
        for name, query in get_named_queries().items():
            print(f"{name:30} {_docstring_summary(query)}")
        return
    if command == "query" and arguments["name"] not in get_named_queries():
        parser.error(f"unknown query {arguments['name']!r}; see list-queries")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    result = COMMANDS[command](get_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=80)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    is_sequence = typing.get_origin(parameter.annotation) is Sequence
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {"type": arg_type, "nargs": "+" if is_sequence else None}
    if parameter.kind is parameter.KEYWORD_ONLY:
        option = "--" + parameter.name.replace("_", "-")
        help_text = None if parameter.default is None else "default: %(default)s"
        command.add_argument(
            option, default=parameter.default, help=help_text, **kwargs
        )
    else:
        command.add_argument(parameter.name, **kwargs)
