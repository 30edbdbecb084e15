"""The command line: ``python -m tiercast <command>``, or this file's ``main`` under ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tiercast.layout import DEFAULT_SEED, DEFAULT_VALIDATION_FRACTION, Layout
from tiercast.models import NearestMean, load_artifact
from tiercast.operators.metrics import METRIC_COLUMNS
from tiercast.plans.comparison import default_candidates
from tiercast.plans.exploration import explore_csv_files
from tiercast.plans.flow import run_csv_flow
from tiercast.plans.scoring import score_csv_files
from tiercast.plans.training import open_training_files, train_from_csv
from tiercast.plans.validation import validate_training_files
from tiercast.session import start_session
from tiercast.storage.tables import read_latest_version

MAX_DISPLAY_ROWS = 50

PATH_HELP = {
    "training": "a labelled CSV file, or a folder of them",
    "scoring": "a CSV file to score, or a folder of them",
    "model": "the folder of the model artifact",
    "output": "the folder for results; each replaces the one written there before",
}


def validate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Sort the lines of labelled CSV files into a typed table and a quarantine."""
    files, layout = open_training_files(
        spark, arguments.training, _build_layout(arguments)
    )
    return validate_training_files(files, layout, arguments.output).report


def explore(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Write a report on the quality, distributions and correlations of labelled CSV files."""
    return explore_csv_files(
        spark, arguments.training, arguments.output, _build_layout(arguments)
    )["summary"]


def train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compare classifiers on labelled CSV files and save the winner."""
    layout = _build_layout(arguments)
    options = _build_comparison_options(arguments)
    _, comparison = train_from_csv(
        spark, arguments.training, arguments.model, layout, arguments.reports, **options
    )
    if arguments.reports:
        comparison.write_reports(arguments.reports)
    return comparison.leaderboard()


def score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Score CSV files with a saved model and export the predictions."""
    artifact = load_artifact(spark, arguments.model, arguments.entry)
    return score_csv_files(
        spark, arguments.scoring, artifact, arguments.output
    ).validation.report


def flow(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Validate, train, save the winner and score, all in one run."""
    paths = (arguments.training, arguments.scoring, arguments.model, arguments.output)
    run_csv_flow(
        spark, *paths, _build_layout(arguments), **_build_comparison_options(arguments)
    )
    return read_latest_version(spark, f"{arguments.output}/leaderboard")


def main(words: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(words)
    try:
        arguments.command(start_session(), arguments).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tiercast: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    layout = argparse.ArgumentParser(add_help=False)
    layout.add_argument(
        "--features",
        type=_make_list_parser(str),
        default=(),
        help="default: all columns but the target and id",
    )
    layout.add_argument("--target", default=Layout.target, help="default: %(default)s")
    layout.add_argument(
        "--classes",
        type=_classes,
        default=(),
        help="default: every label that occurs twice or more",
    )

    comparison = argparse.ArgumentParser(add_help=False)
    comparison.add_argument(
        "--candidates",
        type=_make_list_parser(str),
        default=(),
        help=f"some of {','.join(_get_candidates_by_name(0))}",
    )
    comparison.add_argument(
        "--metric",
        choices=METRIC_COLUMNS,
        default="accuracy",
        help="default: %(default)s",
    )
    comparison.add_argument(
        "--validation-fraction", type=float, default=DEFAULT_VALIDATION_FRACTION
    )
    comparison.add_argument("--seed", type=int, default=DEFAULT_SEED)

    parser = argparse.ArgumentParser(
        prog="tiercast", description="Profile, train on and score tables with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, paths: Sequence[str], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=options,
        )
        own.set_defaults(command=command)
        for path in paths:
            own.add_argument(path, help=PATH_HELP[path])
        return own

    add(validate, ["training", "output"], layout)
    add(explore, ["training", "output"], layout)
    training = add(train, ["training", "model"], layout, comparison)
    training.add_argument(
        "--reports",
        help="a folder for the quarantine, the leaderboard and the diagnostics",
    )
    scoring = add(score, ["scoring", "model", "output"])
    scoring.add_argument(
        "--entry", help="the artifact's name, if the model path is a catalogue table"
    )
    add(flow, ["training", "scoring", "model", "output"], layout, comparison)
    return parser


def _make_list_parser(convert: Callable[[str], Any]) -> Callable[[str], tuple]:
    return lambda text: tuple(convert(item) for item in text.split(","))


def _classes(text: str) -> tuple:
    try:
        return _make_list_parser(int)(text)
    except ValueError:
        return _make_list_parser(str)(text)


def _build_layout(arguments: argparse.Namespace) -> Layout:
    return Layout(arguments.features, arguments.target, arguments.classes)


def _get_candidates_by_name(seed: int) -> dict[str, Any]:
    return {
        candidate.name: candidate
        for candidate in [*default_candidates(seed), NearestMean()]
    }


def _build_comparison_options(arguments: argparse.Namespace) -> dict[str, Any]:
    known = _get_candidates_by_name(arguments.seed)
    if unknown := [name for name in arguments.candidates if name not in known]:
        raise ValueError(
            f"Unknown candidates {', '.join(unknown)}; choose from {', '.join(known)}"
        )
    return {
        "candidates": [known[name] for name in arguments.candidates],
        "metric": arguments.metric,
        "validation_fraction": arguments.validation_fraction,
        "seed": arguments.seed,
    }
