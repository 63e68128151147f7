"""Command-line interface. Run with ``python -m matinee <command>`` or through ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from matinee.config import ExperimentConfig, RecommenderConfig, load_experiment_config
from matinee.jobs import experiment, promotion, recalibration, serving, sweep, training
from matinee.operators import shift
from matinee.operators.content import StopWords
from matinee.operators.robust import LINEAR_METHODS
from matinee.session import build_session
from matinee.sources import files, models
from matinee.sources.delimited import read_dataset
from matinee.sources.tables import SCHEMAS, require_columns, table_path

logger = logging.getLogger(__name__)


def _table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, table_path(data_dir, name))


def _read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return require_columns(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name]
    )


def _load_stop_words(spark: SparkSession, arguments: argparse.Namespace) -> StopWords:
    if arguments.stop_words:
        return spark.read.text(arguments.stop_words).toDF("word")
    if _table_exists(spark, arguments.data, "stop_words"):
        return _read_validated_table(spark, arguments.data, "stop_words")
    return StopWordsRemover.loadDefaultStopWords("english")


def _build_recommender_config(arguments: argparse.Namespace) -> RecommenderConfig:
    return RecommenderConfig(
        **{
            field.name: getattr(arguments, field.name)
            for field in fields(RecommenderConfig)
        }
    )


def _train_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_args = (
        _load_stop_words(spark, arguments),
        arguments.model,
        arguments.report,
        _build_recommender_config(arguments),
    )
    if _table_exists(spark, arguments.data, "ratings"):
        ratings, items = (
            _read_validated_table(spark, arguments.data, name)
            for name in ("ratings", "movies")
        )
        report = training.train_and_evaluate(ratings, items, *job_args)
    else:
        report, _, _ = training.train_from_files(spark, arguments.data, *job_args)
    print(json.dumps(report.metrics(), indent=2))


def _retrain_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    input_dfs = (
        _read_validated_table(spark, arguments.data, name)
        for name in ("ratings", "rating_feed", "movies")
    )
    job_args = (
        _load_stop_words(spark, arguments),
        arguments.model,
        _build_recommender_config(arguments),
        arguments.keep,
    )
    deployed, retrained, promoted, retirement = promotion.retrain_and_promote(
        *input_dfs, *job_args
    )
    report = {
        "deployed": deployed._asdict(),
        "retrained": retrained._asdict(),
        "promoted": promoted,
    }
    print(json.dumps(report | retirement._asdict(), indent=2))


def _retire_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        json.dumps(
            models.retire_versions(spark, arguments.model, arguments.keep)._asdict(),
            indent=2,
        )
    )


def _serve_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if _table_exists(spark, arguments.data, "ratings"):
        ratings, items = (
            _read_validated_table(spark, arguments.data, name)
            for name in ("ratings", "movies")
        )
    else:
        ratings, items, _ = read_dataset(spark, arguments.data)
    users = spark.read.parquet(arguments.users) if arguments.users else arguments.user
    recommendations = serving.serve_saved_model(
        ratings, items, arguments.model, arguments.output, users
    )
    if arguments.user:
        recommendations.orderBy("user_id", "section", "rank").show(1000, truncate=False)


def _resolve_experiment_config(path: str | None) -> ExperimentConfig:
    if path is None:
        return ExperimentConfig()
    config, unused_keys = load_experiment_config(path)
    if unused_keys:
        logger.warning(
            "settings without effect in %s: %s", path, ", ".join(unused_keys)
        )
    return config


def _experiment_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sessions = spark.read.parquet(arguments.sessions)
    config = _resolve_experiment_config(arguments.config)
    run = experiment.run_experiment(
        sessions, arguments.method, arguments.output or config.out_dir, config
    )
    print(json.dumps({"folder": run.folder, **run.metrics}, indent=2))


def _sweep_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sessions = spark.read.parquet(arguments.sessions)
    config = _resolve_experiment_config(arguments.config)
    shifts = shift.build_shift_grid(arguments.shift_types, arguments.severities)
    output_dir = arguments.output or files.join(config.out_dir, "sweep")
    results = sweep.run_sweep(
        sessions, output_dir, config, arguments.methods, shifts, arguments.network
    )
    results.orderBy(*sweep.RUN_KEY_FIELDS).show(1000)


def _recalibrate_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    calibrated_df = recalibration.recalibrate(
        spark.read.parquet(arguments.predictions), arguments.output
    )
    recalibration.compare_calibration_error(calibrated_df).orderBy(
        *recalibration.RUN_KEY_COLUMNS
    ).show(1000)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser("matinee")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    train_parser = add_command(
        "train", _train_command, "fit, save and evaluate the hybrid recommender"
    )
    serve_parser = add_command(
        "serve",
        _serve_command,
        "write titled lists for all or for chosen users from a saved model",
    )
    retrain_parser = add_command(
        "retrain",
        _retrain_command,
        "refit the hybrid, and serve it if it does better on rating_feed",
    )
    retire_parser = add_command(
        "retire",
        _retire_command,
        "close old model versions that nobody reads, and list them",
    )
    for subparser in (train_parser, serve_parser, retrain_parser):
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of Parquet tables, or for train and serve raw files",
        )
    for subparser in (train_parser, serve_parser, retrain_parser, retire_parser):
        subparser.add_argument(
            "--model", required=True, help="folder of model versions"
        )
    for subparser in (retrain_parser, retire_parser):
        subparser.add_argument(
            "--keep",
            type=int,
            default=3,
            help="newest versions to keep; default: %(default)s",
        )
    train_parser.add_argument(
        "--report", required=True, help="folder for metrics.json and rejected lines"
    )
    for subparser in (train_parser, retrain_parser):
        subparser.add_argument("--stop-words", help="text file with one word per line")
        for field in fields(RecommenderConfig):
            flag = "--" + field.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )
    serve_parser.add_argument(
        "--output", required=True, help="folder for the table of lists"
    )
    user_options = serve_parser.add_mutually_exclusive_group()
    user_options.add_argument(
        "--user",
        type=int,
        nargs="+",
        help="serve only these ids, and print their lists",
    )
    user_options.add_argument(
        "--users", help="serve only the user_id values of this Parquet table"
    )

    experiment_parser = add_command(
        "experiment",
        _experiment_command,
        "train a network under shift and report on it",
    )
    sweep_parser = add_command(
        "sweep", _sweep_command, "compare all methods over a grid of shifts"
    )
    for subparser in (experiment_parser, sweep_parser):
        subparser.add_argument(
            "--sessions", required=True, help="Parquet table of labelled sessions"
        )
        subparser.add_argument(
            "--output",
            help="folder for the runs; default: outputs.out_dir of the settings",
        )
        subparser.add_argument("--config", help="JSON or YAML file of settings")
    experiment_parser.add_argument(
        "--method", required=True, choices=list(LINEAR_METHODS)
    )
    sweep_parser.add_argument(
        "--methods",
        nargs="+",
        choices=list(LINEAR_METHODS),
        default=list(LINEAR_METHODS),
    )
    sweep_parser.add_argument(
        "--shift-types",
        nargs="+",
        choices=list(shift.TARGET_PREDICATES),
        default=shift.GRID_SHIFT_TYPES,
    )
    sweep_parser.add_argument(
        "--severities",
        nargs="+",
        type=int,
        default=shift.GRID_SEVERITIES_PCT,
        help="in percent",
    )
    sweep_parser.add_argument(
        "--network", action="store_true", help="train networks instead of linear models"
    )

    recalibrate_parser = add_command(
        "recalibrate",
        _recalibrate_command,
        "correct logged test predictions by their runs' validation labels",
    )
    recalibrate_parser.add_argument(
        "--predictions", required=True, help="Parquet table of logged predictions"
    )
    recalibrate_parser.add_argument(
        "--output",
        required=True,
        help="folder for the curves, the predictions and the report",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    arguments.action(build_session(), arguments)
