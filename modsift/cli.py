"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from modsift.functions.scores import OPERATING_THRESHOLD
from modsift.functions.sequences import PADDING_SIDES, PaddingConfig
from modsift.jobs import exports, features, labels, release, reports, scoring, training
from modsift.jobs.deployment import DeploymentRegistry
from modsift.jobs.publisher import Publisher
from modsift.jobs.store_audit import audit_store
from modsift.models.epochs import Schedule
from modsift.models.recipe import Method, Recipe
from modsift.operators.audits import audit_warehouse_integrity
from modsift.operators.catalogue import (
    CONTACT_REQUEST,
    DEFAULT_NEGATIVES,
    DEFAULT_POSITIVES,
    SNAPSHOT_BUILD,
)
from modsift.operators.embeddings import DIMENSION
from modsift.operators.evidence import CurationRules
from modsift.operators.sampling import SEED, require_both_classes
from modsift.operators.vocabulary import MAX_FEATURES, Vocabulary
from modsift.plans.registry import discover_queries
from modsift.session import build_session
from modsift.sources.examples_csv import read_examples_csv
from modsift.sources.folders import Folder, replace_table
from modsift.sources.ledger import JdbcLedger, Ledger, ParquetLedger
from modsift.sources.tables import (
    EXAMPLES,
    SCORES,
    WORD_VECTORS,
    Warehouse,
    read_parquet,
)
from modsift.sources.tokenizers import read_tokenizer
from modsift.streaming import datasets, predictions
from modsift.streaming.runner import StreamRunner

MAX_DISPLAY_ROWS = 50


def get_default_build() -> str:
    """Return ``1.<n>`` if the build server sets ``BUILD_NUMBER``, otherwise the snapshot build."""
    build_number = os.environ.get("BUILD_NUMBER")
    return f"1.{build_number}" if build_number else SNAPSHOT_BUILD


def _get_option_specs() -> dict[str, dict]:
    """Return the argparse settings for each option. Options without a default are required unless marked ``?``."""
    return {
        "warehouse": {"help": "folder that holds the warehouse tables"},
        "target": {"help": "root folder of the published datasets"},
        "ledger": {"help": "Parquet folder or JDBC URL of the export ledger"},
        "ledger-table": {
            "default": "export_ledger",
            "help": "table name for a JDBC ledger",
        },
        "ledger-options": {
            "default": None,
            "type": Path,
            "help": "JSON file of JDBC options, such as the login",
        },
        "build": {
            "default": get_default_build(),
            "help": "version under which the output is stored",
        },
        "files": {"default": None, "type": int, "help": "most files per dataset"},
        "positives": {
            "default": DEFAULT_POSITIVES,
            "help": "allow-list: question.<reason>, comma-separated",
        },
        "negatives": {
            "default": DEFAULT_NEGATIVES,
            "help": "allow-list of the negative export",
        },
        "reason": {
            "default": CONTACT_REQUEST,
            "help": "a deletion reason, exactly as spelled",
        },
        "reasons": {"nargs": "+", "help": "deletion reasons, exactly as spelled"},
        "day": {"type": date.fromisoformat, "help": "last day whose deletions count"},
        "created-after": {
            "default": CurationRules.created_after,
            "type": datetime.fromisoformat,
        },
        "min-rating": {"default": CurationRules.min_rating, "type": float},
        "stop-tags": {
            "default": CurationRules.stop_tags,
            "nargs": "*",
            "help": "replaces the built-in stop list",
        },
        "examples": {"help": "file or folder of labelled examples"},
        "format": {
            "default": "parquet",
            "choices": ("parquet", "csv", "csv-lines"),
            "help": "format of the examples; csv-lines has no line breaks in a record, and is read in parallel",
        },
        "tokenizer": {
            "help": "Parquet table of token, token_id and count, or a Keras tokenizer's .json file"
        },
        "vectors": {"help": "Parquet table of token_id and vector"},
        "method": {
            "default": Method.TOKEN_COUNTS.value,
            "choices": [method.value for method in Method],
        },
        "max-features": {
            "default": MAX_FEATURES,
            "type": int,
            "help": "vocabulary size, padding included",
        },
        "dimension": {
            "default": DIMENSION,
            "type": int,
            "help": "values per word vector",
        },
        "maxlen": {
            "default": PaddingConfig.maxlen,
            "type": int,
            "help": "ids per sequence",
        },
        "padding": {"default": PaddingConfig.padding, "choices": PADDING_SIDES},
        "truncating": {"default": PaddingConfig.truncating, "choices": PADDING_SIDES},
        "epochs": {
            "default": Schedule.max_epochs,
            "type": int,
            "help": "most epochs before stopping",
        },
        "workers": {
            "default": Schedule.workers,
            "type": int,
            "help": "tasks that train side by side",
        },
        "seed": {"default": SEED, "type": int},
        "archive": {"help": "folder that keeps each build's model and report"},
        "from-training": {
            "default": False,
            "action": "store_true",
            "help": "reuse the build's datasets",
        },
        "scores": {"help": "Parquet table of logged predictions"},
        "bundle": {"help": "folder of a saved model bundle"},
        "threshold": {
            "default": OPERATING_THRESHOLD,
            "type": float,
            "help": "scores above it are class 1",
        },
        "output": {"help": "folder to write"},
        "inbox": {"help": "folder in which Parquet files arrive"},
        "approvals": {"help": "folder in which premoderation files arrive"},
        "ratings": {"help": "folder in which rating files arrive"},
        "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
        "files-per-batch": {"default": StreamRunner.files_per_batch, "type": int},
        "interval": {
            "default": None,
            "help": "such as '1 minute'; without it, the stream ends when idle",
        },
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "QUERY",
            "help": "one of: %(choices)s",
        },
        "tables": {"help": "folder that holds the input tables"},
        "statement": {"help": "SQL over the warehouse tables, with :name parameters"},
        "parameters": {
            "default": None,
            "type": json.loads,
            "help": "JSON object of parameter values",
        },
    }


PUBLISH_OPTIONS = "warehouse target ledger ledger-table ledger-options build files"
CURATION_OPTIONS = "created-after min-rating stop-tags"
ENCODING_OPTIONS = "max-features maxlen padding truncating"
TRAINING_OPTIONS = (
    f"method tokenizer? vectors? {ENCODING_OPTIONS} dimension epochs workers seed"
)
STREAMING_OPTIONS = "output checkpoint files-per-batch interval"

Command = Callable[[SparkSession, Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def command(name: str, options: str) -> Callable[[Command], Command]:
    """Register a command and its option names. A ``?`` suffix makes a required option optional."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options.split())
        return handler

    return register


def _build_ledger(spark: SparkSession, args: Namespace) -> Ledger:
    if not args.ledger.startswith("jdbc:"):
        return ParquetLedger(spark, args.ledger)
    jdbc_options = (
        json.loads(args.ledger_options.read_text()) if args.ledger_options else None
    )
    return JdbcLedger(spark, args.ledger, args.ledger_table, jdbc_options)


def _build_publisher(spark: SparkSession, args: Namespace) -> Publisher:
    return Publisher(
        spark, args.target, _build_ledger(spark, args), args.build, args.files
    )


def _build_curation_rules(args: Namespace) -> CurationRules:
    return CurationRules(args.created_after, args.min_rating, tuple(args.stop_tags))


def _build_padding_config(args: Namespace) -> PaddingConfig:
    return PaddingConfig(args.maxlen, args.padding, args.truncating)


def _load_vocabulary(spark: SparkSession, args: Namespace) -> Vocabulary:
    return Vocabulary(read_tokenizer(spark, args.tokenizer), args.max_features)


def _build_training_config(spark: SparkSession, args: Namespace) -> Recipe:
    return Recipe(
        Method(args.method),
        read_tokenizer(spark, args.tokenizer) if args.tokenizer else None,
        read_parquet(spark, args.vectors, WORD_VECTORS) if args.vectors else None,
        _build_padding_config(args),
        Schedule(max_epochs=args.epochs, workers=args.workers),
        args.max_features,
        args.dimension,
        args.seed,
    )


def _read_examples(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return read_parquet(spark, args.examples, EXAMPLES)
    return read_examples_csv(spark, args.examples, multi_line=args.format == "csv")


def _build_stream_runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint, args.files_per_batch, args.interval)


@command("validate", "warehouse")
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the warehouse table schemas and count duplicate rows, null keys and orphaned rows."""
    return audit_warehouse_integrity(Warehouse(spark, args.warehouse))


@command("export-positives", f"{PUBLISH_OPTIONS} positives")
def export_positives(spark: SparkSession, args: Namespace) -> None:
    """Publish one dataset per listed deletion reason."""
    exports.export_positives(
        Warehouse(spark, args.warehouse), _build_publisher(spark, args), args.positives
    )


@command("export-negatives", f"{PUBLISH_OPTIONS} negatives {CURATION_OPTIONS}")
def export_negatives(spark: SparkSession, args: Namespace) -> None:
    """Publish the dataset of legitimate questions."""
    warehouse = Warehouse(spark, args.warehouse)
    exports.export_negatives(
        warehouse,
        _build_publisher(spark, args),
        args.negatives,
        _build_curation_rules(args),
    )


@command("export-build", f"{PUBLISH_OPTIONS} positives {CURATION_OPTIONS}")
def export_build(spark: SparkSession, args: Namespace) -> None:
    """Run the positive and then the negative export under one build."""
    warehouse = Warehouse(spark, args.warehouse)
    exports.export_build(
        warehouse,
        _build_publisher(spark, args),
        args.positives,
        _build_curation_rules(args),
    )


@command("refresh", f"{PUBLISH_OPTIONS} reason day")
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild a deletion reason's dataset as of a given date and publish it as a new version."""
    warehouse = Warehouse(spark, args.warehouse)
    return exports.refresh_daily(
        warehouse, _build_publisher(spark, args), args.reason, {args.day: args.build}
    )


@command("audit", "target ledger ledger-table ledger-options output")
def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare every published version with the ledger, and list staged and retired copies."""
    report = audit_store(spark, args.target, _build_ledger(spark, args))
    output = Folder(spark, args.output)
    replace_table(report.leftovers, output / "leftovers")
    return replace_table(report.versions, output / "versions").groupBy("status").count()


@command("merge-labels", "warehouse output positives")
def merge_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the labels from a dump's deletions and approvals into a stored label table."""
    merged_df = labels.merge_decisions(
        Warehouse(spark, args.warehouse), args.output, args.positives
    )
    return merged_df.groupBy("change").count()


@command("prepare-sets", f"examples format tokenizer output {ENCODING_OPTIONS} seed")
def prepare_sets(spark: SparkSession, args: Namespace) -> None:
    """Write encoded training, validation and test splits, balancing the training split."""
    examples_df = _read_examples(spark, args)
    vocabulary = _load_vocabulary(spark, args)
    features.write_training_sets(
        examples_df, vocabulary, args.output, _build_padding_config(args), args.seed
    )


@command(
    "refit-vocabulary",
    "examples format tokenizer vectors output max-features dimension",
)
def refit_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Fit a new vocabulary and remap the word vectors to its token ids."""
    tokenizer_df = read_tokenizer(spark, args.tokenizer)
    vectors_df = read_parquet(spark, args.vectors, WORD_VECTORS)
    examples_df = _read_examples(spark, args)
    features.refit_embeddings(
        examples_df,
        tokenizer_df,
        vectors_df,
        args.output,
        args.max_features,
        args.dimension,
    )


@command("train", f"examples format output build {TRAINING_OPTIONS}")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier, evaluate it on the test split and save its bundle."""
    examples_df = _read_examples(spark, args)
    require_both_classes(examples_df)
    training.train_and_report(
        examples_df, args.output, _build_training_config(spark, args), args.build
    )


@command(
    "release",
    f"{PUBLISH_OPTIONS} archive from-training positives {CURATION_OPTIONS} {TRAINING_OPTIONS}",
)
def release_build(spark: SparkSession, args: Namespace) -> None:
    """Export a build's datasets, train on them, and archive the model and report."""
    warehouse = Warehouse(spark, args.warehouse)
    publisher = _build_publisher(spark, args)
    config = _build_training_config(spark, args)
    if args.from_training:
        release.train_on_published(publisher, args.archive, args.positives, config)
    else:
        release.release_build(
            warehouse,
            publisher,
            args.archive,
            args.positives,
            _build_curation_rules(args),
            config,
        )


@command("deploy", "archive build")
def deploy(spark: SparkSession, args: Namespace) -> None:
    """Deploy an archived build's model to production."""
    DeploymentRegistry(spark, args.archive).deploy(args.build)


@command(
    "train-per-reason",
    f"warehouse reasons output {CURATION_OPTIONS} {TRAINING_OPTIONS}",
)
def train_per_reason(spark: SparkSession, args: Namespace) -> None:
    """Train one classifier per deletion reason against the shared negatives."""
    warehouse = Warehouse(spark, args.warehouse)
    release.train_per_reason(
        warehouse,
        args.reasons,
        args.output,
        _build_curation_rules(args),
        _build_training_config(spark, args),
    )


@command("evaluate", "scores examples format output threshold")
def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an evaluation report for each build in a prediction log."""
    scores_df = read_parquet(spark, args.scores, SCORES)
    return reports.evaluate_builds(
        scores_df, _read_examples(spark, args), args.output, args.threshold
    )


@command("score", "warehouse bundle output threshold")
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the whole question archive with a saved bundle."""
    scores_df = scoring.score_archive(
        Warehouse(spark, args.warehouse), args.bundle, args.output, args.threshold
    )
    return scores_df.groupBy("needs_review").count()


@command("stream-positives", f"warehouse inbox positives {STREAMING_OPTIONS}")
def stream_positives(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the positive dataset from a stream of deletion reasons."""
    datasets.stream_positives(
        spark,
        args.warehouse,
        args.inbox,
        args.output,
        _build_stream_runner(args),
        args.positives,
    ).awaitTermination()


@command(
    "stream-negatives",
    f"warehouse approvals ratings {CURATION_OPTIONS} {STREAMING_OPTIONS}",
)
def stream_negatives(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the negative dataset from streams of approvals and ratings."""
    datasets.stream_negatives(
        spark,
        args.warehouse,
        args.approvals,
        args.ratings,
        args.output,
        _build_stream_runner(args),
        _build_curation_rules(args),
    ).awaitTermination()


@command("stream-sequences", f"inbox tokenizer {ENCODING_OPTIONS} {STREAMING_OPTIONS}")
def stream_sequences(spark: SparkSession, args: Namespace) -> None:
    """Encode incoming questions as padded sequences."""
    predictions.stream_sequences(
        _load_vocabulary(spark, args),
        args.inbox,
        args.output,
        _build_stream_runner(args),
        _build_padding_config(args),
    ).awaitTermination()


@command("stream-scores", f"inbox bundle threshold {STREAMING_OPTIONS}")
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming questions with a saved bundle."""
    predictions.stream_scores(
        spark,
        args.bundle,
        args.inbox,
        args.output,
        _build_stream_runner(args),
        args.threshold,
    ).awaitTermination()


@command("stream-production", f"inbox archive threshold {STREAMING_OPTIONS}")
def stream_production(spark: SparkSession, args: Namespace) -> None:
    """Score incoming questions with the current production build."""
    predictions.stream_production_scores(
        DeploymentRegistry(spark, args.archive),
        args.inbox,
        args.output,
        _build_stream_runner(args),
        args.threshold,
    ).awaitTermination()


@command("stream-confusion", f"inbox examples format threshold {STREAMING_OPTIONS}")
def stream_confusion(spark: SparkSession, args: Namespace) -> None:
    """Update each build's daily confusion matrix from a stream of predictions."""
    predictions.stream_confusion(
        _read_examples(spark, args),
        args.inbox,
        args.output,
        _build_stream_runner(args),
        args.threshold,
    ).awaitTermination()


@command("query", "name tables output?")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query. Only the output folder is modified."""
    result_df = discover_queries()[args.name](spark, args.tables)
    return replace_table(result_df, args.output) if args.output else result_df


@command("sql", "warehouse statement parameters output?")
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement over the warehouse tables."""
    result_df = Warehouse(spark, args.warehouse).sql(args.statement, args.parameters)
    return replace_table(result_df, args.output) if args.output else result_df


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="modsift",
        description="Labelled datasets and classifiers for question moderation.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    option_specs = _get_option_specs()
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for option in options:
            spec = option_specs[option.removesuffix("?")]
            required = "default" not in spec and not option.endswith("?")
            subparser.add_argument(
                f"--{option.removesuffix('?')}", required=required, **spec
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("modsift").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result_df = handler(build_session(f"modsift {args.command}"), args)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
