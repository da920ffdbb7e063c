"""Command-line interface with one subcommand per job, each taking its input and output paths."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hushmark.errors import DataError, HushmarkError
from hushmark.functions.cleaning import (
    ANY_LETTER_OR_NUMBER,
    OPTIONAL_STAGES,
    VIETNAMESE_ALPHABET,
    Cleaning,
)
from hushmark.functions.features import Features
from hushmark.operators.corpus import with_comment_ids
from hushmark.operators.curves import PRECISION_FLOOR
from hushmark.operators.lexicon import Lexicon, get_terms_by_list
from hushmark.operators.model import (
    SHIPPED_PROBABILITY,
    Threshold,
    probability_to_margin,
)
from hushmark.operators.naive_bayes import ALPHA
from hushmark.plans import evaluation, preparation, serving, training
from hushmark.plans.rebuild import STAGES, RebuildPipeline
from hushmark.queries.catalogue import all_queries
from hushmark.runtime import build_session
from hushmark.sources import files, inputs, split_csv
from hushmark.sources.artifacts import promote, roll_back, save_threshold
from hushmark.sources.inputs import read_input
from hushmark.streaming import labels, messages
from hushmark.streaming.inputs import create_stateful_session, watch_folder

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_ALPHABETS = {"vietnamese": VIETNAMESE_ALPHABET, "any": ANY_LETTER_OR_NUMBER}
_VIEWS = {view.name: view for view in (*messages.VIEWS, *labels.VIEWS)}
_MESSAGE_VIEWS = [view.name for view in messages.VIEWS]

_OPTIONS: dict[str, dict] = {
    "--corpus": {
        "required": True,
        "help": "labelled comments: Parquet, an export, or a folder of <split>.csv files",
    },
    "--files": {
        "required": True,
        "help": "Parquet with one delivered CSV file per row",
    },
    "--messages": {"required": True, "help": "Parquet with message_id and text"},
    "--scores": {"required": True, "help": "Parquet with comment_id, scorer and score"},
    "--decisions": {
        "required": True,
        "help": "Parquet with decision_id, message_id, decided_at and upheld",
    },
    "--cases": {
        "required": True,
        "help": "Parquet with case_id, text, label, note and tier",
    },
    "--data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--input": {"required": True, "help": "what an earlier job stored"},
    "--model": {"required": True, "help": "folder of the model and its threshold"},
    "--reports": {"required": True, "help": "folder for reports"},
    "--output": {"required": True, "help": "folder for the result"},
    "--lexicon": {
        "help": "Parquet with term and list_name (default: the built-in Vietnamese list)"
    },
    "--list": {
        "default": "active",
        "help": "which list of the lexicon to use (default: %(default)s)",
    },
    "--alphabet": {
        "choices": _ALPHABETS,
        "default": "vietnamese",
        "help": "the characters that count in a match",
    },
    "--ngrams": {
        "type": int,
        "nargs": 2,
        "default": (2, 4),
        "metavar": ("MIN", "MAX"),
        "help": "n-gram sizes",
    },
    "--skip": {
        "nargs": "*",
        "default": (),
        "choices": OPTIONAL_STAGES,
        "help": "cleaning stages to leave out",
    },
    "--rule": {"help": "a further cleaning step, as a Spark SQL expression over text"},
    "--alpha": {
        "type": float,
        "default": ALPHA,
        "help": "smoothing (default: %(default)s)",
    },
    "--floor": {
        "type": float,
        "default": PRECISION_FLOOR,
        "help": "precision of the reported alternative threshold",
    },
    "--probability": {
        "type": float,
        "default": SHIPPED_PROBABILITY,
        "help": "default: the shipped threshold",
    },
    "--preferred": {
        "default": "incumbent",
        "help": "the scorer that is kept when the gap is only noise",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a fault instead of only reporting it",
    },
    "--spans": {
        "choices": serving.SPAN_CHOICES,
        "default": "none",
        "help": "the messages to explain word by word",
    },
    "--stage": {"choices": STAGES, "help": "run only this stage"},
    "--restart": {
        "action": "store_true",
        "help": "start over instead of continuing an unfinished run",
    },
    "--views": {
        "nargs": "+",
        "choices": _MESSAGE_VIEWS,
        "default": _MESSAGE_VIEWS,
        "help": "default: all",
    },
    "--view": {"required": True, "choices": _VIEWS},
    "--follow": {
        "action": "store_true",
        "help": "keep waiting for new files instead of stopping when caught up",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files that one batch takes",
    },
    "--name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting; may be repeated",
    },
}
_LEXICON = ("--lexicon", "--list", "--alphabet")
_FEATURES = ("--ngrams", "--skip", "--rule")
_STREAM = ("--output", "--follow", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its summary, if any. Return exit status 1 if the job raises ``HushmarkError``."""
    parser = argparse.ArgumentParser(
        prog="hushmark", description="Text moderation on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hushmark").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(setting.partition("=")[::2] for setting in args.conf)
    )
    try:
        summary_df = args.command(spark, args)
    except HushmarkError as error:
        print(f"hushmark: {error}", file=sys.stderr)
        return 1
    if summary_df is not None:
        summary_df.show(truncate=False)
    return 0


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command("export", "--corpus", "--output")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a corpus as CSV per split."""
    preparation.export_splits(_load_corpus(spark, args), args.output)


@_register_command("ingest", "--files", "--output", "--strict")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load delivered CSV files into one corpus, rejecting invalid files."""
    preparation.ingest_split_files(
        read_input(spark, args.files, "file_id"), args.output, args.strict
    )


@_register_command("unpack", "--files", "--output")
def _unpack(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each delivery as a corpus folder of CSV files, and count the files by their status."""
    folders = split_csv.write_delivery_folders(
        read_input(spark, args.files), args.output
    )
    return (
        split_csv.load_folders(folders, args.output)
        .verdicts.groupBy("status", "loaded")
        .count()
    )


@_register_command("profile", "--corpus", "--reports", "--strict")
def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report a corpus's validity, class balance, text lengths and frequent n-grams."""
    return preparation.profile_corpus(
        _load_corpus(spark, args), args.reports, strict=args.strict
    )


@_register_command(
    "train", "--corpus", "--model", "--reports", *_FEATURES, "--alpha", "--strict"
)
def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit both Naive Bayes variants and save the best model."""
    corpus = _load_corpus(spark, args)
    return training.train_and_select(
        corpus, args.model, args.reports, _build_features(args), args.alpha, args.strict
    )


@_register_command(
    "train-logistic", "--corpus", "--model", "--reports", *_FEATURES, "--strict"
)
def _train_logistic(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and save a logistic regression model, and compare it with Naive Bayes."""
    selection = training.train_logistic(
        _load_corpus(spark, args),
        args.model,
        args.reports,
        _build_features(args),
        args.strict,
    )
    return selection.to_frame(spark, "model")


@_register_command(
    "retrain", "--corpus", "--messages", "--decisions", "--model", "--reports"
)
def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain with moderator decisions added, and save the model and its threshold if it is clearly better."""
    feedback_dfs = read_input(spark, args.messages), read_input(spark, args.decisions)
    return training.retrain_from_decisions(
        _load_corpus(spark, args), *feedback_dfs, args.model, args.reports
    )


@_register_command(
    "evaluate", "--corpus", "--model", "--reports", "--floor", "--strict"
)
def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune the saved model's threshold on the dev split and report evaluation metrics."""
    return evaluation.tune_and_evaluate(
        _load_corpus(spark, args), args.model, args.reports, args.floor, args.strict
    )


@_register_command("set-threshold", "--model", "--probability")
def _set_threshold(spark: SparkSession, args: Arguments) -> None:
    """Save a manually chosen threshold instead of a tuned one."""
    save_threshold(
        spark,
        Threshold(probability_to_margin(args.probability), "set by hand"),
        args.model,
    )


@_register_command("select-scorer", "--scores", "--corpus", "--reports", "--preferred")
def _select_scorer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select an external classifier based on its dev split scores."""
    return evaluation.select_scorer(
        read_input(spark, args.scores),
        _load_corpus(spark, args),
        args.reports,
        args.preferred,
    )


@_register_command("gate", "--cases", "--model", *_LEXICON, "--reports", "--strict")
def _check_hard_cases(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check a model and a lexicon against the hard cases."""
    cases_df = read_input(spark, args.cases, "case_id")
    return evaluation.release_gate(
        cases_df, args.model, _load_lexicon(spark, args), args.reports, args.strict
    )


@_register_command("mine-cases", "--corpus", "--output")
def _mine_hard_cases(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract obfuscated training comments as hard cases, and count them by obfuscation type and label."""
    return (
        evaluation.mine_hard_cases(_load_corpus(spark, args), args.output)
        .groupBy("note", "label")
        .count()
    )


@_register_command("promote", "--input", "--model")
def _promote(spark: SparkSession, args: Arguments) -> None:
    """Atomically promote the model and threshold from another folder to serving."""
    promote(spark, args.input, args.model)


@_register_command("roll-back", "--model")
def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back to the previously served model and threshold."""
    roll_back(spark, args.model)


@_register_command(
    "moderate", "--messages", "--model", *_LEXICON, "--output", "--spans"
)
def _moderate(spark: SparkSession, args: Arguments) -> None:
    """Mask and flag a backlog of messages."""
    backlog_df = read_input(spark, args.messages)
    serving.moderate_backlog(
        backlog_df, args.model, _load_lexicon(spark, args), args.output, args.spans
    )


@_register_command("review", "--input", "--output")
def _review(spark: SparkSession, args: Arguments) -> None:
    """Build review panels from messages stored with spans, or from a stream's history."""
    serving.build_review_table(spark, args.input, args.output)


@_register_command("mask", "--messages", *_LEXICON, "--output")
def _mask(spark: SparkSession, args: Arguments) -> None:
    """Store a masked history that can be updated when the lexicon changes."""
    serving.store_masked_history(
        read_input(spark, args.messages), _load_lexicon(spark, args), args.output
    )


@_register_command("remask", "--input", *_LEXICON)
def _remask(spark: SparkSession, args: Arguments) -> None:
    """Update a masked history in place using a new lexicon."""
    serving.remask_history(spark, _load_lexicon(spark, args), args.input)


@_register_command(
    "rebuild", "--corpus", "--messages", *_LEXICON, "--output", "--stage", "--restart"
)
def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Export, train, tune and moderate in one resumable run."""
    pipeline = RebuildPipeline(
        _load_corpus(spark, args),
        read_input(spark, args.messages),
        _load_lexicon(spark, args),
        args.output,
    )
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.run(resume=not args.restart)


@_register_command(
    "stream-messages", "--messages", "--model", *_LEXICON, "--views", *_STREAM
)
def _stream_messages(spark: SparkSession, args: Arguments) -> None:
    """Start or resume moderating messages as their files arrive."""
    stream_df = watch_folder(
        spark, args.messages, inputs.MESSAGES_SCHEMA, args.files_per_batch
    )
    views = [_VIEWS[name] for name in args.views]
    query = messages.start_moderation(
        stream_df,
        args.model,
        _load_lexicon(spark, args),
        args.output,
        views,
        args.follow,
    )
    query.awaitTermination()


@_register_command("stream-comments", "--corpus", *_FEATURES, *_STREAM)
def _stream_comments(spark: SparkSession, args: Arguments) -> None:
    """Start or resume incrementally updating a live model from newly labelled comments."""
    stream_df = watch_folder(
        spark, args.corpus, inputs.COMMENTS_SCHEMA, args.files_per_batch
    )
    labels.start_model_update(
        stream_df, args.output, _build_features(args), args.follow
    ).awaitTermination()


@_register_command("freeze", "--input", "--model", "--alpha")
def _freeze(spark: SparkSession, args: Arguments) -> None:
    """Save a snapshot of a live model for tuning and serving."""
    labels.save_model_snapshot(spark, args.input, args.model, args.alpha)


@_register_command("stream-files", "--files", *_STREAM)
def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Start or resume refreshing the corpus as CSV files are delivered."""
    stream_df = watch_folder(
        spark, args.files, inputs.SPLIT_FILES_SCHEMA, args.files_per_batch
    )
    labels.start_file_refresh(stream_df, args.output, args.follow).awaitTermination()


@_register_command("stream-scores", "--scores", "--corpus", *_STREAM)
def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Start or resume tracking evaluation metrics per scorer."""
    spark = create_stateful_session(spark)
    scores_df = watch_folder(
        spark, args.scores, inputs.SCORES_SCHEMA, args.files_per_batch
    )
    comments_df = watch_folder(
        spark, args.corpus, inputs.COMMENTS_SCHEMA, args.files_per_batch
    )
    labels.start_scorer_metrics(
        scores_df, comments_df, args.output, args.follow
    ).awaitTermination()


@_register_command("snapshot", "--input", "--view", "--output")
def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write a snapshot of a streaming view to a new folder as plain Parquet."""
    _VIEWS[args.view].read(spark, args.input).write.parquet(args.output)


@_register_command("query", "--name", "--data", "--output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Write the result of a predefined query to a new folder as plain Parquet."""
    all_queries()[args.name](spark, args.data).write.parquet(args.output)


def _load_corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    if files.exists(spark, f"{args.corpus}/train.csv"):
        return split_csv.read_splits(spark, args.corpus)
    if files.exists(spark, f"{args.corpus}/{preparation.EXPORT_REPORT}"):
        return split_csv.read_exported_splits(spark, args.corpus)
    return with_comment_ids(read_input(spark, args.corpus, "comment_id"))


def _build_features(args: Arguments) -> Features:
    return Features(Cleaning(tuple(args.skip), args.rule), *args.ngrams)


def _load_lexicon(spark: SparkSession, args: Arguments) -> Lexicon:
    alphabet = _ALPHABETS[args.alphabet]
    if args.lexicon is None:
        return Lexicon.of(spark, alphabet=alphabet)
    terms_df = get_terms_by_list(read_input(spark, args.lexicon), args.list)
    if terms_df.isEmpty():
        raise DataError(
            f"The lexicon at {args.lexicon} has no list named {args.list!r}."
        )
    return Lexicon(terms_df, alphabet)
