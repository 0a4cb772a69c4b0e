"""Train classifiers on ECG heartbeats, publish beats to topics, and score them as they arrive."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatwatch import workflows
from beatwatch.layout import (
    ANONYMOUS_TOPIC,
    BEAT_LENGTH,
    COHORTS,
    PATIENT_TOPIC,
    SEED,
    TOPICS,
    WARNING_THRESHOLD,
)
from beatwatch.models import LogisticModel, Model
from beatwatch.models.online import UpdateSchedule
from beatwatch.operators import beats, splits
from beatwatch.operators.lines import to_messages
from beatwatch.operators.scoring import PREVIEW_ROWS
from beatwatch.operators.training import CLASSIFIERS, Classifier
from beatwatch.plans.catalogue import JOBS
from beatwatch.session import LARGE_STATE_SETTINGS, build_session
from beatwatch.sources import csv_files
from beatwatch.sources.model_store import export_model, load_model
from beatwatch.sources.tables import KeyedTable, replace_table
from beatwatch.sources.topics import KafkaTopics, TopicFolder, Topics
from beatwatch.streaming import ingestion, lag, learning, monitors, patients, serving
from beatwatch.streaming.jobs import BATCH_INTERVAL_SECONDS, StreamJob
from beatwatch.workspace import resolve_output_folder

KAFKA_SCHEME = "kafka://"

_CLASSIFIER_PARAMS = {
    "penalty": {
        "type": float,
        "help": "logistic: strength of the L2 penalty (default: 0.01)",
    },
    "max_iterations": {
        "type": int,
        "help": "logistic and mlp: iteration limit (default: 1000 and 200)",
    },
    "n_trees": {"type": int, "help": "forest: number of trees (default: 100)"},
    "max_depth": {"type": int, "help": "forest: depth of a tree (default: 10)"},
    "hidden": {
        "type": int,
        "nargs": "+",
        "help": "mlp: sizes of the hidden layers (default: 128 64 32)",
    },
    "block_size": {
        "type": int,
        "help": "mlp: beats per matrix (default: to suit the partitions)",
    },
}
_MONITORS_WITH_MODEL = {
    "episodes": patients.sustained_warnings,
    "sessions": patients.monitoring_sessions,
    "latest-risk": patients.latest_risk,
    "metrics": monitors.running_metrics,
    "positive-rate": monitors.sliding_positive_rate,
    "drift": monitors.range_drift,
}
_MONITORS_WITHOUT_MODEL = {
    "sends": ingestion.archive_sends,
    "rejects": ingestion.quarantine_rejects,
    "activity": monitors.active_subjects,
    "delays": monitors.delivery_delay,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("beatwatch").setLevel(logging.INFO)
    options.command(options)


def train(options: Namespace) -> None:
    """Train a classifier on CSV files, print its evaluation metrics and save it."""
    _train(options)


def promote(options: Namespace) -> None:
    """Train a challenger on a table of beats and promote it if it outperforms the served model on held-out data."""
    trainable_df = beats.filter_trainable(
        beats.pack_samples(_get_spark().read.parquet(options.beats))
    )
    split = splits.split_rows(
        trainable_df, ["beat_id"], options.train_share, options.seed
    )
    result = workflows.train_and_promote_challenger(
        split, _build_classifier(options), options.model
    )
    print(
        f"Held-out ROC AUC: {result.incumbent_auc} as served, {result.challenger_auc} for the challenger"
    )
    print(
        "The challenger is served now" if result.promoted else "The served model stays"
    )


def export(options: Namespace) -> None:
    """Export a saved model in Spark ML format, loadable with PipelineModel.load."""
    export_model(_get_spark(), _load_model(options), options.to)


def publish(options: Namespace) -> None:
    """Publish each CSV line as a JSON message to its cohort's topic."""
    messages_df = to_messages(
        _read_csv_lines(options.normal, options.abnormal),
        dict(zip(COHORTS, options.topics)),
    )
    _create_broker(options).publish(
        messages_df.withColumn("subject_id", lit(options.subject_id).cast("bigint"))
    )


def monitor(options: Namespace) -> None:
    """Publish beats from raw recordings with their subject and timestamp, and score them with a saved model."""
    signals_df, windows_df = (
        _get_spark().read.parquet(path) for path in (options.signals, options.windows)
    )
    routes = workflows.route_by_known_subject(
        signals_df, options.patient_topic, options.anonymous_topic
    )
    scored_df = workflows.monitor_recordings(
        routes,
        windows_df,
        _create_broker(options),
        _load_model(options),
        options.output,
    )
    scored_df.select("topic", "subject_id", "sent_at", "prediction", "score").show(
        truncate=False
    )


def serve(options: Namespace) -> None:
    """Score messages from the topics with a saved model."""
    build_job = serving.serve_to_console if options.sink == "console" else serving.serve
    _run_stream(
        build_job(
            _subscribe(options),
            _load_model(options),
            options.output,
            strict=options.strict,
        ),
        options,
    )


def run_system(options: Namespace) -> None:
    """Train and save a model, publish the replay files, and score them with the saved model."""
    model = _train(options)
    replay_df = _read_csv_lines(options.replay_normal, options.replay_abnormal)
    scored_df = workflows.publish_and_serve(
        replay_df, _create_broker(options), model, options.output, options.topics
    )
    scored_df.select("topic", "label", "prediction", "score").show(truncate=False)


def load(options: Namespace) -> None:
    """Ingest CSV files into a table of beats as they arrive in the landing directory."""
    text_df = csv_files.stream_text(_get_spark(), options.landing, options.batch_limit)
    _run_stream(
        ingestion.load_csv_files(text_df, options.output, options.length), options
    )


def warn(options: Namespace) -> None:
    """Write one warning for each high-risk heartbeat on the topics."""
    subjects_df = _get_spark().read.parquet(options.subjects)
    job = patients.emit_early_warnings(
        _subscribe(options),
        _load_model(options),
        subjects_df,
        options.output,
        options.threshold,
    )
    _run_stream(job, options)


def watch(options: Namespace) -> None:
    """Continuously update a monitoring table for patients or topic traffic."""
    if options.table in _MONITORS_WITHOUT_MODEL:
        job = _MONITORS_WITHOUT_MODEL[options.table](
            _subscribe(options), options.output
        )
    elif not options.model:
        raise SystemExit(f"watching {options.table} needs --model")
    elif options.table == "lag":
        read_log = partial(_create_broker(options).read, options.topics)
        job = lag.serve_with_lag(
            _subscribe(options), read_log, _load_model(options), options.output
        )
    else:
        job = _MONITORS_WITH_MODEL[options.table](
            _subscribe(options), _load_model(options), options.output
        )
    _run_stream(job, options)


def show(options: Namespace) -> None:
    """Print the current rows of a table that is updated in place, such as the episodes or the metrics."""
    table = KeyedTable.open(_get_spark(), options.table)
    table.read().orderBy(*table.key).show(options.rows, truncate=False)


def learn(options: Namespace) -> None:
    """Serve a logistic regression model and update it online from labeled messages."""
    model = _load_model(options)
    if not isinstance(model, LogisticModel):
        raise SystemExit(
            f"only a logistic regression can learn online, and {model.name} is a {model.kind}"
        )
    _run_stream(
        learning.learn_online(
            _subscribe(options),
            model,
            options.output,
            UpdateSchedule(options.update_beats),
        ),
        options,
    )


def run_job(options: Namespace) -> None:
    """Run a built-in job on an archive directory."""
    job = JOBS[options.name]
    writes_files = "output" in inspect.signature(job).parameters
    if options.output and not writes_files:
        raise SystemExit(
            f"{options.name} writes no files of its own; use --result to keep its result"
        )
    result_df = job(
        _get_spark(),
        options.archive,
        **({"output": options.output} if writes_files else {}),
    )
    (replace_table(result_df, options.result) if options.result else result_df).show(
        truncate=40
    )


def list_jobs(options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job)}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        settings=LARGE_STATE_SETTINGS
    )


def _read_csv_lines(normal_path: str, abnormal_path: str) -> DataFrame:
    return csv_files.read_lines(
        _get_spark(), {"normal": normal_path, "abnormal": abnormal_path}
    )


def _build_classifier(options: Namespace) -> Classifier:
    """Build the selected classifier with the given hyperparameters, exiting if any are unsupported."""
    default = CLASSIFIERS[options.classifier]
    supported = {field.name for field in fields(default)}
    overrides = {
        name: getattr(options, name)
        for name in _CLASSIFIER_PARAMS
        if getattr(options, name) is not None
    }
    if unsupported := sorted(overrides.keys() - supported):
        raise SystemExit(
            f"a {options.classifier} classifier has no setting {', '.join(map(_to_cli_flag, unsupported))}"
        )
    return replace(
        default, **overrides, **({"seed": options.seed} if "seed" in supported else {})
    )


def _to_cli_flag(setting: str) -> str:
    return f"--{setting.replace('_', '-')}"


def _train(options: Namespace) -> Model:
    classifier = _build_classifier(options)
    lines_df = _read_csv_lines(options.normal, options.abnormal)
    rejects_path = resolve_output_folder(
        _get_spark(), options.rejects, "rejected-lines"
    )
    run = workflows.train(
        lines_df,
        classifier,
        options.model,
        rejects_path,
        options.length,
        options.train_share,
        options.seed,
    )
    if run.model is None:
        raise SystemExit(
            f"no line can be trained on; the reasons are in {rejects_path}"
        )
    run.preview().show(truncate=False)
    run.report().show(truncate=False, vertical=True)
    print(f"Rejected lines are in {rejects_path}")
    return run.model


def _load_model(options: Namespace) -> Model:
    return load_model(_get_spark(), options.model, options.model_name)


def _create_broker(options: Namespace) -> Topics:
    if options.broker.startswith(KAFKA_SCHEME):
        return KafkaTopics(_get_spark(), options.broker.removeprefix(KAFKA_SCHEME))
    return TopicFolder(_get_spark(), options.broker)


def _subscribe(options: Namespace) -> DataFrame:
    broker = _create_broker(options)
    if isinstance(broker, KafkaTopics):
        return broker.subscribe(
            options.topics, start=options.start, messages_per_batch=options.batch_limit
        )
    stream_df = broker.subscribe(options.topics, files_per_batch=options.batch_limit)
    if options.start == "earliest":
        return stream_df
    start_time = None if options.start == "latest" else options.start
    return serving.filter_from_offsets(
        stream_df,
        serving.resolve_start_offsets(
            broker.read(options.topics), start_time, options.output
        ),
    )


def _run_stream(job: StreamJob, options: Namespace) -> None:
    if options.until == "caught-up":
        job.catch_up()
    elif options.until == "drained":
        job.drain(options.interval)
    else:
        job.start(options.interval).awaitTermination()


def _parse_start_position(text: str) -> str | datetime:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--normal",
        required=True,
        help="CSV file, folder or pattern of the normal cohort",
    )
    parser.add_argument(
        "--abnormal",
        required=True,
        help="CSV file, folder or pattern of the abnormal cohort",
    )


def _add_length_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--length",
        type=int,
        default=BEAT_LENGTH,
        help="samples per beat (default: %(default)s)",
    )


def _add_classifier_options(parser: ArgumentParser) -> None:
    parser.add_argument("--classifier", choices=CLASSIFIERS, default=LogisticModel.kind)
    parser.add_argument(
        "--train-share",
        type=float,
        default=splits.TRAIN_FRACTION,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="of the split and the classifier (default: %(default)s)",
    )
    for setting, kwargs in _CLASSIFIER_PARAMS.items():
        parser.add_argument(_to_cli_flag(setting), **kwargs)


def _add_training_options(parser: ArgumentParser) -> None:
    _add_classifier_options(parser)
    parser.add_argument(
        "--model",
        required=True,
        help="folder to save the model to; an earlier one is replaced",
    )
    parser.add_argument(
        "--rejects", help="folder for the lines that can't be trained on"
    )


def _add_broker_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--broker",
        required=True,
        help=f"{KAFKA_SCHEME}host:port, or a folder that holds the topics",
    )


def _add_publisher_options(parser: ArgumentParser) -> None:
    _add_broker_option(parser)
    parser.add_argument(
        "--topics",
        nargs=2,
        default=TOPICS,
        metavar=("NORMAL", "ABNORMAL"),
        help="the cohorts' topics",
    )


def _add_model_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--model", required=required, help="model folder or table of models"
    )
    parser.add_argument("--model-name", help="which model of a table to use")


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder for results and progress; reuse it to resume",
    )


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=float,
        default=BATCH_INTERVAL_SECONDS,
        help="seconds between batches",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most messages (Kafka) or files (folders) in a batch",
    )
    parser.add_argument(
        "--until",
        choices=("stopped", "drained", "caught-up"),
        default="stopped",
        help="run until stopped, or end once nothing is waiting: drained keeps the interval, caught-up doesn't",
    )


def _add_consumer_options(parser: ArgumentParser) -> None:
    _add_broker_option(parser)
    parser.add_argument(
        "--topics",
        nargs="+",
        default=TOPICS,
        help="topics to read (default: both cohorts')",
    )
    parser.add_argument(
        "--start",
        type=_parse_start_position,
        default="earliest",
        help="where a new consumer begins: earliest (default), latest, or an ISO time, in UTC unless it has a zone",
    )
    _add_output_option(parser)
    _add_trigger_options(parser)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="beatwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *option_groups: Callable[[ArgumentParser], None],
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "train", train, _add_csv_options, _add_training_options, _add_length_option
    )

    promote_parser = add_command("promote", promote, _add_classifier_options)
    promote_parser.add_argument(
        "--beats", required=True, help="Parquet table with beat_id, t1..t187 and label"
    )
    promote_parser.add_argument(
        "--model", required=True, help="folder of the served model"
    )

    export_parser = add_command("export", export, _add_model_options)
    export_parser.add_argument(
        "--to",
        required=True,
        help="folder to write; an earlier model in it is replaced",
    )

    publish_parser = add_command(
        "publish", publish, _add_csv_options, _add_publisher_options
    )
    publish_parser.add_argument(
        "--subject-id", type=int, help="the person whose beats these are"
    )

    monitor_parser = add_command(
        "monitor", monitor, _add_broker_option, _add_model_options, _add_output_option
    )
    monitor_parser.add_argument(
        "--signals", required=True, help="Parquet table of raw leads"
    )
    monitor_parser.add_argument(
        "--windows", required=True, help="Parquet table of the beats marked in them"
    )
    monitor_parser.add_argument(
        "--patient-topic", default=PATIENT_TOPIC, help="for the beats of known subjects"
    )
    monitor_parser.add_argument(
        "--anonymous-topic", default=ANONYMOUS_TOPIC, help="for all other beats"
    )

    serve_parser = add_command(
        "serve", serve, _add_consumer_options, _add_model_options
    )
    serve_parser.add_argument("--sink", choices=("table", "console"), default="table")
    serve_parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid message"
    )

    system_parser = add_command(
        "system",
        run_system,
        _add_csv_options,
        _add_training_options,
        _add_length_option,
        _add_publisher_options,
        _add_output_option,
    )
    system_parser.add_argument(
        "--replay-normal", required=True, help="CSV files to publish as normal"
    )
    system_parser.add_argument(
        "--replay-abnormal", required=True, help="CSV files to publish as abnormal"
    )

    load_parser = add_command(
        "load", load, _add_output_option, _add_trigger_options, _add_length_option
    )
    load_parser.add_argument(
        "--landing",
        required=True,
        help="folder whose cohort=<name> subfolders receive files",
    )

    warn_parser = add_command("warn", warn, _add_consumer_options, _add_model_options)
    warn_parser.add_argument(
        "--subjects", required=True, help="Parquet table with subject_id, sex and age"
    )
    warn_parser.add_argument("--threshold", type=float, default=WARNING_THRESHOLD)

    watch_parser = add_command("watch", watch, _add_consumer_options)
    watch_parser.add_argument(
        "table", choices=[*_MONITORS_WITH_MODEL, "lag", *_MONITORS_WITHOUT_MODEL]
    )
    _add_model_options(watch_parser, required=False)

    show_parser = add_command("show", show)
    show_parser.add_argument(
        "table",
        help="the table's folder, inside the --output of the command that keeps it",
    )
    show_parser.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    learn_parser = add_command(
        "learn", learn, _add_consumer_options, _add_model_options
    )
    learn_parser.add_argument(
        "--update-beats",
        type=int,
        default=UpdateSchedule().update_beats,
        help="beats per gradient step",
    )

    job_parser = add_command("job", run_job)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="one of those that 'jobs' lists"
    )
    job_parser.add_argument("--archive", required=True, help="folder of Parquet tables")
    job_parser.add_argument("--output", help="folder for the files that the job writes")
    job_parser.add_argument(
        "--result", help="folder to keep the job's result in, as Parquet"
    )

    add_command("jobs", list_jobs)
    return parser
