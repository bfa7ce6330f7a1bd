"""The command line: ``python -m tickloom --help``."""

import argparse
import time
from collections.abc import Sequence
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import AGG_TRADE, BOOK_TICKER, METRIC_FEEDS, TRADE
from tickloom.models.direction import evaluation_metrics
from tickloom.operators.labels import (
    ANCHOR_OFFSETS_MS,
    BUCKET_END,
    BUCKET_START,
    HORIZON_S,
)
from tickloom.plans.backfill import backfill_trades
from tickloom.plans.compaction import compact_closed_days
from tickloom.plans.end_to_end import STAGES, Project, run_stages
from tickloom.plans.features import export_features
from tickloom.plans.follow import OUTCOMES, follow_logs
from tickloom.plans.load import (
    load_log_folder,
    stage_logs,
    staged_batches,
    staging_report,
)
from tickloom.plans.metrics import refresh_late_data
from tickloom.plans.training import (
    ModelFolder,
    score_matrix,
    scores_table,
    train_direction_model,
)
from tickloom.queries.catalog import QUERIES
from tickloom.runtime import build_session, temporary_snapshots
from tickloom.sources.files import exists, stream_files
from tickloom.sources.frames import decode, read_frames
from tickloom.sources.landing import find_logs, read_landing_csv
from tickloom.sources.ledger import list_superseded_ledgers
from tickloom.sources.partitions import GRACE_PERIOD_S
from tickloom.streaming.features import stream_feature_rows
from tickloom.streaming.ingest import capture_frames, stream_ingest
from tickloom.streaming.metrics import stream_features_minute
from tickloom.streaming.quotes import (
    stream_forward_labels,
    stream_latest_quotes,
    stream_gaps,
)
from tickloom.streaming.scoring import (
    OnlineLearner,
    stream_direction_scores,
    stream_online_learning,
)
from tickloom.streaming.windows import (
    ALLOWED_LATENESS_S,
    TradeWindows,
    stream_trade_windows,
)

STREAM_JOBS = {
    "capture": "append the frames to the CSV logs",
    "tables": "load the frames into the keyed tables",
    "metrics": "keep the five minute tables current",
    "features": "keep the 30 features current",
    "scores": "score every minute with the trained model",
    "learning": "score every minute, then learn from its outcome",
    "quotes": "keep every symbol's latest quote",
    "labels": "label each minute once its horizon is known",
    "silences": "report the spells in which a symbol sent nothing on --feed",
    "windows": "emit each minute's trade totals once, --lateness after its end, and set later trades aside",
}
FEEDS_BY_NAME = {feed.name: feed for feed in METRIC_FEEDS}


def run(options: argparse.Namespace) -> None:
    """Run all stages from raw frames to the feature export, or the named ones."""
    project = _build_project(options)
    stages = options.stage or STAGES
    run_stages(
        project,
        options.frames,
        stages,
        options.format,
        options.horizon,
        options.anchor,
        options.landing,
    )
    if "features" in stages:
        print(
            f"Exported {project.export.manifest().row_count} rows to {project.export.folder}"
        )


def refresh(options: argparse.Namespace) -> None:
    """Merge a folder of new or late CSV logs into the tables, and refresh only the minutes they touch."""
    project = _build_project(options)
    logs = (
        find_logs(project.spark, options.landing, options.day) if options.day else None
    )
    stage_logs(read_landing_csv(project.spark, options.landing, logs), project.staging)
    refresh_late_data(staged_batches(project.staging), project.warehouse)
    staging_report(project.staging).orderBy("feed").show()


def load(options: argparse.Namespace) -> None:
    """Load a folder of CSV logs into the keyed tables, and account for every line by its file and line number."""
    _write_or_show(
        load_log_folder(options.landing, _build_project(options).warehouse), options
    )


def follow(options: argparse.Namespace) -> None:
    """Load the lines that growing CSV logs have finished since the last pass, and report on each file."""
    warehouse = _build_project(options).warehouse
    if not exists(warehouse.spark, options.landing):
        raise FileNotFoundError(f"{options.landing} is missing.")
    _write_or_show(follow_logs(options.landing, warehouse).orderBy("path"), options)
    while options.every:
        time.sleep(options.every)
        with temporary_snapshots():
            follow_logs(options.landing, warehouse).agg(
                *(F.sum(name).alias(name) for name in OUTCOMES)
            ).show()


def publish(options: argparse.Namespace) -> None:
    """Name the keyed and minute tables in a database of Spark's catalog. Later writes keep the names current."""
    warehouse = _build_project(options).warehouse
    warehouse.publish(options.database)
    print(f"Published {', '.join(warehouse.tables())} in {options.database}")
    if warehouse.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        print(
            "This session has no metastore, so only the sql command will find these names again."
        )


def backfill(options: argparse.Namespace) -> None:
    """Write the stored trades to ROOT/repaired, filled in from a second collector and from the aggregate trades."""
    project = _build_project(options)
    captured, aggregates = (
        project.warehouse.feed_table(feed).read() for feed in (TRADE, AGG_TRADE)
    )
    second = project.spark.read.schema(TRADE.schema).parquet(options.second)
    history = backfill_trades(captured, second, aggregates, f"{project.root}/repaired")
    missing = history.missing.read().agg(
        F.lit("still missing"), F.coalesce(F.try_sum("n_missing"), F.lit(0))
    )
    history.trades.read().groupBy("source").count().union(missing).orderBy(
        "source"
    ).show()


def compact(options: argparse.Namespace) -> None:
    """Merge the small files of closed days, and list the superseded folders that earlier runs have left."""
    warehouse = _build_project(options).warehouse
    _write_or_show(
        compact_closed_days(warehouse).orderBy(F.desc("day"), "feed"), options
    )
    for folder in chain(
        *(table.superseded() for table in warehouse.tables().values()),
        list_superseded_ledgers(warehouse),
    ):
        print(f"Superseded: {folder}")


def train(options: argparse.Namespace) -> None:
    """Train the direction model on forward labels from the stored tables, and report its held-out quality."""
    project = _build_project(options)
    export = export_features(
        project.warehouse, f"{project.root}/training", options.horizon, BUCKET_END
    )
    manifest = export.manifest()
    held_out = train_direction_model(export.matrix(), manifest, project.models)
    if held_out.isEmpty():
        raise ValueError("There are too few labelled minutes to train on.")
    held_out.agg(
        F.count("*").alias("n_test"), *evaluation_metrics(manifest.label_col)
    ).show()


def score(options: argparse.Namespace) -> None:
    """Score the exported feature matrix with a trained model."""
    project = _build_project(options)
    scores = scores_table(project.warehouse)
    score_matrix(project.export.matrix(), _get_model_folder(project, options), scores)
    print(f"Wrote the scores to {scores.path}")


def stream(options: argparse.Namespace) -> None:
    """Run a streaming job over a folder of frames. It resumes where it stopped."""
    project = _build_project(options)
    interval = options.interval
    frames = read_frames(project.spark, options.frames, options.format, streaming=True)
    live = project.live(options.job)
    models = _get_model_folder(project, options)
    feed = FEEDS_BY_NAME[options.feed]

    def trades() -> DataFrame:
        if options.numbered:
            return stream_files(
                project.spark,
                options.frames,
                f"batch_no bigint, {TRADE.schema}",
                options.format,
            )
        return decode(frames, TRADE)

    starters = {
        "capture": lambda: capture_frames(frames, project.landing, interval),
        "tables": lambda: stream_ingest(frames, project.warehouse, interval),
        "metrics": lambda: stream_features_minute(frames, live, interval),
        "features": lambda: stream_feature_rows(frames, live, interval),
        "scores": lambda: stream_direction_scores(frames, models, live, interval),
        "learning": lambda: stream_online_learning(
            frames, OnlineLearner(live, models), interval
        ),
        "quotes": lambda: stream_latest_quotes(
            decode(frames, BOOK_TICKER), live, interval
        ),
        "labels": lambda: stream_forward_labels(
            decode(frames, BOOK_TICKER), live, interval
        ),
        "silences": lambda: stream_gaps(
            decode(frames, feed), project.live(f"silences/{feed.name}"), interval
        ),
        "windows": lambda: stream_trade_windows(
            trades(), TradeWindows(live, options.lateness), interval
        ),
    }
    starters[options.job]().awaitTermination()
    if options.job == "windows" and options.end:
        TradeWindows(live, options.lateness).finish()


def sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the stored tables, by their bare or their published names."""
    project = _build_project(options)
    project.warehouse.restore_names()
    project.warehouse.register_views()
    _write_or_show(project.spark.sql(options.statement), options)


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a dataset folder, such as a root's staging folder."""
    _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name:31} {function.__doc__}")


def _build_project(options: argparse.Namespace) -> Project:
    return Project(build_session(), options.root, options.grace)


def _get_model_folder(project: Project, options: argparse.Namespace) -> ModelFolder:
    return (
        ModelFolder(project.spark, options.model) if options.model else project.models
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Exchange market data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    rooted = [
        run,
        refresh,
        load,
        follow,
        publish,
        backfill,
        compact,
        train,
        score,
        stream,
        sql,
    ]
    for action in (*rooted, query, queries):
        commands[action] = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        commands[action].set_defaults(action=action, grace=GRACE_PERIOD_S)

    def option(actions: Sequence, name: str, **settings) -> None:
        for action in actions:
            commands[action].add_argument(name, **settings)

    jobs = "; ".join(f"{job}: {purpose}" for job, purpose in STREAM_JOBS.items())
    option(rooted, "--root", required=True, help="the folder that holds all outputs")
    option(
        [run],
        "--stage",
        action="append",
        choices=STAGES,
        help="a stage to run; repeatable; all by default",
    )
    option(
        [run], "--frames", help="a file or folder of raw frames, for the capture stage"
    )
    option([run], "--landing", help="the folder of CSV logs; ROOT/landing by default")
    option(
        [run],
        "--anchor",
        choices=ANCHOR_OFFSETS_MS,
        default=BUCKET_START,
        help="where the label's horizon opens",
    )
    option(
        [run, train],
        "--horizon",
        type=int,
        default=HORIZON_S,
        help="the label's horizon in seconds",
    )
    option(
        [refresh, load, follow],
        "--landing",
        required=True,
        help="the folder of CSV logs",
    )
    option(
        [refresh],
        "--day",
        help="only the captured logs of this UTC day, such as 2024-01-31",
    )
    option(
        [follow],
        "--every",
        type=float,
        help="go on for ever, with this many seconds between passes",
    )
    option([publish], "--database", required=True, help="created if it is missing")
    option(
        [backfill],
        "--second",
        required=True,
        help="the second collector's trades, as Parquet",
    )
    option(
        [stream],
        "--grace",
        type=float,
        default=GRACE_PERIOD_S,
        help="seconds for which replaced files stay for readers",
    )
    option([stream], "job", choices=STREAM_JOBS, help=jobs)
    option(
        [stream],
        "--frames",
        required=True,
        help="the folder that frame files arrive in",
    )
    option(
        [stream],
        "--interval",
        help='poll for ever, such as every "30 seconds"; by default stop when caught up',
    )
    option(
        [stream],
        "--feed",
        choices=FEEDS_BY_NAME,
        default=BOOK_TICKER.name,
        help="for silences",
    )
    option(
        [stream],
        "--lateness",
        type=int,
        default=ALLOWED_LATENESS_S,
        help="for windows: seconds that a minute stays open",
    )
    option(
        [stream],
        "--numbered",
        action="store_true",
        help="for windows: the files hold trades with a batch_no",
    )
    option(
        [stream],
        "--end",
        action="store_true",
        help="for windows: no more frames will come; emit the open minutes",
    )
    option(
        [run, stream],
        "--format",
        choices=["parquet", "json", "text"],
        default="parquet",
        help="of the frame files",
    )
    option([score, stream], "--model", help="the model's folder; ROOT/model by default")
    option([sql], "statement")
    option([query], "name", choices=QUERIES, metavar="NAME")
    option([query], "--data", required=True, help="the dataset folder")
    reports = [load, follow, compact, sql, query]
    option(
        reports,
        "--output",
        help="a new folder for the whole result as Parquet; by default print its start",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.action(options)
    except (AnalysisException, FileNotFoundError, ValueError) as problem:
        parser.exit(2, f"tickloom: {str(problem).strip().splitlines()[0]}\n")
