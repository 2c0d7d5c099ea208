"""The command line: ``python -m trendmood COMMAND``, or ``spark-submit trendmood/__main__.py COMMAND``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.jobs import (
    application,
    charts,
    daily,
    history,
    housekeeping,
    pages,
    scoring,
    training,
)
from trendmood.operators.board_sentiment import topic_mean_sentiment
from trendmood.operators.naive_bayes import (
    classify_terms,
    label_array,
    pretrained_model,
)
from trendmood.operators.posts import mean_over_sentences
from trendmood.operators.preprocessing import Preprocessing
from trendmood.operators.windows import Windowing
from trendmood.plans.catalog import all_queries
from trendmood.session import build_session
from trendmood.settings import STRICT
from trendmood.sources import folders
from trendmood.sources.feed import (
    SUBSCRIPTION_KINDS,
    MessageSink,
    Subscription,
    read_score_stream,
)
from trendmood.sources.landed_pages import land_pages
from trendmood.sources.models import TOKENIZERS, load_model, save_model
from trendmood.sources.quarantine import read_quarantine
from trendmood.sources.tables import (
    read_lines,
    read_table,
    read_whole_files,
    stream_table,
)
from trendmood.streaming import (
    alerts,
    archive,
    live,
    model_updates,
    page_matches,
    publisher,
    shadow,
    topics,
    windows,
)
from trendmood.workspace import scratch_scope, repartition_if_small, storing_in

logger = logging.getLogger(__name__)

_FEED_JOBS = {
    "windows": windows.start_sliding_windows,
    "closed-windows": windows.start_closed_windows,
    "archive": archive.start_archive,
    "totals": topics.start_topic_totals,
    "bursts": topics.start_topic_bursts,
    "alerts": alerts.start_negative_alerts,
}

_TABLE_READERS = {
    "windows": windows.read_sliding_windows,
    "closed-windows": windows.read_closed_windows,
    "archive": archive.read_archive,
    "totals": topics.read_topic_totals,
    "bursts": topics.read_topic_bursts,
    "alerts": alerts.read_negative_alerts,
    "page-matches": page_matches.read_page_matches,
    "post-scores": scoring.read_post_scores,
    "shadow-scores": shadow.read_shadow_scores,
    "history": history.read_history,
    "calibration": training.read_calibration,
    "days": daily.read_daily_sentiment,
    "leaderboards": application.read_leaderboards,
    "live-chart": charts.chart_live_export,
    "report": training.read_report,
    "quarantine": read_quarantine,
}

_OPTIONS = {
    "--train": {
        "required": True,
        "help": "id,label,text lines: text files or a .parquet table",
    },
    "--test": {"help": "held-out lines in the same form"},
    "--lines": {
        "required": True,
        "help": "folder where Parquet files of labelled lines land",
    },
    "--lexicon": {
        "help": "words and their frequencies: text lines or a .parquet table"
    },
    "--stopwords": {"help": "one stop word per line: a text file or a .parquet table"},
    "--tokenizer": {
        "choices": TOKENIZERS,
        "help": "find terms in this way instead of as lower-cased words",
    },
    "--new-lexicon": {
        "required": True,
        "help": "folder for the extended lexicon, which --lexicon also reads",
    },
    "--words": {
        "required": True,
        "help": "Parquet table of a pretrained model's word counts",
    },
    "--held-out": {
        "required": True,
        "help": "id,label,text lines that the model was not trained on",
    },
    "--shadow": {
        "required": True,
        "help": "folder of the saved model to try beside the live one",
    },
    "--retrain": {
        "action": "store_true",
        "help": "train again although a model has been saved",
    },
    "--max-files": {
        "type": int,
        "default": 1000,
        "help": "most files of passes in one batch (default 1000)",
    },
    "--archive": {
        "required": True,
        "help": "output folder of the job that keeps the archive",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "UTC date from which ages are counted (default today)",
    },
    "--ages": {
        "nargs": 2,
        "type": int,
        "metavar": ("HOURLY", "DAILY"),
        "default": (),
        "help": "in days; default 2 7",
    },
    "--alpha": {
        "type": float,
        "default": 1.0,
        "help": "smoothing strength (default 1)",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--posts": {"required": True, "help": "Parquet table of posts"},
    "--boards": {"required": True, "help": "Parquet table of board pages"},
    "--searches": {"required": True, "help": "Parquet table of search pages"},
    "--pages": {
        "required": True,
        "help": "landing folder for the pages of whole passes",
    },
    "--delivery": {
        "type": int,
        "required": True,
        "help": "number of this delivery; a repeated one adds nothing",
    },
    "--records": {"required": True, "help": "Parquet table of feed records"},
    "--files": {
        "required": True,
        "help": "exported results: CSV files or a .parquet table of them",
    },
    "--data": {
        "required": True,
        "help": "folder with the input tables as NAME.parquet",
    },
    "--output": {
        "required": True,
        "help": "folder for the job's results, quarantine and checkpoint",
    },
    "--sink": {
        "required": True,
        "help": "folder for the messages, or for their receipts if there is a broker",
    },
    "--kafka": {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "default": (),
        "help": "publish to this broker",
    },
    "--key-by-title": {
        "action": "store_true",
        "help": "spread the messages over partitions by title",
    },
    "--source": {
        "required": True,
        "help": "folder of messages, or Kafka servers if there is a subscription",
    },
    "--subscription": {
        "nargs": 2,
        "metavar": ("KIND", "TOPICS"),
        "help": " or ".join(SUBSCRIPTION_KINDS),
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "VALUE"),
        "help": "an option of the source",
    },
    "--clock": {
        "choices": ("wall", "feed"),
        "default": "wall",
        "help": "time of day, or of the newest record",
    },
    "--window": {
        "nargs": 2,
        "type": int,
        "metavar": ("LENGTH", "SLIDE"),
        "default": (),
        "help": "default 30 10",
    },
    "--every": {
        "type": int,
        "default": 10,
        "metavar": "SECONDS",
        "help": "time between batches (default 10)",
    },
    "--once": {
        "dest": "every",
        "action": "store_const",
        "const": None,
        "help": "work off what is there and stop",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last UTC arrival date to load (default yesterday)",
    },
    "--per-post": {
        "action": "store_true",
        "help": "list each post's score instead of topic means",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default 20)",
    },
    "--copy-to": {"help": "also write all rows to this new folder as plain Parquet"},
    "stored": {"choices": _TABLE_READERS, "help": "the table to read"},
    "texts": {"nargs": "+", "metavar": "TEXT"},
    "table": {"choices": _FEED_JOBS, "help": "the table to keep up to date"},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "a name shown by the queries command",
    },
}


def _write_result(result: DataFrame, output: str) -> None:
    versions = folders.Versions(result.sparkSession, f"{output}/result")
    versions.replace(result)
    logger.info("Wrote %s", versions.folder())


def _build_preprocessing(spark: SparkSession, args: Namespace) -> Preprocessing:
    preprocessing = training.read_preprocessing(spark, args.lexicon, args.stopwords)
    return replace(preprocessing, tokenizer=TOKENIZERS.get(args.tokenizer))


def _stream_landed_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(
        spark, args.pages, "landed_pages", maxFilesPerTrigger=str(args.max_files)
    )


def _get_message_key(args: Namespace) -> Column | None:
    return F.col("title") if args.key_by_title else None


def _read_feed(spark: SparkSession, args: Namespace, **reader_kwargs: int) -> DataFrame:
    subscription = Subscription(*args.subscription) if args.subscription else None
    return read_score_stream(
        spark, args.source, subscription, **reader_kwargs, **dict(args.option or ())
    )


def _read_stored_pages(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, args.boards, "board_pages"), read_table(
        spark, args.searches, "search_pages"
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the classifier, and evaluate it on the test set if one is given."""
    preprocessing = _build_preprocessing(spark, args)
    test_lines = read_lines(spark, args.test) if args.test else None
    training.train_and_save(
        read_lines(spark, args.train), test_lines, preprocessing, args.model, args.alpha
    )
    if args.test:
        report = training.read_report(spark, args.model).orderBy("row_name")
        report.show(report.count(), truncate=False)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Extend the lexicon with names and slang from posts and training data, retrain the model, and save both."""
    sources = read_table(spark, args.posts, "posts"), read_lines(spark, args.train)
    new_words = training.retrain_with_new_words(
        *sources, _build_preprocessing(spark, args), args.new_lexicon, args.model
    )
    logger.info("Added %d words", new_words.count())


def import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a pretrained model for use with any scoring command."""
    segmenter = training.read_preprocessing(spark, args.lexicon, None).segmenter
    save_model(
        pretrained_model(read_table(spark, args.words, "pretrained_words"), segmenter),
        args.model,
    )


def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Fit a score calibration on held-out data and save it with the model."""
    training.calibrate_model(read_lines(spark, args.held_out), args.model)


def topic_means(spark: SparkSession, args: Namespace) -> None:
    """Compute each topic's raw and calibrated mean score."""
    _write_result(
        scoring.compute_calibrated_means(
            read_table(spark, args.posts, "posts"), args.model
        ),
        args.output,
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Show the score, label and class probabilities of texts given on the command line."""
    texts = spark.createDataFrame(
        [(n, text, text) for n, text in enumerate(args.texts)],
        ["number", "input", "text"],
    )
    model = load_model(spark, args.model)
    by_label = F.map_from_arrays(label_array(model.labels), "probabilities")
    classified = classify_terms(model.preprocessing.terms(texts), model).withColumn(
        "probabilities", by_label
    )
    classified.orderBy("number").show(len(args.texts), truncate=False)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score posts with the saved model and upsert them into the scores table."""
    scoring.upsert_post_scores(
        read_table(spark, args.posts, "posts"), args.model, args.output
    )


def score_sentences(spark: SparkSession, args: Namespace) -> None:
    """Score posts by mean sentence score using any saved model, such as a comparison model."""
    posts = repartition_if_small(read_table(spark, args.posts, "posts"))
    _write_result(
        mean_over_sentences(posts, load_model(spark, args.model)), args.output
    )


def board(spark: SparkSession, args: Namespace) -> None:
    """Compute trending topic sentiment for each crawl pass from stored pages."""
    scored = pages.score_stored_pages(
        *_read_stored_pages(spark, args), args.model, args.output
    )
    _write_result(
        scored if args.per_post else topic_mean_sentiment(scored), args.output
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Write pages from completed crawl passes to the landing folder read by the publish and run commands."""
    land_pages(*_read_stored_pages(spark, args), args.pages, args.delivery)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Stream pages from the landing folder and publish one score message per post."""
    page_stream = _stream_landed_pages(spark, args)
    sink = MessageSink(args.sink, *args.kafka)
    publisher.score_page_stream(
        page_stream, args.model, sink, args.output, _get_message_key(args), args.every
    ).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill score messages for archived posts not yet published to the sink."""
    posts = read_table(spark, args.posts, "posts")
    sink = MessageSink(args.sink, *args.kafka)
    scoring.backfill_messages(posts, args.model, sink, _get_message_key(args))


def consume(spark: SparkSession, args: Namespace) -> None:
    """Continuously compute each topic's mean score over the latest feed window and export it as CSV."""
    clock = live.feed_clock if args.clock == "feed" else live.wall_clock
    live.start_live_result(
        _read_feed(spark, args),
        args.output,
        clock=clock,
        windowing=Windowing(*args.window),
        every_seconds=args.every,
    ).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming job that updates the selected table from the feed."""
    start_job = _FEED_JOBS[args.table]
    if start_job is windows.start_closed_windows and args.subscription:
        job = start_job(
            _read_feed(spark, args, resend_hours=0),
            args.output,
            every_seconds=args.every,
            drop_resends=True,
        )
    else:
        job = start_job(_read_feed(spark, args), args.output, every_seconds=args.every)
    job.awaitTermination()


def follow_posts(spark: SparkSession, args: Namespace) -> None:
    """Score incoming posts and compute topic means over ten-minute windows."""
    posts = stream_table(spark, args.posts, "posts")
    windows.start_post_windows(
        posts, args.model, args.output, every_seconds=args.every
    ).awaitTermination()


def follow_shadow(spark: SparkSession, args: Namespace) -> None:
    """Classify incoming posts with the live and shadow models, and store both results."""
    posts = stream_table(spark, args.posts, "posts")
    shadow.start_shadow_scoring(
        posts, args.model, args.shadow, args.output, args.every
    ).awaitTermination()


def follow_labels(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the saved model from a stream of labelled lines."""
    lines = stream_table(spark, args.lines, "train_lines")
    preprocessing = _build_preprocessing(spark, args)
    model_updates.start_model_updates(
        lines, preprocessing, args.model, args.output, args.every
    ).awaitTermination()


def follow_pages(spark: SparkSession, args: Namespace) -> None:
    """Join the board and search page streams, and flag topics with no matching search page."""
    streams = stream_table(spark, args.boards, "board_pages"), stream_table(
        spark, args.searches, "search_pages"
    )
    page_matches.start_page_matches(
        *streams, args.output, every_seconds=args.every
    ).awaitTermination()


def load_days(spark: SparkSession, args: Namespace) -> None:
    """Upsert records from unprocessed arrival dates into the daily topic sentiment table."""
    end_date = args.through or datetime.now(UTC).date() - timedelta(days=1)
    days = daily.load_daily_sentiment(
        read_table(spark, args.records, "score_records"), args.output, end_date
    )
    logger.info("Loaded %d arrival dates", len(days))


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Update the score history from the archive, including late-arriving records for downsampled days."""
    history.load_history(
        archive.read_archive(spark, args.archive),
        history.history_table(spark, args.output),
    )


def expire(spark: SparkSession, args: Namespace) -> None:
    """Downsample older score history into hourly and daily aggregates."""
    today = args.today or datetime.now(UTC).date()
    days = history.downsample_history(
        history.history_table(spark, args.output), today, *args.ages
    )
    logger.info(
        "Summarised %d days; the superseded command lists the folders that they replace",
        len(days),
    )


def chart(spark: SparkSession, args: Namespace) -> None:
    """Build bar-chart series from exported result files."""
    _write_result(
        charts.chart_result_files(read_whole_files(spark, args.files), args.output),
        args.output,
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: train, score the landed pages, publish messages, and rank topics per window."""
    preprocessing = _build_preprocessing(spark, args)
    lines = read_lines(spark, args.train)
    page_stream = _stream_landed_pages(spark, args)
    application.run_application(
        lines,
        preprocessing,
        page_stream,
        args.output,
        Windowing(*args.window),
        args.retrain,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a catalog query on a folder of input tables, and persist its result and any artifacts it writes."""
    previous_run_ids = map(
        int, folders.list_partition_values(spark, args.output, "run")
    )
    with storing_in(f"{args.output}/run={max(previous_run_ids, default=-1) + 1}"):
        _write_result(all_queries()[args.name](spark, args.data), args.output)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded folders in a job's output that can be deleted."""
    for folder in housekeeping.find_superseded_folders(spark, args.output.rstrip("/")):
        print(folder)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show a table from a job's output folder."""
    if not folders.exists(spark, args.output):
        raise FileNotFoundError(f"There is no folder {args.output}")
    table = _TABLE_READERS[args.stored](spark, args.output)
    table.show(args.rows, truncate=False)
    if args.copy_to:
        table.write.parquet(args.copy_to)


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    train: "--train --test --lexicon --stopwords --tokenizer --alpha --model",
    retrain: "--posts --train --lexicon --stopwords --tokenizer --new-lexicon --model",
    import_model: "--words --lexicon --model",
    calibrate: "--held-out --model",
    topic_means: "--model --posts --output",
    predict: "--model texts",
    score: "--model --posts --output",
    score_sentences: "--model --posts --output",
    board: "--model --boards --searches --per-post --output",
    land: "--boards --searches --pages --delivery",
    publish: "--pages --max-files --model --sink --kafka --key-by-title --output --every --once",
    backfill: "--posts --model --sink --kafka --key-by-title",
    consume: "--source --subscription --option --clock --window --output --every --once",
    follow: "table --source --subscription --option --output --every --once",
    follow_posts: "--posts --model --output --every --once",
    follow_shadow: "--posts --model --shadow --output --every --once",
    follow_labels: "--lines --lexicon --stopwords --tokenizer --model --output --every --once",
    follow_pages: "--boards --searches --output --every --once",
    load_days: "--records --through --output",
    load_history: "--archive --output",
    expire: "--today --ages --output",
    chart: "--files --output",
    run: "--train --lexicon --stopwords --tokenizer --retrain --pages --max-files --window --output",
    query: "name --data --output",
    superseded: "--output",
    show: "stored --output --rows --copy-to",
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendmood", description="Sentiment analytics for trending topics."
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at unusable input instead of quarantining it",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, function in all_queries().items():
            print(f"{name}: {_get_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trendmood").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.strict:
        spark.conf.set(STRICT, "true")
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"trendmood: {error}") from error
