"""Streams that keep fixtures, the ledger and team totals current as reports arrive.

Each stream reads the feed's Parquet files with a file source and handles
every micro-batch with ``foreachBatch``. A batch reads the newest complete
version of its table and writes version ``batch_id + 1``; a batch replayed
after a failure finds its version already complete and changes nothing, so
together with the stream checkpoint every report is applied exactly once.
No watermark is used: no report is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import feed as fd
from matchframe.operators import ledger as led
from matchframe.plans.live import load_live
from matchframe.sources.storage import dataset_dir, latest_version, materialize, write_new_version
from matchframe.sources.tables import SCHEMAS, read_table

_REPORT_STATE = ["fixture_id", "feed_id", "hg", "ag", "reported_at"]


def feed_stream(spark: SparkSession, data_dir: str, batch_bytes: int = 2**30) -> DataFrame:
    """The result feed in ``data_dir`` as a stream: single Parquet files or folders of them.

    Every batch writes whole tables, so it takes all waiting files up to ``batch_bytes``.
    """
    return (
        spark.readStream.schema(SCHEMAS["result_feed"])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/result_feed*.parquet")
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _state(spark: SparkSession, base: str, empty: DataFrame) -> DataFrame:
    path = latest_version(spark, base)
    return spark.read.parquet(path) if path else empty


def stream_merge_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reports to the live fixtures as they arrive; the latest valid report wins."""
    base = dataset_dir(spark, data_dir, "stream_merge")
    f = materialize(load_live(spark, data_dir))
    aliases = read_table(spark, data_dir, "team_aliases")

    def handle(batch: DataFrame, batch_id: int) -> None:
        m = fd.matched(fd.validated(batch), f, aliases)
        current = _state(spark, f"{base}/fixtures", f.limit(0).select(
            "fixture_id", F.lit(None).cast("long").alias("feed_id"), F.lit(None).cast("int").alias("home_goals"),
            F.lit(None).cast("int").alias("away_goals"), F.lit(None).cast("timestamp").alias("applied_at")))
        held = current.filter(F.col("feed_id").isNotNull()).select(
            "fixture_id", "feed_id", F.col("home_goals").alias("hg"), F.col("away_goals").alias("ag"),
            F.col("applied_at").alias("reported_at"))
        both = held.unionByName(fd.applied_reports(m).select(*_REPORT_STATE))
        applied = both.groupBy("fixture_id").agg(
            F.max_by(F.struct(*_REPORT_STATE[1:]), F.struct("reported_at", "feed_id")).alias("r")
        ).select("fixture_id", "r.*")
        write_new_version(fd.merge(f, applied), f"{base}/fixtures", batch_id + 1)
        write_new_version(fd.quarantine(m), f"{base}/quarantine", batch_id + 1)

    _run(feed_stream(spark, data_dir), handle, f"{base}/_checkpoint")
    out = _state(spark, f"{base}/fixtures", fd.merge(f, f.limit(0).select(
        "fixture_id", F.lit(None).cast("long").alias("feed_id"), F.lit(None).cast("int").alias("hg"),
        F.lit(None).cast("int").alias("ag"), F.lit(None).cast("timestamp").alias("reported_at"))))
    return out.select("fixture_id", "home_goals", "away_goals", "result", "feed_id")


def _keep_first_reports(batch: DataFrame, batch_id: int, base: str, f: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each fixture's earliest valid report among this and all earlier batches, stored as a version."""
    spark = batch.sparkSession
    reports = fd.first_reports(fd.matched(fd.validated(batch), f, aliases)).select(*_REPORT_STATE)
    stored = _state(spark, base, reports.limit(0))
    firsts = stored.unionByName(reports).groupBy("fixture_id").agg(
        F.min_by(F.struct(*_REPORT_STATE[1:]), F.struct("reported_at", "feed_id")).alias("r")
    ).select("fixture_id", "r.*")
    return spark.read.parquet(write_new_version(firsts, base, batch_id + 1))


def stream_settle_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle pending ledger rows with the earliest valid report of their fixture, as reports arrive.

    A row follows an earlier report that arrives after it was settled.
    """
    base = dataset_dir(spark, data_dir, "stream_ledger")
    f = materialize(load_live(spark, data_dir))
    aliases = read_table(spark, data_dir, "team_aliases")
    ledger0 = read_table(spark, data_dir, "prediction_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = _keep_first_reports(batch, batch_id, f"{base}/reports", f, aliases)
        played = firsts.join(f.select("fixture_id", *led.KEY), "fixture_id").select(
            *led.KEY, F.col("hg").alias("home_goals"), F.col("ag").alias("away_goals"))
        write_new_version(led.settle(ledger0, played), f"{base}/ledger", batch_id + 1)

    _run(feed_stream(spark, data_dir), handle, f"{base}/_checkpoint")
    out = _state(spark, f"{base}/ledger", ledger0)
    return out.select("ledger_row", "actual_result", "actual_home_goals", "actual_away_goals",
                      "prediction_correct", "prediction_status")


def stream_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals of the live season from the first valid report of each fixture."""
    base = dataset_dir(spark, data_dir, "stream_totals")
    f = materialize(load_live(spark, data_dir))
    aliases = read_table(spark, data_dir, "team_aliases")
    empty = f.limit(0).select(
        "fixture_id", F.lit(None).cast("long").alias("feed_id"), F.lit(None).cast("int").alias("hg"),
        F.lit(None).cast("int").alias("ag"), F.lit(None).cast("timestamp").alias("reported_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _keep_first_reports(batch, batch_id, f"{base}/counted", f, aliases)

    _run(feed_stream(spark, data_dir), handle, f"{base}/_checkpoint")
    return fd.team_totals_from_reports(f, _state(spark, f"{base}/counted", empty))
