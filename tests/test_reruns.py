"""Jobs on changed or differently stored input: fixture pages, stored columns, feeds in folders, reruns."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from matchframe.plans import history, live
from matchframe.sources.storage import dataset_dir, latest_version, list_children, versions, write_new_version
from matchframe.streaming import feed_streams


def test_stored_feature_columns_survive(spark, sf001, tmp_path):
    fixtures = spark.read.parquet(os.path.join(sf001, "fixtures.parquet")).limit(20)
    fixtures.withColumns({"home_points": F.lit(7), "home_team_goals_for": F.lit(3), "note": F.lit("x")}).write.parquet(str(tmp_path / "fixtures.parquet"))
    row = live.conform_schema(spark, str(tmp_path)).first()
    assert (row.home_points, row.note) == (7, "x")
    present = {r.column_name: r.present for r in live.feature_audit(spark, str(tmp_path)).collect()}
    assert present["home_team_goals_for"] and not present["away_team_goals_for"]


def test_feed_in_a_folder_streams_like_one_file(spark, sf001, tmp_path):
    for name in ("fixtures", "team_aliases"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(os.path.join(sf001, "result_feed.parquet")).repartition(3).write.parquet(str(tmp_path / "result_feed.parquet"))
    one, many = (sorted(map(str, feed_streams.stream_team_totals(spark, d).collect())) for d in (sf001, str(tmp_path)))
    assert one and one == many
    # Files that wait together are one batch, as each batch writes whole tables.
    assert versions(spark, f"{dataset_dir(spark, str(tmp_path), 'stream_totals')}/counted") == [1]


def test_a_rewritten_table_keeps_no_old_partition(spark, tmp_path):
    base = str(tmp_path / "table")
    write_new_version(spark.range(10).selectExpr("id", "id % 3 AS part"), base, partition_by=("part",))
    write_new_version(spark.range(4).selectExpr("id", "id % 2 AS part"), base, partition_by=("part",))
    assert spark.read.parquet(latest_version(spark, base)).count() == 4


def _folder_with(tmp_path, source, *linked):
    """A data folder whose ``linked`` tables are those of ``source``."""
    for name in linked:
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_ingest_follows_changed_input(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "match_results.parquet"))
    path = str(tmp_path / "match_results.parquet")
    raw.filter("season < '2020'").write.parquet(path)
    first = history.ingest_match_history(spark, str(tmp_path)).count()
    raw.filter("season >= '2020'").write.mode("append").parquet(path)
    assert history.ingest_match_history(spark, str(tmp_path)).count() > first > 0


def test_ledger_follows_an_earlier_report_that_arrives_later(spark, sf001, tmp_path):
    folder = _folder_with(tmp_path, sf001, "fixtures", "team_aliases", "prediction_ledger")
    key = ["competition", "season", "match_week", "home_team", "away_team"]
    pending = spark.read.parquet(f"{folder}/prediction_ledger.parquet").groupBy(*key).agg(
        F.min_by("prediction_status", "ledger_row").alias("status"), F.min("ledger_row").alias("ledger_row"))
    row = pending.filter("status = 'pending'").join(live.load_live(spark, folder), key, "left_semi").orderBy("ledger_row").first()
    # Made-up reports of one match: the later one is delivered first.
    for feed_id, goals, day in ((1, ("3", "0"), 9), (2, ("0", "2"), 8)):
        report = (feed_id, *[row[c] for c in key], *goals, datetime.datetime(2025, 9, day), "desk")
        spark.createDataFrame([report], feed_streams.SCHEMAS["result_feed"]).coalesce(1).write.mode("append").parquet(
            f"{folder}/result_feed.parquet")
        settled = feed_streams.stream_settle_ledger(spark, folder).filter(F.col("ledger_row") == row.ledger_row).first()
    assert (settled.actual_home_goals, settled.actual_away_goals, settled.actual_result) == (0.0, 2.0, "A")


def test_an_unfinished_version_leaves_no_gap(spark, tmp_path):
    base = str(tmp_path / "versions")
    os.makedirs(f"{base}/version-000001-stopped")
    write_new_version(spark.range(1), base)
    assert sum(n.startswith("version-000001-") for n in list_children(spark, base)) == 2
