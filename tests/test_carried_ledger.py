"""A ledger carried through made-up weeks, and previews of coming matches."""

import os
from datetime import datetime

from matchframe.plans.carried_ledger import carry_ledger_forward
from matchframe.sources.storage import dataset_dir, versions
from matchframe.sources.tables import SCHEMAS

KEY = {"competition": "L", "season": "2025-2026", "home_team": "Ash", "away_team": "Elm"}


def _day(day):
    return datetime(2025, 9, day)


def _write(spark, folder, name, rows):
    schema = SCHEMAS[name]
    data = [tuple(row.get(c) for c in schema.names) for row in rows]
    spark.createDataFrame(data, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _season(spark, folder):
    """Made up for the test: three weekly matches, a forecast run before each, and their reported results."""
    weeks = (1, 2, 3)
    _write(spark, folder, "fixtures", [KEY | {"fixture_id": w, "match_week": w} for w in weeks])
    _write(spark, folder, "team_aliases", [])
    _write(spark, folder, "prediction_ledger", [
        KEY | {"ledger_row": w, "match_week": w, "predicted_result": "H", "prediction_status": "pending", "locked_at": _day(1)} for w in weeks])
    _write(spark, folder, "model_forecasts", [
        KEY | {"forecast_id": 10 * run + w, "run_id": run, "fixture_id": w, "match_week": w, "predicted_result": result, "created_at": _day(day)}
        for run, day, result in ((1, 3, "D"), (2, 10, "A"), (3, 17, "D")) for w in weeks])
    _write(spark, folder, "result_feed", [
        KEY | {"feed_id": w, "match_week": w, "home_goals": "1", "away_goals": goals, "reported_at": _day(day)}
        for w, day, goals in ((1, 5, "1"), (2, 12, "0"))])


def _held(df):
    return [(r.ledger_row, r.predicted_result, r.run_id, r.prediction_status) for r in df.orderBy("ledger_row").collect()]


def test_refreshed_predictions_are_settled_the_week_after(spark, tmp_path):
    folder = str(tmp_path)
    _season(spark, folder)
    first = _held(carry_ledger_forward(spark, folder, _day(4)))
    assert first == [(1, "D", 1, "pending"), (2, "D", 1, "pending"), (3, "D", 1, "pending")]
    second = _held(carry_ledger_forward(spark, folder, _day(11)))
    assert second == [(1, "D", 1, "correct"), (2, "A", 2, "pending"), (3, "A", 2, "pending")]
    last = _held(carry_ledger_forward(spark, folder))
    assert last == [(1, "D", 1, "correct"), (2, "A", 2, "incorrect"), (3, "D", 3, "pending")]
    assert _held(carry_ledger_forward(spark, folder)) == last
    assert versions(spark, dataset_dir(spark, folder, "carried_ledger")) == [1, 2, 3, 4]


def test_one_update_for_the_whole_season_gives_the_same_ledger(spark, tmp_path):
    _season(spark, str(tmp_path))
    assert _held(carry_ledger_forward(spark, str(tmp_path))) == [(1, "D", 1, "correct"), (2, "A", 2, "incorrect"), (3, "D", 3, "pending")]


def test_a_row_follows_an_earlier_report_that_comes_late(spark, tmp_path):
    folder = str(tmp_path)
    _season(spark, folder)
    carry_ledger_forward(spark, folder)
    _write(spark, folder, "result_feed", [
        KEY | {"feed_id": 9, "match_week": 2, "home_goals": "2", "away_goals": "2", "reported_at": _day(9)}])
    assert _held(carry_ledger_forward(spark, folder))[1] == (2, "D", 1, "correct")


def test_rows_locked_later_join_the_carried_ledger(spark, tmp_path):
    folder = str(tmp_path)
    _season(spark, folder)
    carry_ledger_forward(spark, folder)
    _write(spark, folder, "prediction_ledger", [
        KEY | {"ledger_row": row, "match_week": week, "predicted_result": "A", "prediction_status": "pending", "locked_at": _day(20)}
        for row, week in ((1, 1), (4, 4))])
    assert _held(carry_ledger_forward(spark, folder)) == [
        (1, "D", 1, "correct"), (2, "A", 2, "incorrect"), (3, "D", 3, "pending"), (4, "A", None, "pending")]
