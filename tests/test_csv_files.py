"""Typed tables from headed CSV files."""

import datetime

import pytest

from matchframe.plans.deliveries import load_csv_deliveries
from matchframe.sources.csv_files import read_csv
from matchframe.sources.storage import dataset_dir, latest_version
from matchframe.sources.tables import SCHEMAS

# Made-up deliveries; the second has its columns in another order and one that nobody asked for.
FIRST = '''match_id,competition,season,match_week,match_date,home_team,away_team,full_time_home_goals,full_time_away_goals,full_time_result,home_team_points,away_team_points,ingested_at
1,North,2020-2021,3,2020-08-01,"  Été, ""The Reds""  ","Two
Lines",2,2.0,D,1,1,2020-08-02 10:00:00.123456
1,North,2020-2021,3,2020-08-01,"  Été, ""The Reds""  ","Two
Lines",2,2.0,D,1,1,2020-08-02 10:00:00.123456
9007199254740993,North,2020-2021,,,A,B,,n/a,,,,2020-08-02 10:00:00
'''
SECOND = '''away_team,note,home_team,match_id,competition,season,match_week,match_date,full_time_away_goals,full_time_home_goals,full_time_result,home_team_points,away_team_points,ingested_at
b,x,a,2,North,2020-2021,4,01/02/2021,0,3,h,3,0,2020-08-02T10:00:00Z
'''
FIXTURES = '''fixture_id,competition,season,match_week,date,home_team,away_team,home_goals,away_goals,result,home_team_label,away_team_label
7,North,2025-2026,1,2025/08/01,a,b,2.0,1,H,4,5.0
'''


def test_deliveries_keep_every_value(spark, tmp_path):
    for name, text in (("first", FIRST), ("second", SECOND), ("fixtures", FIXTURES)):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    paths = [str(tmp_path / f"{n}.csv") for n in ("first", "second", "fixtures")]
    rows = sorted(map(tuple, load_csv_deliveries(spark, paths[:2], paths[2:], str(tmp_path / "tables")).collect()), key=str)
    double = ("results", 1, "North", "2020-2021", 3, "2020-08-01", '  Été, "The Reds"  ', "Two\nLines", 2.0, 2.0, "D")
    assert rows == sorted([
        double, double, ("results", 2**53 + 1, "North", "2020-2021", None, None, "A", "B", None, None, None),
        ("results", 2, "North", "2020-2021", 4, "01/02/2021", "a", "b", 3.0, 0.0, "h"),
        ("fixtures", 7, "North", "2025-2026", 1, "2025/08/01", "a", "b", 2.0, 1.0, "H"),
    ], key=str)
    stored = spark.read.parquet(latest_version(spark, str(tmp_path / "tables" / "match_results")))
    assert stored.schema == SCHEMAS["match_results"]
    assert stored.filter("match_id = 1").first().ingested_at == datetime.datetime(2020, 8, 2, 10, 0, 0, 123456)
    assert stored.filter("match_id = 2").first().ingested_at == datetime.datetime(2020, 8, 2, 10)


def test_missing_column_is_named(spark, tmp_path):
    (tmp_path / "short.csv").write_text("match_id,season\n1,2020-2021\n")
    with pytest.raises(ValueError, match="competition"):
        read_csv(spark, str(tmp_path / "short.csv"), SCHEMAS["match_results"])


def test_outputs_follow_the_input_folder_not_the_working_directory(spark, tmp_path, monkeypatch):
    here = dataset_dir(spark, str(tmp_path), "ledger")
    monkeypatch.chdir(tmp_path)
    assert dataset_dir(spark, f"file://{tmp_path}/", "ledger") == dataset_dir(spark, str(tmp_path), "ledger") == here
    assert dataset_dir(spark, f"{tmp_path}/other", "ledger") != here
