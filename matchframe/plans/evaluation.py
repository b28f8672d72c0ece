"""Evaluation jobs: rule accuracy reports, training splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import evaluation as ev
from matchframe.operators.features import match_position
from matchframe.operators.history import last_n_seasons
from matchframe.plans.features import MATCH_POSITION_SQL, recent_features
from matchframe.plans.history import CLEAN_HISTORY_SQL, load_history
from matchframe.sources.storage import materialize


def rule_scored_rows(spark: SparkSession, data_dir: str, latest_only: bool = False) -> DataFrame:
    """Historical matches scored by the position rule; only positions are computed, not all 25 features.

    With ``latest_only`` these are the matches of each competition's latest
    season. A position rests on its own season, so no other one is replayed.
    """
    history = materialize(load_history(spark, data_dir))
    if latest_only:
        history = materialize(last_n_seasons(history, 1))
    positions = match_position(history).withColumn(
        "position_gap", F.abs(F.col("home_position") - F.col("away_position")))
    rows = history.select("match_id", "competition", "season", "match_week", "result").join(positions, "match_id")
    return ev.rule_scored(rows)


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of historical matches the fixed position rule predicts correctly, per competition."""
    return ev.accuracy_by(rule_scored_rows(spark, data_dir), ["competition"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the position rule per class and competition."""
    return ev.class_report(rule_scored_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts of the position rule per competition, zero-filled."""
    return ev.confusion(rule_scored_rows(spark, data_dir))


def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_by(rule_scored_rows(spark, data_dir, latest_only=True), ["competition", "match_week"])


def weekly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position-rule accuracy per week of each competition's latest season."""
    return _weekly(spark, data_dir).select("competition", "match_week", "matches", "accuracy")


def walk_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled accuracy and the mean and spread of weekly accuracy per competition."""
    return ev.walk_forward_summary(_weekly(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, season: str = "2024-2025", week: int = 20,
               n_seasons: int = 3, recent_weeks: int = 10, recent_weight: float = 1.5) -> DataFrame:
    """Feature rows of the hybrid split with role and weight; raises when the split is unusable."""
    features = recent_features(spark, data_dir, n_seasons + 1, season)
    split = ev.hybrid_split(features, season, week, n_seasons, recent_weeks, recent_weight)
    ev.check_split(split, features, season)
    return split


def hybrid_split(spark: SparkSession, data_dir: str, season: str = "2024-2025", week: int = 20,
                 n_seasons: int = 3, recent_weeks: int = 10, recent_weight: float = 1.5) -> DataFrame:
    """Training and test roles with weights for earlier seasons, recent weeks and the test week."""
    split = split_rows(spark, data_dir, season, week, n_seasons, recent_weeks, recent_weight)
    return split.select("match_id", "competition", "role", "weight")


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).filter(F.col("role") == "train")


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding time-ordered cross-validation folds over the training rows."""
    return ev.time_series_folds(_training_rows(spark, data_dir), k)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights, and those times the split weights, of the training rows."""
    return ev.class_weights(_training_rows(spark, data_dir)).select("match_id", "class_weight", "final_weight")


# SQL (DuckDB dialect) stating what the rule evaluation jobs return.
RULE_SCORED_SQL = f"""
SELECT h.match_id, h.competition, h.season, h.match_week, h.result AS actual,
       CASE WHEN abs(p.home_position - p.away_position) <= 1 THEN 'D'
            WHEN p.home_position < p.away_position THEN 'H' ELSE 'A' END AS predicted
FROM ({CLEAN_HISTORY_SQL}) h JOIN ({MATCH_POSITION_SQL}) p USING (match_id)
"""

RULE_ACCURACY_SQL = f"""
SELECT competition, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE predicted = actual) AS BIGINT) AS correct,
       count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy
FROM ({RULE_SCORED_SQL}) GROUP BY competition
"""

CONFUSION_MATRIX_SQL = f"""
WITH r AS ({RULE_SCORED_SQL}),
g AS (SELECT c.competition, a.v AS actual, p.v AS predicted
      FROM (SELECT DISTINCT competition FROM r) c,
           (VALUES ('H'), ('D'), ('A')) a(v), (VALUES ('H'), ('D'), ('A')) p(v))
SELECT g.competition, g.actual, g.predicted, CAST(count(r.match_id) AS BIGINT) AS count
FROM g LEFT JOIN r ON r.competition = g.competition AND r.actual = g.actual AND r.predicted = g.predicted
GROUP BY g.competition, g.actual, g.predicted
"""

CLASS_REPORT_SQL = f"""
WITH r AS ({RULE_SCORED_SQL}),
k AS (SELECT c.competition, v.cls, v.ord FROM (SELECT DISTINCT competition FROM r) c,
        (VALUES ('H', 0), ('D', 1), ('A', 2)) v(cls, ord)),
m AS (SELECT k.competition, k.cls,
        count(r.match_id) FILTER (WHERE r.actual = k.cls AND r.predicted = k.cls) AS tp,
        count(r.match_id) FILTER (WHERE r.predicted = k.cls) AS pp,
        count(r.match_id) FILTER (WHERE r.actual = k.cls) AS sup
      FROM k LEFT JOIN r ON r.competition = k.competition GROUP BY k.competition, k.cls),
pr AS (SELECT competition, cls, sup,
         CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS p, CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS rc
       FROM m),
f AS (SELECT *, CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END AS f1 FROM pr)
SELECT competition, cls AS class_label, p AS precision, rc AS recall, f1, CAST(sup AS BIGINT) AS support FROM f
UNION ALL
SELECT competition, 'macro avg', avg(p), avg(rc), avg(f1), CAST(sum(sup) AS BIGINT) FROM f GROUP BY competition
UNION ALL
SELECT competition, 'weighted avg',
       CASE WHEN sum(sup) = 0 THEN 0.0 ELSE sum(p * sup) / sum(sup) END,
       CASE WHEN sum(sup) = 0 THEN 0.0 ELSE sum(rc * sup) / sum(sup) END,
       CASE WHEN sum(sup) = 0 THEN 0.0 ELSE sum(f1 * sup) / sum(sup) END, CAST(sum(sup) AS BIGINT)
FROM f GROUP BY competition
"""

_WEEKLY_RULE_SQL = f"""
WITH r AS ({RULE_SCORED_SQL}),
l AS (SELECT competition, max(season) AS season FROM r GROUP BY competition),
w AS (SELECT r.competition, r.match_week, count(*) AS matches,
             count(*) FILTER (WHERE r.predicted = r.actual) AS correct
      FROM r JOIN l USING (competition, season) GROUP BY r.competition, r.match_week)
"""

WEEKLY_ACCURACY_SQL = _WEEKLY_RULE_SQL + """
SELECT competition, match_week, CAST(matches AS BIGINT) AS matches, correct / matches AS accuracy FROM w
"""

WALK_FORWARD_METRICS_SQL = _WEEKLY_RULE_SQL + """
SELECT competition, CAST(count(*) AS BIGINT) AS weeks, CAST(sum(matches) AS BIGINT) AS matches,
       sum(correct) / sum(matches) AS pooled_accuracy, avg(correct / matches) AS mean_weekly_accuracy,
       stddev_samp(correct / matches) AS sd_weekly_accuracy
FROM w GROUP BY competition
"""

HYBRID_SPLIT_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
c AS (SELECT DISTINCT competition FROM h WHERE season = '2024-2025'),
p AS (SELECT competition, season FROM (SELECT DISTINCT competition, season FROM h
        WHERE season < '2024-2025' AND competition IN (SELECT competition FROM c))
      QUALIFY row_number() OVER (PARTITION BY competition ORDER BY season DESC) <= 3)
SELECT h.match_id, h.competition, 'train' AS role, 1.0 AS weight FROM h JOIN p USING (competition, season)
UNION ALL
SELECT match_id, competition, CASE WHEN match_week = 20 THEN 'test' ELSE 'train' END,
       CASE WHEN match_week = 20 THEN 1.0 ELSE 1.5 END
FROM h WHERE season = '2024-2025' AND match_week >= 10 AND match_week <= 20
"""

_TRAIN_ROWS_SQL = f"""
s AS ({HYBRID_SPLIT_SQL}), h AS ({CLEAN_HISTORY_SQL}),
t AS (SELECT s.match_id, s.competition, s.weight, h.result, h.season, h.match_week, h.date
      FROM s JOIN h USING (match_id) WHERE s.role = 'train')
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_TRAIN_ROWS_SQL},
n AS (SELECT result, count(*) AS nr FROM t GROUP BY result),
tot AS (SELECT sum(nr) AS n, count(*) AS c FROM n)
SELECT t.match_id, tot.n / (tot.c * n.nr) AS class_weight, tot.n / (tot.c * n.nr) * t.weight AS final_weight
FROM t JOIN n USING (result), tot
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH {_TRAIN_ROWS_SQL},
i AS (SELECT competition, match_id,
             row_number() OVER (PARTITION BY competition ORDER BY season, match_week, date, match_id) - 1 AS idx,
             count(*) OVER (PARTITION BY competition) AS n FROM t),
j AS (SELECT *, n // 6 AS tt FROM i),
f AS (SELECT j.*, k.fold, j.n - (5 - k.fold) * j.tt AS st FROM j, range(0, 5) k(fold) WHERE j.tt > 0)
SELECT competition, CAST(fold AS INTEGER) AS fold, match_id,
       CASE WHEN idx < st THEN 'train' ELSE 'test' END AS role
FROM f WHERE idx < st + tt
"""
