"""Reports on the position rule score each match once, and only the matches they are about."""
from matchframe.plans import evaluation


def _scored(spark):
    rows = [("a", "H", "H"), ("a", "H", "D"), ("a", "D", "D"), ("a", "A", "H"), ("b", None, "H")]
    return spark.createDataFrame(rows, "competition string, actual string, predicted_result string")


def _score_each(spark, calls):
    def score(batches):
        for batch in batches:
            calls.add(len(batch))
            yield batch

    scored = _scored(spark)
    return scored.mapInPandas(score, scored.schema)


def test_weekly_accuracy_replays_the_latest_season_only(spark, sf001, monkeypatch):
    seen, replay = [], evaluation.match_position
    monkeypatch.setattr(evaluation, "match_position", lambda history: seen.append(history) or replay(history))
    evaluation.weekly_accuracy(spark, sf001)
    seasons = seen[0].select("competition", "season").distinct()
    assert seasons.count() == seasons.select("competition").distinct().count() > 1
