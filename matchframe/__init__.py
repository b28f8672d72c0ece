"""matchframe: league analytics and match-outcome forecasting on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``competition``,
so one job handles any number of independent leagues at once. Jobs in
``matchframe.plans`` read the raw tables from a data folder, compose the
operators and write their outputs under the session's shared work folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
