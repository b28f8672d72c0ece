"""One JSON document per competition, stored as text partitioned by competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.sources.storage import TASKS_MOVE_FILES, list_children

_DOC_SCHEMA = "value string, competition string"


def write_documents(docs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(competition, doc)`` rows so each competition gets one document file.

    Rows are hash-partitioned by competition first, so a competition's single
    row is written by exactly one task into its own folder.
    """
    (
        docs.repartition("competition")
        .selectExpr("doc AS value", "competition")
        .write.mode(mode)
        .partitionBy("competition")
        .options(**TASKS_MOVE_FILES)
        .text(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(competition, doc)`` rows read back from :func:`write_documents` output."""
    return spark.read.schema(_DOC_SCHEMA).text(path).selectExpr("competition", "value AS doc")


def stored_competitions(spark: SparkSession, path: str) -> bool:
    """True when at least one competition document is stored under ``path``."""
    return any(n.startswith("competition=") for n in list_children(spark, path))
