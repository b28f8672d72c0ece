"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.running import with_running_totals


def balanced_shards(rows: DataFrame, size: str, order: list[str], n_shards: int) -> DataFrame:
    """Cut ``rows``, in the given order, into ``n_shards`` contiguous shards of near-equal size.

    Every row gets its global byte offset from running totals; a row belongs to
    the shard that holds its midpoint, so a cut is off its target by at most
    half a row. Adds ``shard`` (from 0) and ``slot`` (place in the shard, without
    gaps from 0). ``size`` must be positive. An empty table stays empty; with
    fewer rows than shards some shards are empty.
    """
    sized = rows.withColumn("_one", F.lit(1).cast("long"))
    placed = with_running_totals(sized, order, {"_offset": size, "_row": "_one"})
    whole = placed.agg(F.sum(size).alias("_total"))
    midpoint = (2 * F.col("_offset") + F.col(size)) / (2 * F.col("_total"))
    cut = placed.crossJoin(F.broadcast(whole)).withColumn(
        "shard", F.least(F.floor(midpoint * n_shards), F.lit(n_shards - 1)).cast("int")
    )
    firsts = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (
        cut.join(F.broadcast(firsts), "shard")
        .withColumn("slot", F.col("_row") - F.col("_first"))
        .drop("_one", "_offset", "_row", "_total", "_first")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write whole documents (``doc_id``, ``text``, ...) as ``shard=N`` folders under ``path``.

    Documents follow each other by the fingerprint of their text, so equal
    texts end up side by side.
    """
    sized = docs.withColumns({
        "_size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "_print": F.coalesce(F.xxhash64("text"), F.lit(0)),
    })
    shards = balanced_shards(sized, "_size", ["_print", "doc_id"], n_shards).drop("_size", "_print")
    shards.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with size and checksum of its text.

    A missing text counts as empty (size 1). Repeated rows get a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_print"),
    )
    return balanced_shards(rows, "size", ["_print", "doc_id"], n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
