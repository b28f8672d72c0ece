"""Near duplicates by 64-bit text fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.components import connected_components
from matchframe.llm.frequent_keys import join_counted
from matchframe.sources.storage import materialize

#: Words in a shingle, seed of its hash, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, SEED, RADIUS = 4, 42, 4
#: Fingerprints that one group compares with each other.
BLOCK = 4096

_ALL = np.uint64(2**64 - 1)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: str | None) -> int:
    """A bit is set where it is set in over half of the hashes of the text's word shingles; 0 without words.

    Only A to Z are lower-cased; words are separated by ASCII white space. A
    text with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 50_000):
        hashes = [xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts[at : at + 50_000], ends[at : at + 50_000], strict=True)]
        votes += _bits(np.array(hashes, dtype=np.uint64)).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, fingerprint long")


def near_pairs(values: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i < j`` of all values that differ in at most ``radius`` (below 8) bits.

    The values are stored as 64 bit planes, so that one operation compares a
    value with 64 others at one bit. Three carry-save planes count the
    differing bits. After every eighth bit, blocks of 64 in which all counts
    exceed the radius are abandoned.
    """
    n = len(values)
    words = -(-n // 64)
    bits = _bits(values)
    padded = np.zeros((words * 64, 64), dtype=np.uint8)
    padded[:n] = bits
    planes = np.ascontiguousarray(np.packbits(padded.T, axis=1, bitorder="little")).view("<u8")
    flips = np.where(bits.T, _ALL, np.uint64(0))
    for low in range(0, n, 512):
        one, word = np.divmod(np.arange(low * words, min(low + 512, n) * words), words)
        ahead = word >= one // 64
        one, word = one[ahead], word[ahead]
        ones, twos, fours, over = np.zeros((4, len(one)), dtype=np.uint64)
        for bit in range(64):
            carry = planes[bit][word] ^ flips[bit][one]
            ones, carry = ones ^ carry, ones & carry
            twos, carry = twos ^ carry, twos & carry
            fours, carry = fours ^ carry, fours & carry
            over |= carry
            if bit % 8 == 7:
                beyond, level = over, ~over
                for plane, limit in ((fours, radius & 4), (twos, radius & 2), (ones, radius & 1)):
                    beyond = beyond if limit else beyond | (level & plane)
                    level = level & (plane if limit else ~plane)
                open_ = beyond != _ALL
                one, word, ones, twos, fours, over, beyond = (x[open_] for x in (one, word, ones, twos, fours, over, beyond))
        for at in range(0, len(one), 8192):
            block, lane = np.nonzero(_bits(~beyond[at : at + 8192]))
            i, j = one[at + block], word[at + block] * 64 + lane
            real = (i < j) & (j < n)
            yield i[real], j[real]


def _representatives(values: np.ndarray) -> np.ndarray:
    """For each value the smallest position that near pairs connect it to."""
    label = np.arange(len(values))
    for i, j in near_pairs(values):
        while len(i):
            left, right = label[i], label[j]
            apart = left != right
            i, j, left, right = i[apart], j[apart], left[apart], right[apart]
            np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
            while (label != label[label]).any():
                label = label[label]
    return label


def block_masks(n: int, radius: int = RADIUS) -> list[int]:
    """Bit masks of which at least one leaves any two fingerprints within ``radius`` equal.

    The 64 bits are cut into ``radius + k`` parts, of which ``k`` must agree.
    More fingerprints need longer keys, so that few of them agree by chance.
    """
    k = 1
    while n > BLOCK * 2 ** (64 * k // (radius + k)) and k < radius:
        k += 1
    edges = [64 * i // (radius + k) for i in range(radius + k + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, k)]


def fingerprint_components(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``component`` (its smallest fingerprint, signed) of those linked to others.

    ``fingerprints`` holds distinct values. Linked ones agree in the bits of a
    mask, which brings them into one bucket; a bucket larger than ``BLOCK`` is
    split, and every pair of its parts is compared in a group of its own.
    Groups return links that connect what they found, not all pairs.
    """
    masks = [m - 2**64 if m >= 2**63 else m for m in block_masks(fingerprints.count())]
    buckets = fingerprints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "key"))
    large = buckets.groupBy("mask", "key").agg(F.ceil(F.count("*") / (BLOCK // 2)).cast("int").alias("parts")).where("parts > 1")
    dealt = (
        buckets.join(large, ["mask", "key"], "left")
        .withColumn("part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("fingerprint"), F.col("parts"))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .select("fingerprint", "parts", F.struct("mask", "key", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
    )
    dealt = materialize(dealt)
    # Small buckets share a group: what is compared beyond them costs little and finds true links only.
    n_groups = max(1, 2 * dealt.where("parts IS NULL").count() // BLOCK)
    group = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("bucket"), F.lit(n_groups))).otherwise(F.xxhash64("bucket"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["fingerprint"].to_numpy())
        label = _representatives(values.view(np.uint64))
        tied = label != np.arange(len(label))
        return pd.DataFrame({"a": values[tied], "b": values[label[tied]]})

    found = dealt.select("fingerprint", F.col("parts").isNull().alias("small"), group.alias("group")).groupBy("small", "group").applyInPandas(links, "a long, b long")
    return connected_components(found).withColumnsRenamed({"node": "fingerprint"})


def near_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Fingerprints that differ in at most ``RADIUS`` bits are linked; a component
    is whatever links connect, named by its smallest ``doc_id``. Equal
    fingerprints are compared once. Texts that are missing or have no word
    share the fingerprint 0. Rows without a ``doc_id`` take part, but name no
    component.
    """
    known = materialize(with_fingerprints(docs))
    distinct = materialize(known.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("lowest")))
    components = distinct.join(fingerprint_components(distinct.select("fingerprint")), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    components = materialize(components)
    named = components.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = materialize(components.join(named, "component").select("fingerprint", "copies", "component_id"))
    return join_counted(known, named, "fingerprint", "copies").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
