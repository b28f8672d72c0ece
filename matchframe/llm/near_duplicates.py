"""Near-duplicate documents: MinHash bands find candidates, full shingle sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.components import connected_components
from matchframe.llm.hashing import mix, word_fingerprints
from matchframe.sources.storage import materialize

#: Words in a shingle, and the share of common shingles from which two texts are near duplicates.
SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: Share of the pairs exactly at the threshold that the bands must find; more similar pairs are found more surely.
TARGET_RECALL = 0.9999
#: Texts that one group compares with each other; a larger set of candidates is compared block by block.
BLOCK = 1500

_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def bands_for(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Number of bands and rows in a band: the most selective that still meet ``recall`` at ``threshold``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, most_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > most_hashes:
            return best
        best = (bands, rows)
    return best


def shingles(texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct shingle fingerprints of each text, in ascending order; case and spacing don't count.

    A text with fewer than ``width`` words is one shingle; one without words has none.
    """
    found = []
    for text in texts:
        data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
        _, words = word_fingerprints(data, _SPACES[data])
        size = min(width, len(words))
        total = np.zeros(len(words) - size + 1 if size else 0, dtype=np.uint64)
        for k in range(size):
            total = mix(total + words[k : len(words) - size + 1 + k])
        found.append(np.unique(total))
    return found


def _sketches(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``node`` (digest of the text) and a key for each band; texts without words are left out."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
        factors, shifts = (seeds[: bands * rows] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (seeds[bands * rows :] >> np.uint64(32)).astype(np.uint32)
        places = mix(np.arange(bands, dtype=np.uint64))
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                sets = shingles(part["text"].tolist())
                first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
                high = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
                lows = np.stack([np.minimum.reduceat((high ^ b) * a, first) for a, b in zip(factors, shifts, strict=True)], axis=1)
                keys = np.repeat(places[None], len(part), axis=0)
                for k in range(rows):
                    keys = mix(keys + lows[:, k::rows].astype(np.uint64))
                yield pd.DataFrame({"doc_id": part["doc_id"], "node": part["node"], "bands": list(keys.view(np.int64))})

    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", F.md5("text").alias("node"), "text")
    return worded.mapInPandas(sketch, "doc_id long, node string, bands array<long>")


def _links_within(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets have a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - low)), dtype=np.float32)
        part[owner[i:j], column[i:j] - low] = 1
        common += part @ part.T
    return common >= threshold * (sizes[:, None] + sizes[None] - common) - 1e-4


def _verify(group: pd.DataFrame) -> pd.DataFrame:
    """Links of each text within its candidate set: how many documents, and one link that ties it to its class."""
    out = []
    for (_, left, right), own in group.drop_duplicates(["component", "left", "right", "node"]).groupby(["component", "left", "right"]):
        linked = _links_within(shingles(own["text"].tolist()), THRESHOLD)
        np.fill_diagonal(linked, False)
        if left != right:  # pairs inside a block are counted where the block meets itself
            side = own["side"].to_numpy()
            linked &= side[:, None] != side[None]
        label = np.arange(len(own))
        while True:
            lower = np.minimum(label, np.where(linked, label[None], len(own)).min(axis=1, initial=len(own)))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        node = own["node"].to_numpy()
        out.append(pd.DataFrame({"node": node, "other": node[label], "links": linked @ own["copies"].to_numpy()}))
    return pd.concat(out)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class and number of links of every document: ``doc_id``, ``node``, ``class_id``, ``n_links``.

    Two documents are linked when at least 80 % of their five-word shingles are
    common; a class is whatever links connect, named by its smallest
    ``doc_id``. Equal texts are sketched, compared and counted as one
    ``node`` with a weight, so copies cost nothing more. Texts without words are
    linked to nothing, have no ``node`` and are their own class. A row comes
    back for every row given; repeated rows link to each other.

    Candidates are the texts that share a band. They are joined into sets
    first, so that each text travels once; a set larger than ``BLOCK`` is split,
    and every pair of its blocks is compared in a group of its own.
    """
    bands, rows = bands_for(THRESHOLD, TARGET_RECALL)
    sketches = materialize(_sketches(docs, bands, rows))
    nodes = sketches.groupBy("node").agg(F.count("*").alias("copies"), F.first("bands").alias("bands"))
    members = materialize(nodes.select("node", "copies", F.explode("bands").alias("band")))
    shared = members.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(members.join(shared, "band").select(F.col("node").alias("a"), "b"))

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        candidates.join(sizes, "component")
        .join(members.groupBy("node").agg(F.first("copies").alias("copies")), "node")
        .withColumn("side", own)
        .withColumn("peer", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "component", "copies", "side", F.least("side", "peer").alias("left"), F.greatest("side", "peer").alias("right"))
    )
    dealt = materialize(dealt)
    texts = docs.select(F.md5("text").alias("node"), "text").join(dealt.select("node").distinct(), "node").groupBy("node").agg(F.first("text").alias("text"))
    n_groups = max(1, dealt.count() // 400)
    verified = materialize(
        dealt.join(texts, "node")
        .withColumn("_group", F.pmod(F.xxhash64("component", "left", "right"), F.lit(n_groups)))
        .groupBy("_group")
        .applyInPandas(lambda g: _verify(g), "node string, other string, links long")
    )
    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        sketches.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("lowest"))
        .join(classes, "node", "left").join(links, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    known = materialize(known)
    named = known.groupBy("component").agg(F.min("lowest").alias("class_id"))
    per_node = known.join(named, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = sketches.select("doc_id", "node").join(per_node, "node").select("doc_id", "node", "class_id", "n_links")
    blank = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return worded.unionByName(blank.select("doc_id", F.lit(None).cast("string").alias("node"), F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, with all columns of ``docs``.

    The one with the smallest ``doc_id`` stays (any, where a class has no
    ``doc_id``). Documents without words all stay.
    """
    classes = near_duplicate_classes(docs).where("node IS NOT NULL")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")).alias("first")
    keepers = classes.groupBy("class_id").agg(first).select("first.doc_id", "first.node")
    times = classes.groupBy("doc_id", "node").agg(F.count("*").alias("_times"))
    chosen = materialize(keepers.join(times, keepers["doc_id"].eqNullSafe(times["doc_id"]) & (keepers["node"] == times["node"])).select(keepers["doc_id"].alias("_id"), keepers["node"].alias("_node"), "_times"))
    found = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]) & (F.md5(docs["text"]) == chosen["_node"]))
    repeated = found.where("_times > 1").dropDuplicates(["_id", "_node"])
    blank = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return found.where("_times = 1").unionByName(repeated).select(*docs.columns).unionByName(blank)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("node")
