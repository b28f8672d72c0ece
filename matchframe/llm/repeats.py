"""Removes long byte strings that a corpus holds more than once.

A suffix array sorts every offset of the text. Here only sampled offsets are
sorted, chosen by content so that equal strings are sampled at equal places.
They start in the bucket of the 100-byte string that follows them. Buckets with
one member are done; the others are refined by the identifiers of what stands
at later offsets. Identifiers double their reach each time they are combined:
that of 200 bytes is made of two of 100, that of 400 bytes of two of 200.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.hashing import mix, running_fingerprint, span_fingerprints
from matchframe.sources.storage import PassingTables, materialize

#: Bytes of the shortest string that counts as a repeat.
LENGTH = 400
#: Longer texts are searched in stretches of so many bytes.
STRETCH = 1 << 20
#: Contexts of one bucket, and strings of all its buckets, that a group refines.
CONTEXTS, STRINGS = 4096, 1_000_000
#: Strings that a task identifies before it passes them on.
STRINGS_HELD = 250_000


def _seed(length: int) -> int:
    """Bytes that the first buckets are made of."""
    return -(-length // 4)


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _stretches(texts: list[bytes], length: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Stretches of the texts with the text number and offset of each; its end repeats ``length - 1`` bytes."""
    parts, owners, offsets, size = [], [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, STRETCH):
            part = text[at : at + STRETCH + length - 1]
            parts.append(part)
            owners.append(k)
            offsets.append(at)
            size += len(part)
            if size >= STRETCH // 2:
                yield parts, np.array(owners), np.array(offsets)
                parts, owners, offsets, size = [], [], [], 0
    if parts:
        yield parts, np.array(owners), np.array(offsets)


def _buckets(texts: list[bytes], length: int) -> Iterator[dict[str, np.ndarray]]:
    """Sampled offsets: their bucket, the identifier of their context and the string starts they stand for."""
    seed = _seed(length)
    for parts, owners, offsets in _stretches(texts, length):
        sizes = np.array([len(p) for p in parts])
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        sums = running_fingerprint(data)
        at = np.arange(len(data) - seed + 1)
        ids = span_fingerprints(sums, at, at + seed)
        place = np.uint64((1 << 22) - 1)
        lowest = _lowest_ahead((ids & ~place) | at.astype(np.uint64), length - seed + 1)
        starts = np.concatenate([np.arange(b, b + n - length + 1) for b, n in zip(begins, sizes, strict=True)])
        sampled = (lowest[starts] & place).astype(np.int64)
        new = np.flatnonzero(np.diff(sampled, prepend=-1))
        low, high, sample = starts[new], starts[np.append(new[1:], len(starts)) - 1], sampled[new]
        context = mix(span_fingerprints(sums, low, high + length) + (sample - low).astype(np.uint64))
        part = np.searchsorted(begins, low, side="right") - 1
        shift = offsets[part] - begins[part]
        yield {"owner": owners[part], "bucket": ids[sample].view(np.int64), "context": context.view(np.int64), "low": low + shift, "high": high + shift}


def _find_buckets(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[["print", "bytes"]].to_numpy()
            for found in _buckets([t.encode("utf-8", "surrogatepass") for t in batch["text"]], length):
                own = keys[found.pop("owner")]
                yield pd.DataFrame({"print": own[:, 0], "bytes": own[:, 1], **found})

    return texts.where(F.col("bytes") >= length).mapInPandas(find, "print long, bytes long, bucket long, context long, low long, high long")


def _identified(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Identifiers of the strings of each text's ``contexts``, a bounded number of strings at a time."""
    seed = _seed(length)
    columns = ["bucket", "share", "print", "bytes", "times", "low", "places", "ids"]
    rows, held = [], 0
    for batch in batches:
        for key, size, text, contexts in zip(batch["print"], batch["bytes"], batch["text"], batch["contexts"], strict=True):
            data = text.encode("utf-8", "surrogatepass")
            for c in contexts:
                low, high = c["low"], c["high"]
                sums = running_fingerprint(np.frombuffer(data[low : high + length], dtype=np.uint8))
                at = np.arange(high - low + length - seed + 1)
                ids = span_fingerprints(sums, at, at + seed)
                for later in (seed, length - 2 * seed):
                    ids = mix(ids[: len(ids) - later] * np.uint64(3) + ids[later:])
                share = ids % np.uint64(c["shares"])
                for k in range(c["shares"]):
                    own = np.flatnonzero(share == k)
                    # All strings of a context follow each other: only a share of them needs their places.
                    places = own.astype("<i4").tobytes() if c["shares"] > 1 else b""
                    rows.append((c["bucket"], k, key, size, c["times"], low, places, ids[own].tobytes()))
                held += len(ids)
                if held >= STRINGS_HELD:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _string_ids(texts: DataFrame, length: int) -> DataFrame:
    """Identifiers of all strings that the texts' open contexts stand for, packed by context."""
    return texts.mapInPandas(
        lambda batches: _identified(batches, length), "bucket long, share int, print long, bytes long, times long, low long, places binary, ids binary")


def _repeated_strings(length: int):
    def refine(group: pd.DataFrame) -> pd.DataFrame:
        counts = group["ids"].str.len().to_numpy() // 8
        ids = np.frombuffer(b"".join(group["ids"]), dtype=np.uint64)
        row = np.repeat(np.arange(len(group)), counts)
        in_order = np.arange(counts.max(), dtype="<i4").tobytes()
        places = b"".join(given or in_order[: 4 * n] for given, n in zip(group["places"], counts, strict=True))
        starts = np.frombuffer(places, dtype="<i4") + group["low"].to_numpy()[row]
        _, same, times = np.unique(ids, return_inverse=True, return_counts=True)
        # Contexts that occur several times are repeats as a whole already.
        hit = np.flatnonzero((times[same] > 1) & (group["times"].to_numpy()[row] == 1))
        hit = hit[np.lexsort((starts[hit], row[hit]))]
        new = np.flatnonzero((np.diff(row[hit], prepend=-1) != 0) | (np.diff(starts[hit], prepend=-9) != 1))
        last = np.append(new[1:], len(hit))[: len(new)] - 1
        own = group.iloc[row[hit[new]]]
        return pd.DataFrame({"print": own["print"].to_numpy(), "bytes": own["bytes"].to_numpy(), "low": starts[hit[new]], "high": starts[hit[last]]})

    return refine


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Starts of all strings of ``length`` bytes that occur more than once, as ranges ``low`` to ``high``.

    Texts are named by fingerprint and size (``print``, ``bytes``), so copies
    share one row. Each step ships only what the one before left open: a bucket
    with a single member is done, equal contexts are repeats as a whole, and of
    the other contexts of a bucket one each is compared string by string.
    Buckets with very many contexts are shared out by string identifier.
    """
    texts = docs.select("text", F.xxhash64("text").alias("print"), F.octet_length("text").cast("long").alias("bytes")).where("text IS NOT NULL")
    offsets = materialize(_find_buckets(texts, length))
    shared = offsets.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("varied")).where("n > 1")
    member = F.struct("print", "bytes", "low", "high")
    contexts = materialize(
        offsets.join(shared, "bucket").groupBy("bucket", "context", "varied").agg(F.count("*").alias("times"), F.min(member).alias("one"))
    )
    whole = offsets.join(contexts.where("times > 1").select("bucket", "context"), ["bucket", "context"]).select("print", "bytes", "low", "high")

    open_ = contexts.where("varied")
    shares = open_.groupBy("bucket").agg(F.ceil(F.count("*") / CONTEXTS).cast("int").alias("shares"))
    wanted = materialize(open_.join(shares, "bucket").groupBy("one.print", "one.bytes").agg(
        F.collect_list(F.struct("bucket", "times", "shares", "one.low", "one.high")).alias("contexts"), F.sum(F.col("one.high") - F.col("one.low") + 1).alias("strings")
    ))
    n_groups = 1 + (wanted.agg(F.sum("strings")).first()[0] or 0) // STRINGS
    sources = texts.join(wanted, ["print", "bytes"]).groupBy("print", "bytes").agg(F.first("text").alias("text"), F.first("contexts").alias("contexts"))
    refined = (
        _string_ids(sources, length)
        .withColumn("_group", F.pmod(F.xxhash64("bucket", "share"), F.lit(n_groups)))
        .groupBy("_group")
        .applyInPandas(_repeated_strings(length), "print long, bytes long, low long, high long")
    )
    return whole.unionByName(refined)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte out of ``text`` that a string of ``length`` bytes covers which also starts elsewhere.

    All occurrences go, in the same text or another, overlapping ones included;
    matches never cross texts. Adds ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs removed). A missing text counts as empty.
    """
    names = ("kept", "n_bytes", "n_removed", "n_spans")
    passing = PassingTables()
    with passing.recorded():
        repeated = repeated_strings(docs, length)
    ranges = materialize(repeated.groupBy("print", "bytes").agg(F.collect_set(F.struct("low", "high")).alias("_ranges")))
    passing.keep_only_inputs(ranges)
    keyed = docs.drop(*names).withColumns({"print": F.xxhash64("text"), "bytes": F.octet_length("text").cast("long")})
    found = keyed.join(ranges, ["print", "bytes"], "left")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges, strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, at, spans = [], 0, 0
            end = -1
            for r in sorted((r["low"], r["high"]) for r in found) if found is not None else ():
                if r[0] > end:
                    kept.append(data[at : r[0]])
                    spans += 1
                end = at = max(end, r[1] + length)
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((left, len(data), len(data) - len(left), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return found.withColumn("_cut", cut("text", "_ranges")).select(*docs.drop(*names).columns, "_cut.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing strings of 400 repeated bytes leaves of every document."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
