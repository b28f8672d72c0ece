"""Exact top-k text search over impact-sorted postings, read only as far as the ranking needs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.sources.storage import materialize

#: Documents returned for a query.
TOP = 20
#: Characters of the queries that are answered together; more queries take further passes.
QUERY_CHARACTERS = 20_000_000
#: Postings that are sorted and searched together.
POSTINGS_AT_ONCE = 4_000_000
#: Postings of each list that are read before the first look at the ranking.
FIRST_READ = 128

#: Lower-cases A to Z; every other ASCII character but letters and digits separates terms.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Terms of a text: runs of ASCII letters and digits and of all other non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per row: ``doc_id``, ``n_terms`` (all of the text) and ``term`` and ``times`` of those in ``vocabulary``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("term", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for text in batch["text"].to_pylist():
                words = terms(text)
                sizes.append(len(words))
                for word, n in Counter(words).items():
                    if word in vocabulary:
                        found.append(vocabulary[word])
                        times.append(n)
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_terms long, term array<int>, times array<int>")


class ImpactLists:
    """Postings of some documents: for each term its documents, the highest impact first."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.begin = np.searchsorted(term[order], np.arange(n_terms + 1))

    def top(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents by score, then position, and their scores.

        All lists are read side by side. What was read of a document is its
        lower bound; what it can still gain from lists that haven't shown it is at most
        their next impact. Reading goes on until every document that may reach
        the ``k``-th best lower bound has both bounds equal, which settles
        membership, ties and scores.
        """
        lists = [(int(self.begin[t]), int(self.begin[t + 1]), times) for t, times in query.items() if self.begin[t] < self.begin[t + 1]]
        lower, read = np.zeros(self.n_docs, dtype=np.int64), FIRST_READ
        seen, heads = np.zeros((len(lists), self.n_docs), dtype=bool), np.zeros(len(lists), dtype=np.int64)
        done = [low for low, _, _ in lists]
        while True:
            for i, (_, high, times) in enumerate(lists):
                end = min(high, done[i] + read)
                docs = self.doc[done[i] : end]
                lower[docs] += times * self.impact[done[i] : end]
                seen[i, docs] = True
                done[i] = end
                heads[i] = times * self.impact[end] if end < high else 0
            read *= 2
            kth = int(np.partition(lower, -k)[-k]) if self.n_docs >= k else 0
            possible = np.flatnonzero(lower + heads.sum() >= max(kth, 1))
            missing = np.zeros(len(possible), dtype=np.int64)
            for i in np.flatnonzero(heads):
                missing += np.where(seen[i, possible], 0, heads[i])
            possible, missing = (x[lower[possible] + missing >= max(kth, 1)] for x in (possible, missing))
            if not missing.any():
                best = possible[np.lexsort((possible, -lower[possible]))][:k]
                return best, lower[best]


def _ranked(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """Best ``k`` rows of ``docs`` for each query (by its place in the list): ``query``, ``rank``, ``doc_id``, ``score``."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for q in queries for t in q}))}
    wanted = [{vocabulary[t]: n for t, n in q.items()} for q in queries]
    stored = materialize(postings(docs, vocabulary))
    n_docs, length = stored.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in stored.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # at most one row for each query term
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending")], null_placement="at_end"))  # equal scores rank by position
        size, term, times = table["n_terms"].to_numpy(), table["term"].combine_chunks(), table["times"].combine_chunks()
        doc = np.repeat(np.arange(len(table)), np.diff(term.offsets.to_numpy()))
        term, times = term.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        damping = 100 - 25 + 25 * size * n_docs // length
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * damping[doc]))
        lists = ImpactLists(term, doc, impact, len(vocabulary), len(table))
        best = [lists.top(query, k) for query in wanted]
        rows = np.concatenate([rows for rows, _ in best])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(wanted), dtype=np.int32), [len(rows) for rows, _ in best])), table["doc_id"].combine_chunks().take(pa.array(rows)),
             pa.array(np.concatenate([scores for _, scores in best]))], names=["query", "doc_id", "score"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["term"].flatten()) + len(batch)
            if size >= POSTINGS_AT_ONCE:
                yield search(held)
                held, size = [], 0
        if held:
            yield search(held)

    found = stored.where("n_terms > 0").mapInArrow(searched, "query int, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return materialize(found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))


def search(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` rows of ``docs`` that score highest for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    rank by ``doc_id``, missing ones last. A term's weight falls with the number
    of documents that hold it; within a document repeats count ever less, and
    in long documents less than in short ones. Documents without a term of the
    query, and queries without terms, have no rows. Queries with equal or
    missing ``item_id`` are answered one by one.

    Documents are searched in parts that a task can hold, each exactly, and the
    parts' best are ranked together. Queries are taken in blocks of limited size.
    """
    spark, item_type = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    answers = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    held, size, asked = [], 0, queries.select("item_id", "text").toLocalIterator()
    while True:
        row = next(asked, None)
        if held and (row is None or size > QUERY_CHARACTERS):
            ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(held)], f"query int, item_id {item_type}")
            best = _ranked(docs, [Counter(terms(r.text)) for r in held], k)
            answers = answers.unionByName(best.join(ids, "query").select("item_id", "rank", "doc_id", "score"))
            held, size = [], 0
        if row is None:
            return answers
        held.append(row)
        size += len(row.text or "")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark passage best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
