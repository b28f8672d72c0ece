"""Approximate nearest neighbours by learned partitions of the neighbour graph."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.sources.storage import materialize

#: Vectors that the partitions and the router are fitted on (about so many; all are indexed).
SAMPLE = 6000
#: Partitions, and the recall among the sample that decides how many of them a query looks into.
PARTITIONS, TARGET_RECALL = 24, 0.97
#: Candidates and queries that one group compares.
CANDIDATE_BLOCK, QUERY_BLOCK = 20_000, 4_000


def nearest_in_sample(queries: np.ndarray, vectors: np.ndarray, k: int, skip_self: bool) -> np.ndarray:
    """Rows of the ``k`` largest inner products for each query."""
    found = []
    for at in range(0, len(queries), 512):
        scores = queries[at : at + 512] @ vectors.T
        if skip_self:
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, min(k, len(vectors)) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_partition(neighbours: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Split a neighbour graph into equal parts with few edges between them.

    Parts grow from an even split: in each round every node bids for the part that
    holds most of its neighbours, strongest bids first, and a full part takes
    no more.
    """
    n = len(neighbours)
    edges = np.concatenate([np.stack([np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()]), np.stack([neighbours.ravel(), np.repeat(np.arange(n), neighbours.shape[1])])], axis=1)
    # Nodes close in the graph start close in the order: a few smoothing steps of a random line.
    line = rng.normal(size=(n, 4))
    for _ in range(30):
        total = np.zeros_like(line)
        np.add.at(total, edges[0], line[edges[1]])
        line = np.linalg.qr(total - total.mean(axis=0))[0]
    part = np.empty(n, dtype=np.int64)
    groups = [np.arange(n)]
    while len(groups) < parts:
        groups.sort(key=len)
        big = groups.pop()
        axis = line[big].var(axis=0).argmax()
        big = big[np.argsort(line[big, axis], kind="stable")]
        groups += [big[: len(big) // 2], big[len(big) // 2 :]]
    for k, members in enumerate(groups):
        part[members] = k
    room = int(np.ceil(n / parts * 1.1))
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (edges[0], part[edges[1]]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        held = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if held[best[i]] < room:
                held[part[i]] -= 1
                held[best[i]] += 1
                part[i] = best[i]
    return part


def fit_router(vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression from a vector to the parts in which its neighbours lie."""
    weights, bias = np.zeros((vectors.shape[1], targets.shape[1])), np.zeros(targets.shape[1])
    speed = [np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(steps):
        some = rng.integers(0, len(vectors), min(512, len(vectors)))
        logits = vectors[some] @ weights + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - targets[some]
        speed[0] = 0.9 * speed[0] + vectors[some].T @ error / len(some)
        speed[1] = 0.9 * speed[1] + error.mean(axis=0)
        weights -= speed[0]
        bias -= speed[1]
    return weights, bias


class Router:
    """Sends vectors to the partitions most likely to hold their neighbours."""

    def __init__(self, sample: np.ndarray, k: int, parts: int = PARTITIONS, recall: float = TARGET_RECALL, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.scale = float(np.sqrt((sample**2).sum(axis=1).mean())) or 1.0
        self.parts = max(1, min(parts, len(sample) // 50))
        near = nearest_in_sample(sample, sample, min(k, len(sample) - 1), True) if len(sample) > 1 else np.zeros((len(sample), 0), dtype=int)
        self.weights, self.bias, self.probes = np.zeros((sample.shape[1], self.parts)), np.zeros(self.parts), self.parts
        if self.parts == 1:
            return
        part = balanced_partition(near, self.parts, rng)
        targets = np.zeros((len(sample), self.parts))
        np.add.at(targets, (np.arange(len(sample))[:, None], part[near]), 1 / near.shape[1])
        fitted = rng.random(len(sample)) < 0.8
        self.weights, self.bias = fit_router(sample[fitted] / self.scale, targets[fitted], rng)
        order = self.ranked(sample)
        rank_of = np.argsort(order, axis=1)
        tested = np.flatnonzero(~fitted)
        needed = rank_of[tested[:, None], order[near[tested], 0]]
        self.probes = int(next(p for p in range(1, self.parts + 1) if (needed < p).mean() >= recall))

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions by falling probability for each vector."""
        return np.argsort(-(vectors / self.scale @ self.weights + self.bias), axis=1, kind="stable")


def _top(group_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a block for each query; ties go to smaller ids."""
    order = np.argsort(group_ids, kind="stable")
    group_ids, vectors = group_ids[order], vectors[order]
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_copy = np.argsort(same.ravel(), kind="stable")
    begins = np.flatnonzero(np.diff(same.ravel()[by_copy], prepend=-1))
    place = np.arange(len(same)) - np.repeat(begins, np.diff(np.append(begins, len(same))))
    keep = np.sort(by_copy[place <= k])  # of equal vectors only the smallest ids can be among the nearest
    group_ids, vectors = group_ids[keep], vectors[keep]
    out = []
    for at in range(0, len(queries), 256):
        rough = queries[at : at + 256] @ vectors.T
        for i, scores in enumerate(rough, start=at):
            scores[group_ids == query_ids[i]] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf)) if least > -np.inf else np.flatnonzero(scores > -np.inf)
            exact = (vectors[near] * queries[i]).sum(axis=1)
            best = np.lexsort((group_ids[near], -exact))[:k]
            out.append((np.full(len(best), query_ids[i]), group_ids[near[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own id.
    Vectors that are missing, all zero, or hold missing or non-finite numbers
    take no part. Partitions are learned on about ``SAMPLE`` vectors; every vector
    is indexed, in its most probable partition, and compared in double precision
    with the queries that look there. Large partitions are compared in blocks.
    """
    def usable(rows: DataFrame) -> DataFrame:
        values = rows.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return values.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists("embedding", lambda x: x != 0))

    found = usable(vectors)
    n = found.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, SAMPLE / n)) + 1
    sample = found.where(chance).select("embedding").toPandas()["embedding"]
    router = Router(np.stack(sample) if len(sample) else np.stack(found.limit(1).toPandas()["embedding"]), k)

    @F.pandas_udf("array<int>")
    def routes(rows: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranked(np.stack(rows))[:, : router.probes].astype(np.int32))) if len(rows) else pd.Series([], dtype=object)

    indexed = materialize(found.withColumn("part", routes("embedding")[0]))
    asked = materialize(usable(queries).withColumn("part", F.explode(routes("embedding"))))
    blocks = lambda rows, size, name: rows.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    grid = F.broadcast(blocks(indexed, CANDIDATE_BLOCK, "c").join(blocks(asked, QUERY_BLOCK, "q"), "part"))
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name)).cast("int")
    left = indexed.join(grid, "part").withColumn("cb", own("c")).withColumn("qb", each("q")).select("part", "cb", "qb", "vec_id", "embedding")
    right = asked.join(grid, "part").withColumn("qb", own("q")).withColumn("cb", each("c")).select("part", "cb", "qb", "vec_id", "embedding")

    def compare(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _top(block["vec_id"].to_numpy(), np.stack(block["embedding"]), asking["vec_id"].to_numpy(), np.stack(asking["embedding"]), k)

    keys = ["part", "cb", "qb"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("i", "x")).select(
        "query_id", (F.col("i") + 1).alias("rank"), "x.vec_id", (-F.col("x.s")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), 20)
