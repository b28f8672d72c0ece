"""Which tokens of two tokenizers cover the same text, and how well their vocabularies match."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.frequent_keys import join_counted
from matchframe.llm.vocabulary import WORD_START, tokenizer_file
from matchframe.sources.storage import materialize

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space in runs that would exhaust the splitter's stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
#: Ids of both vocabularies lie below this number, so that a pair of them fits a long.
ID_LIMIT = 1 << 20
#: Characters that are tokenised and aligned together.
CHARACTERS_AT_ONCE = 1_000_000

_SIDE_ENDS = [",", "|", ";", ""]


class ByteTokenizer:
    """Byte-level pairs: ``ids`` of a text and the ``bytes`` of each id. Special tokens are plain text."""

    def __init__(self, ranks_file: bytes):
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.encoding = Encoding("byte_pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token

    def ids(self, text: str) -> list[int]:
        found, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 50_000 else ():
            end = run.end() - (run.end() < len(text))  # the last one may belong to the next word
            found += self.encoding.encode_ordinary(text[at : run.start()])
            found += self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return found + self.encoding.encode_ordinary(text[at:])


class PieceTokenizer:
    """Sentence pieces: ``ids`` of several texts and the ``bytes`` of each id."""

    def __init__(self, model_file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(WORD_START, " ").encode() for i, piece in enumerate(pieces)
        ]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def align(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Coalesce overlapping intervals of two ascending, gapless or gapped sequences.

    Returns the group of each ``a`` and each ``b`` interval, and the positions in
    ``a`` and in ``b`` of every pair that overlaps. A new group begins where an
    interval starts at or beyond the furthest end so far.
    """
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), dtype=np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reach[:-1])
    first = np.searchsorted(b_end, a_start, side="right")
    width = np.searchsorted(b_start, a_end, side="left") - first
    a_link = np.repeat(np.arange(len(a_start)), width)
    b_link = np.arange(len(a_link)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    return group[: len(a_start)], group[len(a_start) :], a_link, b_link


def _flat(ids: list[list[int]], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """All ids in a row with their text, start and end; texts lie one behind the other on one axis of bytes."""
    counts = np.array([len(i) for i in ids], dtype=np.int64)
    flat = np.fromiter((i for some in ids for i in some), dtype=np.int64, count=int(counts.sum()))
    end = np.cumsum(sizes[flat])
    return flat, np.repeat(np.arange(len(ids)), counts), end - sizes[flat], end


def aligned_tokens(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Tokens of ``text`` under two vocabularies, cut into groups where tokens of both end.

    The first vocabulary sees the text behind one space, as the second adds one
    by itself. Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    (overlapping pairs), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and ``pairs``,
    an array of ``a``, ``b`` and ``times`` for the distinct linked ids. A text
    that is missing or empty, or that a vocabulary doesn't give back unchanged,
    has no tokens. One row comes back for every row given.
    """
    ranks, model = Path(ranks_file).read_bytes(), Path(model_file).read_bytes()
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
        ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))),
    ])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokenizer(ranks), PieceTokenizer(model)
        a_sizes, b_sizes = (np.array([len(t) for t in tokenizer.bytes]) for tokenizer in (first, second))
        widest = max(len(a_sizes), len(b_sizes))
        names = np.array([f"{i}{end}" for end in _SIDE_ENDS for i in range(widest)], dtype=object)

        def tokens(texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
            a, b = [first.ids(" " + t) if t else [] for t in texts], second.ids(texts)
            for k, text in enumerate(texts):
                whole = b" " + text.encode()
                if b"".join(map(first.bytes.__getitem__, a[k])) != whole or b"".join(map(second.bytes.__getitem__, b[k])) != whole:
                    a[k], b[k] = [], []
            return a, b

        def rows(doc_id: pa.Array, texts: list[str]) -> pa.RecordBatch:
            n = len(texts)
            a_ids, b_ids = tokens(texts)
            a, a_text, a_start, a_end = _flat(a_ids, a_sizes)
            b, b_text, b_start, b_end = _flat(b_ids, b_sizes)
            a_group, b_group, a_link, b_link = align(a_start, a_end, b_start, b_end)

            group, side = np.concatenate([a_group, b_group]), np.repeat([0, 1], [len(a), len(b)])
            order = np.lexsort((side, group))
            text_of, group, side = np.concatenate([a_text, b_text])[order], group[order], side[order]
            ends = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0))  # , within a side, | between sides, ; behind a group
            ends[np.diff(text_of, append=-1) != 0] = 3
            written = names[ends * widest + np.concatenate([a, b])[order]].tolist()
            cuts = np.searchsorted(text_of, np.arange(n + 1)).tolist()

            key = (a_text[a_link] * ID_LIMIT + a[a_link]) * ID_LIMIT + b[b_link]
            key, times = np.unique(key, return_counts=True)
            owner = key // ID_LIMIT**2
            pairs = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (key // ID_LIMIT % ID_LIMIT, key % ID_LIMIT, times)], fields=list(schema.field("pairs").type.value_type))
            counts = [np.bincount(x, minlength=n) for x in (a_text, b_text, text_of[np.diff(group, append=-1) != 0], a_text[a_link])]
            return pa.RecordBatch.from_arrays([
                doc_id, *map(pa.array, counts), pa.array(["".join(written[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)], pa.string()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pairs, type=schema.field("pairs").type),
            ], schema=schema)

        for batch in batches:
            texts, at = [t or "" for t in batch["text"].to_pylist()], 0
            total = np.cumsum([len(t) for t in texts])
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CHARACTERS_AT_ONCE, side="right")))
                yield rows(batch["doc_id"][at:end].cast(pa.int64()), texts[at:end])
                at = end

    return docs.select("doc_id", "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a int, b int, times int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair of ids: ``pair``, ``links`` and ``is_best``.

    ``is_best`` marks the pairs whose count is the highest of their ``b`` id.
    """
    counts = materialize(
        aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("times").alias("links")))
    best = counts.groupBy("b").agg(F.max("links").alias("best"))
    return counts.join(best, "b").select(_pair("a", "b"), "links", (F.col("links") == F.col("best")).alias("is_best"))


def _pair(a: str, b: str):
    return (F.col(a).cast("long") * ID_LIMIT + F.col(b)).alias("pair")


def score_alignment(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to stored rows of ``aligned_tokens``.

    ``count_sum`` adds up, over a text's links, how many links of all texts hold
    the same pair of ids; ``n_best`` counts the links whose pair is the most
    frequent one of its ``b`` id. ``aligned`` needs a column ``row`` that tells
    its rows apart.
    """
    links = aligned.select("row", F.inline("pairs")).select("row", _pair("a", "b"), "times")
    scores = join_counted(links, materialize(pair_counts(aligned)), "pair", "links").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    return aligned.join(scores, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row", "pairs")


def digested_alignment(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Counts and scores of ``aligned_tokens`` for every row, with a SHA-256 digest in place of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = aligned_tokens(docs, ranks_file, model_file).withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()})
    return score_alignment(materialize(found.drop("groups"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Alignment of every document between the public 50k byte-level and 32k piece vocabularies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return digested_alignment(docs, ranks_file or tokenizer_file("byte_bpe_50k.tiktoken"), model_file or tokenizer_file("piece_bpe_32k.model"))
