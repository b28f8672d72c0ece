"""Token sequences of fixed capacity, filled by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.vocabulary import tokenizer_file
from matchframe.sources.storage import materialize

#: Pieces packed together by one group; each group leaves a few sequences part-filled.
PIECES_PER_GROUP = 50_000
#: Chunks of text whose tokens a Python worker remembers, twice over.
REMEMBERED_CHUNKS = 250_000

class _Tokens(dict):
    """Remembered token ids (little-endian unsigned 32-bit) by chunk of text.

    When it is full, what it holds becomes the older half: chunks found there
    are taken over again, the others are forgotten with it.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.older = Tokenizer.from_str(tokenizer_json), {}

    def learn(self, chunks: set[str]) -> None:
        """Tokenise the chunks not yet known, a thousand at a time as one spaced-out text."""
        if len(self) > REMEMBERED_CHUNKS:
            self.older = dict(self)
            self.clear()
        missing = [c for c in chunks if c not in self]
        self.update((c, self.older[c]) for c in missing if c in self.older)
        new = [c for c in missing if c not in self]
        for at in range(0, len(new), 1000):
            some = new[at : at + 1000]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            begins = np.cumsum([0, *(len(c) + 1 for c in some)])
            cuts = 4 * np.searchsorted([first for first, _ in encoded.offsets], begins)
            self.update((c, ids[i:j]) for c, i, j in zip(some, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))


@lru_cache(maxsize=1)
def _tokens(tokenizer_json: str) -> _Tokens:
    """The worker's remembered tokens, which later tasks in the same Python process find again."""
    return _Tokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, with_tokens: bool = False) -> DataFrame:
    """Tokenise documents, end each with id 0 and cut those longer than ``capacity``.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, the ``token_ids``. A missing text is an
    empty one: a single token. The tokenizer must never join tokens across
    white space, so that repeated words are tokenised once per worker.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                chunks = [text.replace("\n", " ").split(" ") if text else [] for text in part["text"]]
                tokens.learn({c for cs in chunks for c in cs})
                rows = []
                for doc_id, cs in zip(part["doc_id"], chunks, strict=True):
                    ids = b"".join([tokens[c] for c in cs]) + bytes(4)
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        row = (doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, dtype="<i4")) if with_tokens else row)
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["token_ids"] * with_tokens])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * with_tokens
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def token_counter(tokenizer_json: str) -> Callable[[Column], Column]:
    """How many tokens ``token_pieces`` makes of a text, the end included, as a function of a text column."""

    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens(tokenizer_json)
        for batch in texts:
            counts = []
            for at in range(0, len(batch), 500):
                chunks = [text.replace("\n", " ").split(" ") if text else [] for text in batch.iloc[at : at + 500]]
                tokens.learn({c for cs in chunks for c in cs})
                counts += [sum([len(tokens[c]) for c in cs]) // 4 + 1 for cs in chunks]
            yield pd.Series(counts, dtype="int64")

    return F.pandas_udf(counted, "long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, longest pieces first.

    ``open_[g]`` counts the sequences with ``g`` tokens left. A piece goes where
    the sum of the squared counts becomes smallest, into the tightest gap among
    equals; a sequence is begun only for a piece that fits into none.
    """
    open_ = np.zeros(capacity + 1, dtype=np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = open_[size:capacity]
        if gaps.any():
            change = 2 * (open_[: capacity - size] - gaps) + 2
            change[0] -= 1  # filled to the brim: no new gap to count
            change[gaps == 0] = np.iinfo(np.int64).max
            gap = size + int(change.argmin())
            sequence[i], offset[i] = with_gap[gap].pop(), capacity - gap
            open_[gap] -= 1
        else:
            gap, sequence[i], made = capacity, made, made + 1
        if gap > size:
            with_gap[gap - size].append(int(sequence[i]))
            open_[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Place pieces (``length`` at most ``capacity``) into sequences; adds ``sequence_id`` and ``offset``.

    Pieces are dealt evenly to groups of about ``per_group``, which are packed
    independently, so no task grows with the table. Rows come back sequence by
    sequence in order of offset.
    """
    stored = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    n_groups = max(1, round(stored.count() / per_group))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        _tokens.cache_clear()  # texts are tokenised by now
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        placed = group.assign(sequence_id=sequence * n_groups + group["_group"], offset=offset)
        return placed.sort_values(["sequence_id", "offset"], kind="stable").drop(columns=["_row", "_group"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        stored.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(n_groups)))
        .groupBy("_group")
        .applyInPandas(place, f"{schema}, sequence_id long, offset long")
    )


def pack_token_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Like ``pack_pieces``, for pieces with their ``token_ids``, which join the finished places by row number.

    Packing needs the lengths alone, so its groups never hold the tokens, which
    are shuffled once. Rows come back in any order.
    """
    stored = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    places = pack_pieces(stored.select("_piece", "length"), capacity).drop("length")
    return stored.join(places, "_piece").drop("_piece")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of every document lies in sequences of at most ``capacity`` tokens."""
    text = Path(tokenizer or tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return pack_pieces(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), text, capacity), capacity)
