"""Greedy longest-match token counts from an automaton that never builds the pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.vocabulary import WORD_START, pieces, tokenizer_file

#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class LongestMatch:
    """Trie of the vocabulary with failure links.

    ``pops[v]`` is the number of tokens that are complete when matching falls
    back from node ``v`` to ``link[v]``; each letter is looked at once, and each
    fall-back shortens the unmatched part, so counting is linear. A character
    that starts no piece counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[str]):
        self.next: list[dict[str, int]] = [{}]
        cost = [0]
        for piece in vocabulary:
            node = 0
            for letter in piece:
                child = self.next[node].get(letter)
                if child is None:
                    child = self.next[node][letter] = len(self.next)
                    self.next.append({})
                    cost.append(0)
                node = child
            cost[node] = 1
        for letter, node in self.next[0].items():
            cost[node] = cost[node] or len(letter.encode("utf-8", "surrogatepass"))
        self.link = [-1] * len(self.next)
        self.pops = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for letter, node in self.next[parent].items():
                    below.append(node)
                    if cost[node]:
                        self.link[node], self.pops[node] = 0, cost[node]
                        continue
                    back, popped = self.link[parent], self.pops[parent]
                    while letter not in self.next[back]:
                        if back == 0:
                            break
                        popped += self.pops[back]
                        back = self.link[back]
                    if letter in self.next[back]:
                        self.link[node], self.pops[node] = self.next[back][letter], popped
                    else:  # no piece starts with this letter: its bytes are tokens
                        self.link[node], self.pops[node] = 0, popped + len(letter.encode("utf-8", "surrogatepass"))
            level = below

    def count(self, word: str) -> int:
        """Number of tokens of ``word`` under greedy longest match."""
        node = total = 0
        for letter in word:
            child = self.next[node].get(letter)
            while child is None and node:
                total += self.pops[node]
                node = self.link[node]
                child = self.next[node].get(letter)
            if child is None:
                total += len(letter.encode("utf-8", "surrogatepass"))
            else:
                node = child
        while node:
            total += self.pops[node]
            node = self.link[node]
        return total


class _Counts(dict):
    """Remembered counts by word; computes those that are missing."""

    def __init__(self, automaton: LongestMatch):
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        n = self[word] = self.automaton.count(WORD_START + word)
        return n


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are separated by white space; a word starts with the vocabulary's
    word mark. A missing or blank text has no tokens. Texts are read as they
    are, whole; one row comes back for every row given.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = _Counts(LongestMatch(vocabulary))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = text.split() if text else []
                rows.append((doc_id, len(words), sum(map(counts.__getitem__, words))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInPandas(counted, "doc_id long, n_words long, n_tokens long")


def token_counter(vocabulary: list[str]) -> Callable[[Column], Column]:
    """The token count of ``count_tokens`` as a function of a text column."""

    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _Counts(LongestMatch(vocabulary))
        for batch in texts:
            yield pd.Series([sum(map(counts.__getitem__, text.split())) if text else 0 for text in batch], dtype="int64")

    return F.pandas_udf(counted, "long")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count of every document under the public 32k piece vocabulary."""
    vocabulary = pieces(vocabulary_file or tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
