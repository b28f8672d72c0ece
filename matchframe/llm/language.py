"""Language identification from unigram piece models, summed over all segmentations of a word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.hashing import running_fingerprint, span_fingerprints
from matchframe.llm.vocabulary import WORD_START, pieces, tokenizer_file

#: Label of documents without any letter.
UNDETERMINED = "und"
#: About so many labelled documents of each language are used to fit the piece models.
TRAINING_DOCS_PER_LANGUAGE = 1500
#: Longer words are scored in runs of so many letters.
LONGEST_RUN = 32
#: Words whose scores a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Documents whose words a worker holds at a time.
DOCS_AT_ONCE = 500
#: Probability of a letter that no piece covers, in every language.
UNKNOWN_LETTER = 1e-7

_WORDS = re.compile(r"[^\W\d_]+")


class PieceIndex:
    """Finds vocabulary pieces inside many words at once, by fingerprint."""

    def __init__(self, vocabulary: list[str]):
        letters = [p.encode("utf-32-le", "surrogatepass") for p in vocabulary]
        data = np.frombuffer(b"".join(letters), dtype=np.uint8)
        ends = np.cumsum([len(x) for x in letters])
        prints = span_fingerprints(running_fingerprint(data), np.concatenate([[0], ends[:-1]]), ends)
        self.longest = max(map(len, vocabulary))
        self.levels = []
        left, shift = np.arange(len(prints)), 0
        while len(left):  # pieces that share a slot move on to a table with other slots
            slots = ((prints[left] >> np.uint64(shift)) & np.uint64(0xFFFFF)).astype(np.int64)
            ids = np.full(1 << 20, -1, dtype=np.int32)
            ids[slots] = left
            self.levels.append((np.uint64(shift), ids))
            left, shift = left[ids[slots] != left], (shift + 13) % 44
        self.prints = prints

    def find(self, prints: np.ndarray) -> np.ndarray:
        """Piece number for each fingerprint, -1 where there is none."""
        found = np.full(len(prints), -1, dtype=np.int32)
        for shift, ids in self.levels:
            at = ids[((prints >> shift) & np.uint64(0xFFFFF)).astype(np.int64)]
            found = np.where((at >= 0) & (self.prints[at] == prints), at, found)
        return found


def _arcs(words: list[str], index: PieceIndex) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(end, length, words, pieces) for every stretch of the words; words come longest first."""
    lengths = np.array([len(w) for w in words])
    data = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint8)
    sums = running_fingerprint(data)
    first = 4 * np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for end in range(1, int(lengths[0]) + 1):
        live = int(np.searchsorted(-lengths, -end, side="right"))
        for size in range(1, min(end, index.longest) + 1):
            stop = first[:live] + 4 * end
            yield end, size, live, index.find(span_fingerprints(sums, stop - 4 * size, stop))


def word_scores(words: list[str], index: PieceIndex, odds: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, summed over all its segmentations.

    ``odds`` has a row of probabilities for each piece and a last one for
    unknown letters. The forward recursion runs over all words together.
    """
    order = np.argsort([-len(w) for w in words], kind="stable")
    ranked = [words[i] for i in order]
    forward = np.zeros((len(ranked[0]) + 1, len(words), odds.shape[1]))
    forward[0] = 1.0
    for end, size, live, piece in _arcs(ranked, index):
        if size == 1:
            piece = np.where(piece < 0, len(odds) - 1, piece)
            forward[end, :live] += forward[end - 1, :live] * odds[piece]
        else:
            hit = np.flatnonzero(piece >= 0)
            forward[end, hit] += forward[end - size, hit] * odds[piece[hit]]
    scores = np.empty((len(words), odds.shape[1]))
    scores[order] = np.log(forward[[len(w) for w in ranked], np.arange(len(ranked))])
    return scores


def _runs(text: str | None) -> list[str]:
    """Lower-case words of ``text``, each with the word mark, in runs of bounded length."""
    found = _WORDS.findall(text.lower()) if text else []
    marked = [WORD_START + w for w in found]
    if any(len(w) > LONGEST_RUN for w in marked):
        marked = [w[i : i + LONGEST_RUN] for w in marked for i in range(0, len(w), LONGEST_RUN)]
    return marked


def fit_piece_models(labelled: DataFrame, vocabulary: list[str]) -> tuple[list[str], np.ndarray]:
    """Piece probabilities of each language, from rows of ``text`` and ``lang``.

    A piece's weight is how often it occurs anywhere in the language's words,
    plus one half. What reaches Spark's driver has at most one row per language
    and vocabulary piece.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PieceIndex(vocabulary)
        for batch in batches:
            for (lang, _), texts in batch.groupby(["lang", np.arange(len(batch)) // DOCS_AT_ONCE])["text"]:
                seen_words = Counter(w for t in texts for w in _runs(t))
                if not seen_words:
                    continue
                words, times = list(seen_words), np.array(list(seen_words.values()))
                order = np.argsort([-len(w) for w in words], kind="stable")
                totals = np.zeros(len(vocabulary))
                for _, _, live, piece in _arcs([words[i] for i in order], index):
                    hit = piece >= 0
                    totals += np.bincount(piece[hit], times[order[:live]][hit], len(vocabulary))
                seen = np.flatnonzero(totals)
                yield pd.DataFrame({"lang": lang, "piece": seen, "n": totals[seen].astype("int64")})

    rows = labelled.select("lang", "text").mapInPandas(counted, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    weights = np.full((len(vocabulary) + 1, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        weights[own["piece"], k] += own["n"]
    odds = weights / weights.sum(axis=0)
    odds[-1] = UNKNOWN_LETTER
    return languages, odds


def identify_language(docs: DataFrame, languages: list[str], odds: np.ndarray, vocabulary: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of the probability of all languages) to ``docs``.

    Reads nothing but the whole ``text``. A missing text, one without letters,
    or an empty set of languages gives ``und`` with score 0; equal scores go to
    the language first in order of name. Columns named like the two are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index, known, scores = PieceIndex(vocabulary), {}, np.zeros((0, len(languages)))
        for batch in texts:
            labels, shares = [], []
            for at in range(0, len(batch), DOCS_AT_ONCE):
                words = [_runs(t) if languages else [] for t in batch.iloc[at : at + DOCS_AT_ONCE]]
                if len(known) > REMEMBERED_WORDS:
                    known, scores = {}, scores[:0]
                new = list({w for ws in words for w in ws if w not in known})
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.concatenate([scores, *(word_scores(new[i : i + 5000], index, odds) for i in range(0, len(new), 5000))])
                for ws in words:
                    if not ws:
                        labels.append(UNDETERMINED)
                        shares.append(0.0)
                        continue
                    total = scores[[known[w] for w in ws]].sum(axis=0)
                    best = int(total.argmax())
                    labels.append(languages[best])
                    shares.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pd.DataFrame({"lang_pred": labels, "score": shares})

    # Not declared deterministic, so that Spark runs it once even where the result is also filtered on.
    guess = F.pandas_udf(predicted, "lang_pred string, score double").asNondeterministic()
    return kept.withColumn("_guess", guess("text")).select(*(kept[c] for c in kept.columns), "_guess.lang_pred", "_guess.score")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame, vocabulary: list[str], per_language: int = TRAINING_DOCS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Fit on about ``per_language`` labelled documents of each language, none of them held out.

    Which documents are taken follows from the fingerprint of their text, so a
    language with fewer documents gives all it has.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    rates = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("_rate"))
    place = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_003)) / 1_000_003
    return fit_piece_models(labelled.select("lang", "text", "doc_id").join(F.broadcast(rates), "lang").where(place < F.col("_rate")), vocabulary)


def document_languages(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Predicted language of every document, from models fitted on those not held out."""
    vocabulary = pieces(vocabulary_file or tokenizer_file("piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    languages, odds = fit_on_documents(docs, vocabulary)
    found = identify_language(docs.select("doc_id", "text"), languages, odds, vocabulary)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
