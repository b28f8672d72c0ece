"""Line-first quality rules, as column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
#: Phrases of legal and website boilerplate, in lower case.
BOILERPLATE = (
    "all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy|cookie"
    "|javascript|lorem ipsum|sign up|log in|click here|read more|copyright"
)
#: A document is rejected when its failing lines hold more than this share of its word characters.
MOST_LOST = 0.5


def _fence(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions may use many times but Spark computes once."""
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: has a sentence end, no menu, no shouting, no boilerplate."""
    ends = line.rlike(r"""[.!?:;,…»”"')\]][\x20\x09-\x0D]*$|[.!?]\x20+\p{L}""")
    menu = line.rlike(r"([|»>•].*){3}")
    noise = line.rlike(r"([#*$%&<>]{3}.*){3}")
    shouting = (F.upper(line) == line) & line.rlike(r"(\p{L}+[^\p{L}]+){4}")
    return ends & ~menu & ~noise & ~shouting & ~F.lower(line).rlike(BOILERPLATE)


def clean_lines(docs: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """Measure each document, clean it line by line, then judge what is left.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words inside a three-word window that the text holds
    twice or more), ``base_failed`` (under 50 words, or over half of them
    repeated), ``clean_text`` (the lines that pass) and ``kept``. Lines without
    a word neither pass nor fail. A missing text counts as empty and is not
    kept. Columns of these names are replaced, all others stay.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept")
    rows = docs.drop(*names)
    text = F.coalesce(rows["text"], F.lit(""))
    split = _fence(rows, _words=F.array_remove(F.split(text, BLANKS), ""), _lines=F.split(text, "\n"))
    windows = F.expr(
        "CASE WHEN size(_words) < 3 THEN array() ELSE transform(sequence(0, size(_words) - 3),"
        " i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"
    )
    lines = F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = _fence(split, _windows=windows, _full=lines)
    repeats = F.expr(
        "CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN array()"
        " ELSE sort_array(transform(_windows, (w, i) -> struct(w, i))) END"
    )
    ranked = _fence(hashed, _ranked=repeats, _good=F.filter("_full", line_passes))
    hits = F.expr(
        "CASE WHEN size(_ranked) = 0 THEN array() ELSE sort_array(transform(filter(sequence(0, size(_ranked) - 1),"
        " k -> _ranked[k].w <=> get(_ranked, k - 1).w OR _ranked[k].w <=> get(_ranked, k + 1).w), k -> _ranked[k].i)) END"
    )
    covered = F.expr(
        "aggregate(_hits, named_struct('n', 0, 'last', -3), (a, p) -> named_struct('n', a.n + least(3, p - a.last), 'last', p), a -> a.n)"
    )

    def letters(parts: str) -> Column:
        return F.length(F.regexp_replace(F.array_join(parts, ""), BLANKS, ""))

    measured = _fence(
        _fence(ranked, _hits=hits),
        n_words=F.size("_words").cast("long"),
        word_chars=F.length(F.array_join("_words", "")).cast("long"),
        n_symbols=F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        n_dup_lines=(F.size("_full") - F.size(F.array_distinct("_full"))).cast("long"),
        n_repeat_words=covered.cast("long"),
    ).withColumn("n_symbols", F.coalesce("n_symbols", F.lit(0)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumns({
        "base_failed": failed,
        "clean_text": F.array_join("_good", "\n"),
        "kept": ~failed & (letters("_good") >= (1 - most_lost) * F.col("word_chars")),
    })
    return judged.select(*rows.columns, *names)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    judged = clean_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return judged.drop("text", "clean_text")
