"""Finds and removes personal data and the words that give it away, as column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.sources.storage import materialize

#: Patterns by kind. Possessive repeats and the look-behinds keep long texts linear; they match the same strings.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word: letters (with their marks), joined by single hyphens or apostrophes.
TERM = r"\p{L}[\p{L}\p{M}]*+(?:['\u2019-]\p{L}[\p{L}\p{M}]*+)*+"
#: Share of a value's information that a word may give away: above the first it is generalised, above the second removed.
GENERALISE_ABOVE, REMOVE_ABOVE = 0.75, 0.9

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def pattern_spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """All ``valid`` matches, leftmost first and not overlapping, with offsets in characters (end exclusive)."""
    steps = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        found = F.when(x["value"].isNotNull() & valid(x["value"]), F.concat(done["found"], F.array(span)).cast(_SPANS)).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(steps, start, step, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _luhn(digits: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    return sum(F.substring(doubled if i % 2 else padded, i, 1).cast("int") for i in range(1, 21)) % 10 == 0


def identifier_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, payment cards and phone numbers in ``text``."""
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    small = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    checks = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: value.rlike(rf"^{small}(?:\.{small}){{3}}$".replace("0*+", "0*")),
        "card": lambda value: F.length(digits(value)).between(13, 19) & _luhn(F.right(digits(value), F.lit(20))),
        "phone": lambda value: F.length(digits(value)).between(9, 15),
    }
    return F.concat(*(pattern_spans(text, kind, pattern, checks[kind]) for kind, pattern in PATTERNS.items()))


def _term_spans(text: Column, told: Column) -> Column:
    """Every place in ``text`` of the words in the map ``told`` (lower-case word to span kind), by kind, then start."""
    steps = F.arrays_zip(F.split(text, TERM).alias("gap"), F.regexp_extract_all(text, F.lit(TERM), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["value"]), F.lit(0))
        kind = F.element_at(told, F.lower(x["value"]))
        span = F.struct(kind.alias("kind"), begin.alias("start"), end.alias("end"), F.lower(x["value"]).alias("value"))
        found = F.when(kind.isNotNull(), F.concat(done["found"], F.array(span)).cast(_SPANS)).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(told.isNotNull(), F.array_sort(F.aggregate(steps, start, step, lambda done: done["found"]))).otherwise(F.array().cast(_SPANS))


def rated_pairs(texts: DataFrame) -> DataFrame:
    """How much each word gives away of each protected value it keeps company with: ``value``, ``term``, ``disclosure``.

    ``texts`` has a row for each different text: ``_text``, its ``_values`` and
    its ``_terms``, both distinct. A word's share of a value is their pointwise
    mutual information divided by the value's own information: 1 means that the
    word occurs nowhere else. Every word of a text stands beside that text's
    values, so one text proves nothing: the first they share isn't counted as
    evidence. Values and words of a single text therefore give no pairs, and pairs
    that cannot exceed ``GENERALISE_ABOVE`` are left out.
    """
    size = F.broadcast(texts.agg(F.count("*").alias("n")))
    words = texts.select((F.size("_values") > 0).cast("long").alias("has"), F.explode("_terms").alias("term"))
    of_term = words.groupBy("term").agg(F.count("*").alias("of_term"), F.sum("has").alias("told")).where("told > 1").drop("told")
    holding = texts.where(F.size("_values") > 0)
    values = holding.select("_text", F.explode("_values").alias("value"))
    of_value = values.groupBy("value").agg(F.count("*").alias("of_value")).crossJoin(size).where("of_value > 1 AND of_value < n")
    most = (F.col("of_value") - 1) * F.pow(F.col("n") / F.col("of_value"), F.lit(1 - GENERALISE_ABOVE)) + 1
    held = values.join(of_value.withColumn("most", most), "value")
    beside = holding.select("_text", F.explode("_terms").alias("term")).join(of_term, "term")
    pairs = beside.join(held, (beside["_text"] == held["_text"]) & (F.col("of_term") <= F.col("most")))
    both = pairs.groupBy("value", "term", "of_value", "of_term", "n").agg(F.count("*").alias("both")).where("both > 1")
    share = F.log((F.col("both") - 1) * F.col("n") / (F.col("of_value") * F.col("of_term"))) / F.log(F.col("n") / F.col("of_value"))
    return both.select("value", "term", share.alias("disclosure"))


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """Words that give away a protected value: ``term`` and the span ``kind`` that says what to do with it anywhere."""
    worst = rated_pairs(texts).groupBy("term").agg(F.max("disclosure").alias("most"))
    kind = F.when(F.col("most") > REMOVE_ABOVE, "term").when(F.col("most") > GENERALISE_ABOVE, "context")
    return worst.select("term", kind.alias("kind")).where("kind IS NOT NULL")


def different_texts(base: DataFrame) -> DataFrame:
    """A row for each different text, with its protected values and its words outside them."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("_masked"), F.lit(TERM), F.lit(0)))
    values = F.array_distinct(F.transform("_base", lambda s: s["value"]))
    rows = materialize(base.where("text IS NOT NULL").select(
        F.monotonically_increasing_id().alias("_text"), "_print", "_bytes", values.alias("_values"), words.alias("_terms")
    ))
    copied = materialize(rows.groupBy("_print", "_bytes").agg(F.min("_text").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    return rows.join(copied, ["_print", "_bytes"], "left").where("_first IS NULL OR _first = _text").drop("_first")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``_base`` (identifier spans) and ``_spans`` (those and the disclosing words) to ``docs``.

    A disclosing word is marked wherever it occurs, also in texts without the
    value. A missing text has no spans. Equal texts get equal spans.
    """
    keyed = docs.withColumns({"_print": F.xxhash64("text"), "_bytes": F.octet_length("text")})
    base = keyed.select("*", F.inline(F.array(F.struct(identifier_spans(F.coalesce("text", F.lit(""))).alias("_base")))))
    masked = _replaced(F.col("text"), F.col("_base"), lambda s, at: F.repeat(F.lit("0"), s["end"] - F.greatest(s["start"], at)))
    texts = different_texts(base.withColumn("_masked", masked))
    terms = materialize(disclosing_terms(texts))
    marked = texts.select("_print", "_bytes", F.explode("_terms").alias("term")).join(terms, "term")
    told = materialize(marked.groupBy("_print", "_bytes").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("_told")))
    spans = F.concat("_base", _term_spans(masked, F.col("_told")))
    return base.join(told, ["_print", "_bytes"], "left").select(*docs.columns, "_base", spans.alias("_spans"))


def _replaced(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``label(span, end of the span before)`` in place of every span."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        inside = s["end"] <= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(inside, done["out"]).otherwise(F.concat(done["out"], before, label(s, done["at"]))).alias("out"))

    cleaned = F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced: identifiers by their kind, words by ``<word>`` or nothing."""
    tag = {"email": "<email>", "ip": "<ip>", "card": "<card>", "phone": "<phone>", "context": "<word>", "term": ""}
    return _replaced(text, spans, lambda s, at: F.coalesce(*(F.when(s["kind"] == kind, F.lit(t)) for kind, t in tag.items())))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words taken out of ``text``; other columns stay."""
    found = find_personal_data(docs)
    return found.withColumn("text", redact(F.col("text"), F.col("_spans"))).select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(places("_base"), 256).alias("base_sha256"), places("_spans").alias("spans"))
