"""Corpus operators against brute force on small tables that hold odd rows."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from matchframe.llm import components, language, mixing, near_duplicates, packing, privacy, quality, repeats, sharding, token_counts, vectors
from matchframe.llm.vocabulary import WORD_START, pieces, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, piece string"
RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdeéß"), RNG.integers(2, 7))) for _ in range(300)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


LONG = prose(30_000, 1)
# Invented texts, addresses and numbers; none belongs to anybody.
TEXTS = [
    None, "", " \n\t ", "one", "ab\x00c 日本 😀 ǅ", prose(120, 2), prose(120, 2), prose(120, 2).replace(" ", "  "), prose(90, 3) + "\n" + prose(120, 2), LONG,
    LONG + " tail", "x" * 3000, "ab" * 900, prose(60, 4) + "\n" + prose(60, 4),
    "mail a.b@c.de.f_x@y.org, ip 1.2.3.4.5.6.7.8 and 999.1.1.1, card 4111 1111 1111 1111 or 4111111111111112, call +1 (555) 010-9999.",
    "+1 555 " * 5 + "a@b " + "1.2.3 " + "0" * 40, "é" * 50 + " né.e@mail.example.com\n+44 20 7946 0958\n10.0.0.255",
]
ROWS = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "clash", "clash") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[5], ROWS[5], (None, prose(80, 9), "en", "s1", 3, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def key(row):
    return tuple((x is None, x) for x in row)


def same(found, expected):
    assert sorted(map(key, found)) == sorted(map(key, expected))


def test_personal_data_spans(docs, nothing):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def spans(text):
        digits = lambda m: re.sub("[^0-9]", "", m)
        rules = [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
        ]
        return [(k, m.start(), m.end()) for k, r, ok in rules for m in re.finditer(r, text or "") if ok(m.group())]

    found = privacy.find_personal_data(docs).select("doc_id", "text", "_base").collect()
    same([(r.doc_id, str([(s.kind, s.start, s.end) for s in r._base])) for r in found], [(r[0], str(spans(r[1]))) for r in ROWS])
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert clean[16] == "é" * 50 + " né<email>\n<phone>\n<ip>"
    assert clean[5] == TEXTS[5] and clean[0] is None
    assert privacy.sanitise(nothing).count() == 0


def test_word_that_only_stands_beside_one_address_is_removed(spark):
    # Made up: the same address beside the same nickname in different texts.
    told = [(i, f"{WORDS[i]} filler common zorblax me@x.org common {WORDS[i + 9]} text", None, None) for i in range(6)]
    rest = [(100 + i, f"common filler text {prose(20, i)}", None, None) for i in range(80)]
    rows = privacy.sanitise(spark.createDataFrame(told + rest, "doc_id long, text string, lang string, source string")).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert all("zorblax" not in texts[i] and "common" in texts[i] for i in range(6))
    assert all(texts[r[0]] == r[1] for r in rest)


def cleaned(spark, texts):
    rows = privacy.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_disclosing_word_goes_wherever_it_stands(spark):
    # Made up: a nickname far from the address, and in a text without it.
    told = [f"common zorblax {prose(40, i)} common me@x.org" for i in range(8)]
    rest = [f"common {prose(20, 50 + i)}" for i in range(200)]
    texts = cleaned(spark, [*told, "common words on zorblax today", *rest])
    assert not any("zorblax" in t for t in texts) and texts[9:] == rest


def test_two_texts_are_enough_evidence_but_one_is_not(spark):
    # Made up: addresses that two texts share, and one that stands in a single text.
    rest = [f"common {prose(20, 50 + i)}" for i in range(200)]
    texts = cleaned(spark, ["common zorblax a@x.org", "text zorblax common a@x.org", "common quibbet b@x.org", *rest])
    assert not any("zorblax" in t for t in texts) and "quibbet" in texts[2] and texts[3:] == rest


def test_words_beside_ever_different_addresses_stay(spark):
    # Made up: rare words at random in texts that each hold an address of their own.
    told = [f"common {' '.join(map(''.join, np.random.default_rng(i).choice(WORDS, (8, 2))))} user{i}@x.org" for i in range(60)]
    texts = cleaned(spark, told + [f"common {prose(20, 50 + i)}" for i in range(200)])
    assert texts[:60] == [t.rsplit(" ", 1)[0] + " <email>" for t in told]


def test_added_spans_are_listed_by_kind_then_start(spark):
    # Made up: a map of words to mark.
    row = spark.sql("SELECT 'b a b a' AS text, map('a', 'term', 'b', 'context') AS told").select(privacy._term_spans(F.col("text"), F.col("told")).alias("s")).first()
    assert [(s.kind, s.start) for s in row.s] == [("context", 0), ("context", 4), ("term", 2), ("term", 6)]


def test_disclosing_words_are_found_by_letter_boundaries(spark):
    # Made up: names at the ends of a text, in brackets, with a hyphen or an apostrophe, and short ones.
    names = ["Zorblax", "李明", "Qu", "Anne-Zoe", "O'Zorb"]
    told = [f"{names[0]} common ({names[1]}) \"{names[2]}\" me@x.org {'common ' * i}{names[3]}, {names[4]}" for i in range(8)]
    rest = [f"common {prose(20, 50 + i)}" for i in range(200)]
    texts = cleaned(spark, told + rest)
    assert not any(n in t for n in names for t in texts) and all("common" in t for t in texts) and texts[8:] == rest


def test_shards_are_contiguous_and_even(docs, nothing):
    sized = docs.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 1L AS size", "piece AS shard_name")
    rows = sharding.balanced_shards(sized, "size", ["size", "doc_id"], 4).collect()
    assert len(rows) == len(ROWS)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    even = sharding.balanced_shards(docs.sparkSession.range(1000).selectExpr("id", "1 + id % 7 AS size"), "size", ["id"], 8).collect()
    sums = Counter()
    for r in even:
        sums[r.shard] += r.size
    assert max(sums.values()) - min(sums.values()) <= 7
    assert [r.shard for r in sorted(even, key=lambda r: r.id)] == sorted(r.shard for r in even)
    assert sharding.balanced_shards(nothing.selectExpr("doc_id", "1L AS size"), "size", ["doc_id"], 4).count() == 0


def test_written_shards_hold_every_document(docs, tmp_path):
    sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    back = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    same([(r.doc_id, r.text) for r in back.collect()], [r[:2] for r in ROWS])


@pytest.mark.parametrize("length", [400, 30])
def test_repeated_strings_are_cut(docs, nothing, length):
    texts = [(t or "").encode() for _, t, *_ in ROWS]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = []
    for (doc_id, *_), t in zip(ROWS, texts, strict=True):
        cut = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                cut[i : i + length] = True
        left = np.frombuffer(t, np.uint8)[~cut].tobytes()
        expected.append((doc_id, len(t), int(cut.sum()), int((np.diff(cut.astype(int), prepend=0) == 1).sum()), hashlib.md5(left).hexdigest()))
    found = repeats.remove_repeats(docs, length).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "md5(kept)")
    same(found.collect(), expected)
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeats_are_identified_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "STRINGS_HELD", 500)
    contexts = [{"bucket": k, "times": 1, "shares": 1 + k % 2, "low": 300 * k, "high": 300 * k + 299} for k in range(20)]
    batch = pd.DataFrame({"print": [1, 2], "bytes": [len(LONG)] * 2, "text": [LONG] * 2, "contexts": [contexts] * 2})
    parts = [part["ids"].str.len().sum() // 8 for part in repeats._identified(iter([batch]), 400)]
    assert sum(parts) == 2 * 20 * 300 and max(parts) < 500 + 300


def test_repeats_do_not_depend_on_stretches(monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH", 1000)
    text = prose(900, 8).encode()
    starts = sorted((int(lo), int(hi)) for b in repeats._buckets([text], 400) for lo, hi in zip(b["low"], b["high"], strict=True))
    assert starts[0][0] == 0 and starts[-1][1] == len(text) - 400
    assert all(b[0] == a[1] + 1 for a, b in zip(starts, starts[1:]))


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 512
    cut = packing.token_pieces(docs, open(path, encoding="utf-8").read(), capacity, with_tokens=True)
    rows = packing.pack_pieces(cut, capacity).collect()
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(doc_id, k, s, str(ids[s : s + capacity]), zlib.crc32(np.array(ids[s : s + capacity], "<u4").tobytes())) for k, s in enumerate(range(0, len(ids), capacity))]
    same([(r.doc_id, r.piece, r.start, str(list(r.token_ids)), r.ids_crc32) for r in rows], expected)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity
    assert packing.pack_pieces(packing.token_pieces(nothing, open(path, encoding="utf-8").read(), capacity), capacity).count() == 0


def test_sum_of_squares_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 2049, 20_000)
    sequence, _ = packing.sum_of_squares(lengths, 2048)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048


def test_token_counts_match_greedy_search(docs, nothing):
    vocabulary = pieces(tokenizer_file("piece_bpe_32k.model"))
    known, longest = set(vocabulary), max(map(len, vocabulary))

    def greedy(word):
        at = n = 0
        while at < len(word):
            size = next((k for k in range(min(longest, len(word) - at), 0, -1) if word[at : at + k] in known), 0)
            n += 1 if size else len(word[at].encode())
            at += size or 1
        return n

    texts = [t[:5000] if t else t for _, t, *_ in ROWS]
    found = token_counts.count_tokens(docs.selectExpr("doc_id", "substring(text, 1, 5000) AS text"), vocabulary).collect()
    same([(r.doc_id, r.n_tokens) for r in found], [(r[0], sum(greedy(WORD_START + w) for w in (t or "").split())) for r, t in zip(ROWS, texts, strict=True)])
    assert token_counts.count_tokens(nothing, vocabulary).count() == 0


def test_automaton_on_overlapping_pieces():
    known = ["a", "ab", "abcde", "bc", "cd", "d", "bcdf"]
    automaton = token_counts.LongestMatch(known)
    assert [automaton.count(w) for w in ("abcdf", "abcd", "abcde", "bcdf", "zz", "")] == [3, 2, 1, 1, 2, 0]


def test_language_of_held_out_documents(spark, nothing):
    # Made-up languages: the same letters in different orders.
    parts = {"en": ["tha", "ing", "on"], "fr": ["eau", "que", "oi"], "de": ["sch", "ung", "ein"]}
    rng = np.random.default_rng(2)
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(n))
    rows = [(i, text(lang, 12), lang) for i, lang in enumerate(["en", "fr", "de"] * 60)] + [(900, None, "en"), (901, "12 -- !", "fr"), (None, "w" * 100, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    vocabulary = pieces(tokenizer_file("piece_bpe_32k.model"))
    languages, odds = language.fit_on_documents(docs, vocabulary)
    found = {r.doc_id: r for r in language.identify_language(docs.selectExpr("*", "'x' AS score"), languages, odds, vocabulary).collect()}
    tested = [r for r in rows[:180] if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert np.mean([found[r[0]].lang_pred == r[2] for r in tested]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_language(nothing, languages, odds, vocabulary).count() == 0
    assert language.fit_on_documents(nothing, vocabulary)[0] == []


def test_word_probability_sums_all_segmentations():
    vocabulary = ["a", "b", "ab", "ba", "aba"]
    odds = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [1e-7]])
    ways = lambda w: 1.0 if not w else sum(odds[i, 0] * ways(w[len(p) :]) for i, p in enumerate(vocabulary) if w.startswith(p))
    words = ["a", "abab", "ba", "ababa"]
    assert np.allclose(language.word_scores(words, language.PieceIndex(vocabulary), odds)[:, 0], [np.log(ways(w)) for w in words])


def test_quality_measures(docs, nothing):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed

    rows = quality.clean_lines(docs).collect()
    same([(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows], [(r[0], *measure(r[1])) for r in ROWS])
    assert {r.doc_id for r in rows if r.kept} >= {5, 8, 9, 10} and not any(r.kept and r.base_failed for r in rows)
    assert quality.clean_lines(nothing).count() == 0


def test_lines_of_menus_and_boilerplate_go(spark):
    text = "\n".join([prose(60, 1), "Home | News | Sport | More", "All rights reserved.", prose(20, 2)])
    row = quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == prose(60, 1) + "\n" + prose(20, 2)


def jaccard_classes(rows):
    def shingled(text):
        words = (text or "").lower().encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, links, label = [shingled(r[1]) for r in rows], [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                label = [label[j] if x == label[i] else x for x in label]
    lowest = {k: min((r[0] for r, x in zip(rows, label, strict=True) if x == k and r[0] is not None), default=None) for k in set(label)}
    return [(r[0], lowest[x], n) for r, x, n in zip(rows, label, links, strict=True)]


@pytest.mark.parametrize("block", [1500, 7])
def test_near_duplicates(spark, nothing, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    edited = []
    for i in range(40):
        words = prose(200, 77).split()
        for k in np.random.default_rng(i).integers(0, 200, i % 6):
            words[k] = f"edit{i}"
        edited.append((100 + i, " ".join(words), None, None, None, None, None))
    rows = ROWS + edited
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = jaccard_classes(rows)
    same(near_duplicates.near_duplicate_classes(docs).drop("node").collect(), expected)
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    worded = [e for e, r in zip(expected, rows, strict=True) if r[1] and r[1].split()]
    assert len(kept) == len({e[1] for e in worded}) + len(rows) - len(worded)
    assert near_duplicates.near_duplicate_classes(nothing).count() == near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("format_string('%03d', id) AS a", "format_string('%03d', id + 1) AS b")
    rows = components.connected_components(chain).collect()
    assert len(rows) == 61 and {r.component for r in rows} == {"000"}


def test_mixture_meets_its_weights(spark, docs, nothing):
    rows = spark.range(4000).selectExpr("id AS doc_id", "CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 < 9 THEN 'mid' ELSE 'small' END AS source", "10 + id % 5 AS tokens")
    mixed = mixing.mix_sources(rows, "tokens", ["doc_id"], most_repeats=3.0, block_tokens=10_000).toPandas()
    assert set(mixed["doc_id"]) == set(range(4000)) and mixed["pass"].max() == 2
    share = mixed.groupby("source")["tokens"].sum() / mixed["tokens"].sum()
    weight = mixed.groupby("source")["weight"].first()
    assert np.allclose(share, weight, atol=0.005)
    by_block = mixed.pivot_table(index="block", columns="source", values="tokens", aggfunc="sum")
    assert (by_block.div(by_block.sum(axis=1), axis=0) - weight).abs().max().max() < 0.02
    whole = Counter(r.doc_id for r in mixing.mix_documents(docs, 2.0).collect())
    assert all(whole[r[0]] >= 1 for r in ROWS)
    assert mixing.mix_documents(nothing).count() == 0


def test_mixture_counts_real_tokens(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    vocabulary = pieces(tokenizer_file("piece_bpe_32k.model"))
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs.where("doc_id IS NOT NULL"), vocabulary).collect()}
    mixed = mixing.document_mixture(spark, str(tmp_path)).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.tokens for r in mixed} == counts
    tokenizer = open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    packed = packing.token_pieces(docs, tokenizer, 10**9).select("doc_id", "length")
    same(docs.select("doc_id", packing.token_counter(tokenizer)("text")).collect(), packed.collect())


def test_exponent_meets_an_entropy(spark):
    shares = np.array([0.7, 0.2, 0.1])
    exponent = mixing.find_exponent(spark.createDataFrame([(float(s),) for s in shares], "share double"), entropy=1.0)
    weights = shares**exponent / (shares**exponent).sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-4


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    data = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype("float32")
    data[500:900] = data[500]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5020, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for query in range(0, 3000, 20):
        scores = data.astype("float64") @ data[query].astype("float64")
        scores[query] = -np.inf
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]))
    assert len(found) == 3000 and hits / 3000 >= 0.9
    assert vectors.nearest_neighbours(table.where("vec_id > 4999"), table, 20).count() == 0
