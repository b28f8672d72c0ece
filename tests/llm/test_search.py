"""Token alignment, ranked search and bit fingerprints against brute force on small tables that hold odd rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from matchframe.llm import alignment, bit_fingerprints, frequent_keys, ranked_search
from matchframe.llm.vocabulary import tokenizer_file

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdeéß日"), RNG.integers(1, 6))) for _ in range(60)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Invented texts; some are odd on purpose.
TEXTS = [None, "", " \n\t ", "one", "<|endoftext|> a <s> b", "ab\x00c 日本 😀 ǅ x y", "  Two  spaces\r\n", " " * 60_000 + "end", "\n" * 60_000, "x" * 30_000,
         prose(5000, 1), prose(80, 2), prose(80, 2), prose(80, 2).upper(), prose(80, 2) + " tail", "a-b_c d.e", "▁mark ▁ here", *(prose(30, s) for s in range(40))]
ROWS = [(i, t, "clash", -1) for i, t in enumerate(TEXTS)] + [(11, TEXTS[11], None, None), (None, TEXTS[12], None, None), (None, None, None, None)]
SCHEMA = "doc_id long, text string, groups string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def same(found, expected):
    order = lambda rows: sorted(rows, key=lambda r: [(x is None, x) for x in r])
    assert order(map(tuple, found)) == order(expected)


def test_alignment_equals_overlaps_found_one_by_one(spark, docs):
    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    with open(ranks, "rb") as a, open(model, "rb") as b:
        first, second = alignment.ByteTokenizer(a.read()), alignment.PieceTokenizer(b.read())
    rows = []
    for doc_id, text, *_ in ROWS:
        a, b = first.ids(" " + text) if text else [], second.ids([text])[0] if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(first.bytes[i] for i in a) != whole or b"".join(second.bytes[i] for i in b) != whole:
            a, b = [], []
        owner = [[k for k, i in enumerate(ids) for _ in tok.bytes[i]] for ids, tok in ((a, first), (b, second))]
        links = sorted(set(zip(*owner, strict=True)))
        cuts = sorted({x for x in range(1, len(whole) + 1) if all(x == len(o) or o[x] != o[x - 1] for o in owner)}) if a else []
        groups = ";".join("|".join(",".join(str(ids[k]) for k in sorted(set(o[i:j]))) for ids, o in zip((a, b), owner, strict=True)) for i, j in zip([0, *cuts], cuts, strict=False))
        rows.append((doc_id, a, b, cuts, links, groups))
    counts = Counter((a[i], b[j]) for _, a, b, _, links, _ in rows for i, j in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = [(doc_id, len(a), len(b), len(cuts), len(links), sum(counts[a[i], b[j]] == best[b[j]] for i, j in links), sum(counts[a[i], b[j]] for i, j in links),
                 hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc_id, a, b, cuts, links, groups in rows]
    assert sum(1 for r in expected if r[1]) > 50

    folder = spark.createDataFrame(ROWS, SCHEMA)
    found = alignment.digested_alignment(folder.repartition(4), ranks, model).collect()
    same(found, expected)
    assert alignment.digested_alignment(folder.limit(0), ranks, model).count() == 0


def test_intervals_with_gaps():
    a, b, i, j = alignment.align(*map(np.array, ([0, 4, 9], [4, 6, 10], [1, 3, 7], [2, 5, 8])))
    assert a.tolist() == [0, 0, 2] and b.tolist() == [0, 0, 1]
    assert list(zip(i.tolist(), j.tolist(), strict=True)) == [(0, 0), (0, 1), (1, 1)]


def test_long_white_space_is_tokenised_like_short():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        tokenizer = alignment.ByteTokenizer(f.read())
    for text in (" " * 60_000 + "end", "a" + "\n" * 60_000 + "b", "a" + " " * 60_000, "x  " + "\t " * 40_000 + "\ny"):
        assert tokenizer.ids(text) == tokenizer.encoding.encode_ordinary(text)


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    items = [(i, t) for i, t in enumerate([prose(30, 3), prose(30, 3), prose(12, 99), "absent zzz", "", None, "one one end", prose(400, 5)])] + [(0, "B c D")]
    counts = [(r[0], Counter(split(r[1]))) for r in ROWS]
    held = [c for _, c in counts if c]
    total = sum(sum(c.values()) for c in held)
    expected = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(t in d for d in held) + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if t in c)
            scored.append((-score, doc_id is None, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(s for s in scored if s[0] < 0)[:20], 1)]
    queries = spark.createDataFrame(items, "item_id int, text string")
    same(ranked_search.search(docs, queries).collect(), expected)
    monkeypatch.setattr(ranked_search, "QUERY_CHARACTERS", 200)
    monkeypatch.setattr(ranked_search, "POSTINGS_AT_ONCE", 100)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    same(ranked_search.search(docs.coalesce(1), queries).collect(), expected)
    assert ranked_search.search(docs.limit(0), queries).count() == 0 == ranked_search.search(docs, queries.limit(0)).count()


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, values):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 4:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return [min((ids[k] for k in range(len(ids)) if root[k] == r and ids[k] is not None), default=None) for r in root]


def test_fingerprint_components_equal_comparing_all(spark, docs):
    values = [slow_fingerprint(r[1]) for r in ROWS]
    ids = [r[0] for r in ROWS]
    expected = [(i, f"{v:016x}", c) for i, v, c in zip(ids, values, components(ids, values), strict=True)]
    same(bit_fingerprints.near_fingerprints(docs).collect(), expected)
    assert bit_fingerprints.near_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [8, 4096])
def test_links_of_crowded_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(bit_fingerprints, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)) for _ in range(240)]
    values = sorted({int(v) for v in base} | {int(base[i % 20]) ^ f for i, f in enumerate(flips)} | {0, 1, 2**64 - 1})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = {r.fingerprint: r.component for r in bit_fingerprints.fingerprint_components(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert [found.get(v, v) for v in signed] == components(signed, values)


def test_masks_leave_any_two_near_values_equal_somewhere():
    for n in (10, 10**8, 10**11):
        masks = bit_fingerprints.block_masks(n)
        for seed in range(200):
            difference = sum(1 << int(b) for b in np.random.default_rng(seed).choice(64, 4, replace=False))
            assert any(not difference & m for m in masks)


def test_join_with_frequent_keys_keeps_all_rows(spark):
    rows = spark.createDataFrame([(i % 7 if i % 2 else 0, i) for i in range(200)], "k int, v int")
    table = rows.groupBy("k").count()
    for most in (1, 3, 1000):
        assert sorted(map(tuple, frequent_keys.join_counted(rows, table, "k", "count", most).collect())) == sorted(map(tuple, rows.join(table, "k").collect()))
