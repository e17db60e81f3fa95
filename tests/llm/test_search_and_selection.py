"""License scans, ranked search and importance resampling against direct computations on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import importance, licenses, ranked_search
from lodgeflow.llm.terms import term_hashes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
SCHEMA = "doc_id long, text string, score double, rank int, n string"


def terms(text):
    return [word.translate(LOWER) for word in TERM.findall(text or "")]


def documents(spark, texts):
    """Texts with ids, and odd rows; further columns have names that the operators use themselves."""
    odd = [(9001, None), (9002, ""), (9003, " -\n. "), (1, texts[0]), (9005, "É" + "x" * 200 + " é " + "x" * 200)]
    return spark.createDataFrame([(i, text, None, 1, "n") for i, text in [*enumerate(texts, 1), *odd]], SCHEMA)


def prose(rng, words, n):
    return "".join(rng.choice(words) + rng.choice([" ", " ", ", ", "-", "\n"]) for _ in range(n))


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def as_pattern(wording):
    """A template as a regular expression over words that are each followed by a space."""
    out = []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", wording):
        out.append({"[": "(?:", "]": ")?"}.get(part) or (rf"(?:\S+ ){{0,{part[1:-1]}}}" if part[0] == "{" else "".join(w + " " for w in terms(part))))
    return re.compile("".join(out))


@pytest.mark.parametrize("wording", ["a b", "a [b c] d", "a {2} b [c]", "a [b [c] d] {1} a", "a [b] [c] [d]", "a b {3} c [a {1} b]"])
def test_templates_match_as_regular_expressions_do(wording):
    rng, automaton = random.Random(wording), licenses.compile_template(licenses.Template("x", wording))
    pattern = as_pattern(wording)
    for _ in range(400):
        words = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
        hashes, _ = term_hashes(pa.array([" ".join(words)]))
        expected = {}
        for start in range(len(words)):
            ends = [end for end in range(start + 1, len(words) + 1) if pattern.fullmatch("".join(w + " " for w in words[start:end]))]
            if ends:
                expected[start] = max(ends) - start
        assert dict(licenses.find_places(hashes, automaton)) == expected


def test_templates_that_cannot_be_compiled():
    for wording in ("[a] b", "{2} b", "a [b", "a b]", ""):
        with pytest.raises(ValueError):
            licenses.compile_template(licenses.Template("x", wording))


def test_license_texts_need_their_mandatory_words(spark):
    full = next(t.wording for t in licenses.NOTICES if t.label == "mit")
    plain = full.replace("[(including the next paragraph)]", "").replace("{12}", "the authors or copyright holders")
    texts = ["x " + plain, plain.replace("free of charge", "for a fee"), "Under the MIT-License, under the mit license", "Apache License,", "version 2",
             "licensed under the GNU General Public License, version 3."]
    found = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts[1:] + texts[:1])).collect()}
    places = lambda i: [(p.label, p.phrase, p.start) for p in found[i].licenses]
    assert places(6) == [("mit", False, 1)] and 0.99 < found[6].covered < 1 and places(1) == []
    assert places(2) == [("mit", True, 0), ("mit", True, 4)] and found[2].covered == 1
    assert places(3) == places(4) == [] and places(5) == [("gpl-3", False, 0)]  # words of two texts never match together
    assert (found[9001].n_words, found[9001].licenses, found[9001].covered) == (0, [], 0)


@pytest.mark.parametrize("batch", [7, 10_000])
def test_ranked_search_against_all_scores(spark, batch):
    rng = random.Random(12)
    words = [a + b for a in "bdfgk" for b in ("a", "e", "io", "é", "7")]
    texts = [prose(rng, words[: rng.choice([5, 15, 25])], rng.choice([3, 20, 80])) for _ in range(150)] + ["ba be"] * 30
    frame = documents(spark, texts)
    items = [(1, "BA be ba"), (2, prose(rng, words, 30)), (3, "absent"), (4, None), (5, ""), (2, "gio"), (6, "ké"), (6, "ké")]
    counts = [(r.doc_id, Counter(terms(r.text))) for r in frame.collect()]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    expected = []
    for item, text in set(items):
        scored = []
        for doc_id, own in counts:
            norm = 75 + 25 * sum(own.values()) * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * sum(t in c for _, c in counts) + 1))) * (
                10**9 * own[t] // (1000 * own[t] + 12 * norm)) for t in terms(text) if t in own)
            scored += [(-score, doc_id)] if score > 0 else []
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:20], 1)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = ranked_search.ranked_search(frame, spark.createDataFrame(items, "item_id int, text string"))
        assert rows_of(found) == sorted(expected, key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_queries_in_several_blocks_are_ranked_alike(spark, monkeypatch):
    rng = random.Random(3)
    frame = documents(spark, [prose(rng, ["ba", "be", "bi", "bo"], 12) for _ in range(40)])
    queries = spark.createDataFrame([(i, prose(rng, ["ba", "be", "bi", "bo"], 5)) for i in range(9)], "item_id int, text string")
    whole = rows_of(ranked_search.ranked_search(frame, queries, k=3))
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)
    assert rows_of(ranked_search.ranked_search(frame, queries, k=3)) == whole


def test_resampling_against_direct_sums(spark):
    rng = random.Random(13)
    words = ["ba", "be", "bi", "bo", "É", "q" * 70, "7up"]
    texts = [prose(rng, words[: rng.choice([3, 7])], rng.choice([2, 19, 20, 21, 300])) for _ in range(200)]
    target = spark.createDataFrame([(1, prose(rng, words[:2], 90)), (2, None)], "item_id int, text string")

    def buckets(text):
        own = terms(text)
        return [zlib.crc32(f.encode()) % importance.BUCKETS for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    frame = documents(spark, texts)
    docs = [(r.doc_id, buckets(r.text), len(terms(r.text))) for r in frame.collect()]
    corpus, wanted = Counter(b for _, own, _ in docs for b in own), Counter(b for r in target.collect() for b in buckets(r.text))
    n_corpus, n_wanted = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, own, n_words in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (n_corpus + 10000) / ((corpus[b] + 1) * (n_wanted + 10000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        draw = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None, n_words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * 25 // 100], 1):
        row[4] = rank
    assert rows_of(importance.resample(frame, target)) == sorted((tuple(r[:5]) for r in rows), key=repr)


def test_bit_planes_sum_negative_gains_exactly():
    rng = np.random.default_rng(1)
    counts, gains = rng.integers(0, 1000, (5, 333)), rng.integers(-20_000, 20_000, 333)
    assert (importance.sliced_sums(counts, importance.planes(gains, 16)) == counts @ gains).all()


def test_no_documents_and_no_queries(spark):
    frame = documents(spark, ["a"])
    empty, items = frame.where("false"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert licenses.find_licenses(empty).isEmpty()
    assert ranked_search.ranked_search(empty, items).isEmpty() and ranked_search.ranked_search(frame, items.where("false")).isEmpty()
    assert importance.resample(empty, items).isEmpty()
    assert importance.resample(frame, items.where("false")).where(F.col("rank").isNotNull()).isEmpty()
