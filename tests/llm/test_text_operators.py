"""Each operator against a brute-force version, an exact round trip or unseen rows, with odd rows among small ones."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeflow.llm import binary_search, bpe, chat, decontaminate, language, near_duplicates, quality, repeats, secrets, toxicity

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu") for b in ("dan", "fer", "gol", "hin", "jup", "lam", "mes", "nor")]
SCHEMA = "doc_id long, text string, source string, score double, label int, kinds string"


def documents(spark, texts, first=1):
    """Texts with ids, repeated and odd rows, and columns whose names the operators use themselves."""
    rows = [(first + i, text, "s", 0.5, 1, "k") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (9001, None, None, None, None, None), (9002, "", "s", None, 1, "k"), (9003, " \n\t ", "s", None, 1, "k")], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_chat_round_trip_over_mixed_layouts(spark):
    # made-up chat turns, some of which imitate the template's control strings
    texts = ["a<|im_end|>b", "<\\|x", "<<\\\\||", "ends with <", "é😀\n\n", "<|im_start|>assistant\nhi<|im_end|>\n"]
    rows = [("conversations", f'{{"conversations": [{{"from": "human", "value": {_json(t)}}}, {{"from": "gpt", "value": {_json(t)}}}]}}', t) for t in texts]
    rows += [("prompt", f'{{"completion": {_json(t)}, "prompt": {_json(t)}}}', t) for t in texts]
    records = spark.createDataFrame(rows, "expected string, json string, t string").withColumn("record", F.parse_json("json"))
    out = chat.format_chats(records).withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn(
        "loss", chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))).collect()
    for row in out:
        assert row.layout == row.expected and row.loss == row.t
        assert [tuple(t) for t in row.turns] == [("user", row.t), ("assistant", row.t)]


def _json(text):
    import json
    return json.dumps(text)


def test_chat_unknown_and_missing_records(spark):
    records = spark.createDataFrame([('{"messages": []}',), ('{"other": 1}',), (None,)], "json string").withColumn("record", F.parse_json("json"))
    found = {r.json: (r.layout, r.formatted) for r in chat.format_chats(records).collect()}
    assert found == {'{"messages": []}': ("messages", ""), '{"other": 1}': (None, None), None: (None, None)}


def test_secret_places(spark):
    # made-up credentials
    texts = ["token: token: abcdefg", "é😀 Password='hunter22' x", "AKIA" + "B" * 15 + " AKIA" + "C" * 16, "ab" * 12 + "g" + "1" * 23, "secret=abcde"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found[1] == [] and found[5] == [] and found[9001] == found[9002] == []
    assert found[2] == [("assign", 3, 21)]
    assert found[3] == [("access", 20, 40)]
    assert found[4] == [("hex", 0, 24)]


def test_redaction_covers_overlapping_secrets(spark):
    # made-up credentials
    found = secrets.find_secrets(documents(spark, ["a token=" + "0f" * 14 + " b", None]))
    texts = {r.doc_id: r.text for r in found.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("text")).collect()}
    assert texts[1] == "a [secret] b" and texts[2] is None


def test_rules_without_sure_trigrams_search_everywhere():
    assert secrets.trigram_query("[0-9a-f]{24,}") is None and secrets.trigram_query("ab|token") is None
    assert secrets.trigram_query("AK?IA9") == [frozenset({"aia", "ia9"}), frozenset({"aki", "kia", "ia9"})] or len(secrets.trigram_query("AK?IA9")) == 2


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(3)
    texts = ["", "I'LL don't", "ΑΣ ΟΔΟΣ", "a<|endoftext|>B<|startoftext|>", "é x\x1cy\x85z", "a" * 700 + "!" * 700, "3.14 ½ ²"]
    texts += ["".join(rng.choice("abcdeio .,") for _ in range(80)) for _ in range(200)]
    encoded = bpe.encode_documents(documents(spark, texts), path)
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    back = {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()}
    for i, text in enumerate(texts, 1):
        assert ids[i] == library.encode(text, add_special_tokens=False).ids
        assert back[i] == library.decode(ids[i], skip_special_tokens=False)
    assert ids[9001] == ids[9002] == []


def test_every_character_is_encoded_as_by_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    texts = [" ".join(f"a{chr(c)}b {chr(c)}" for c in range(first, first + 64)) for first in range(0, 0x110000, 64) if not 0xD800 <= first < 0xE000]
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [text for text, own, other in zip(texts, encoder.encode(texts), library) if own.tolist() != other.ids] == []


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_against_every_string(spark, keep_first):
    rng = random.Random(4)
    passage = prose(rng, 12)
    texts = [prose(rng, 9) + passage + prose(rng, 9) for _ in range(5)] + ["ab" * 90, passage, passage[7:60] + "é" + passage[:50], prose(rng, 60)]
    least, seen, count = 40, set(), {}
    raw = [t.encode() for t in texts]
    for text in raw:
        for i in range(len(text) - least + 1):
            count[text[i : i + least]] = count.get(text[i : i + least], 0) + 1
    order = sorted(range(len(raw)), key=lambda i: i)
    frame = documents(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").alias("row"))
    places = {r.row: {p.at + k for p in r.places for k in range(p.strings)} for r in repeats.find_repeats(frame, least, keep_first).collect()}
    for i in order:
        expected = set()
        for at in range(len(raw[i]) - least + 1):
            string = raw[i][at : at + least]
            if count[string] > 1 and (not keep_first or string in seen):
                expected.add(at)
            seen.add(string)
        assert places.get(i + 1, set()) == expected


def test_common_phrases_are_no_pieces(spark):
    rng = random.Random(5)
    phrase, passage = " sent to all our guests today ", prose(rng, 70)[:410]
    texts = [phrase.join(prose(rng, 12) for _ in range(9)) for _ in range(12)]
    found = []
    for text in texts:
        part = np.frombuffer(text.encode(), np.uint8)
        found.append(set(repeats.stretches(part, np.array([0, len(part)]), 400)[3].tolist()))
    assert all(found) and len(set.union(*found)) == sum(map(len, found))

    texts[0], texts[1] = texts[0] + passage + "1", "2" + passage + texts[1]
    starts = {0: len(texts[0]) - 411, 1: 1}
    frame = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    places = {r.row: {p.at + k for p in r.places for k in range(p.strings)} for r in repeats.find_repeats(frame, 400, keep_first=False).collect()}
    assert places == {row: set(range(at, at + 11)) for row, at in starts.items()}


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(8)
    base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(80)]
    texts = [" ".join(rng.choice(WORDS) + "x" if rng.random() < p else w for w in base) for p in (0, 0, 0.02, 0.03, 0.05, 0.05, 0.08, 0.1, 0.15, 0.2, 0.3) for _ in range(4)]
    texts += [prose(rng, 50) for _ in range(20)] + ["one", "ONE", "one two", "two one"]
    sets = {}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"\S+", text.lower())
        sets[i] = set(zip(words, words[1:])) or {tuple(words)}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents(spark, texts), width=2).collect()}
    assert {i: found[i] for i in sets} == {i: (len(sets[i]), component[i]) for i in sets}
    assert found[9001] == (0, 9001) and found[9003] == (0, 9003)


def test_near_duplicates_among_very_short_texts(spark):
    texts = [" ".join(f"w{pair}n{i}" for i in range(n)) for pair in range(1000) for n in (5, 6)]  # 4 and 5 word pairs, 4 of them shared
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts), width=2).collect()}
    assert [i for i in range(1, 2001, 2) if (found[i], found[i + 1]) != (i, i)] == []


def test_near_copies_with_repeated_ids(spark):
    rng = random.Random(12)
    text, other = prose(rng, 60), prose(rng, 60)
    rows = [(1, text), (2, text + " more"), (2, other), (2, other), (None, text)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, text), (2, other), (None, text)], key=str)


def test_leaks_in_any_order(spark):
    rng = random.Random(7)
    item = [f"w{i}" for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "once")], "item_id long, text string")
    texts = [prose(rng, 20) + " " + " ".join(item[15:]) + " x " + " ".join(item[:15]).upper(), " ".join(item[:10]), prose(rng, 40), "too short", "Not TOO short, too", "a " + " ".join(item) + " once too short"]
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found) == [
        (1, 1, 1.0, 2), (4, 3, 1.0, 1), (6, 1, 1.0, 1), (6, 3, 1.0, 1), (6, 4, 1.0, 1)]


def tile_slowly(text, test, least):
    """Greedy string tiling by comparing all places with each other."""
    free_text, free_test, tiles = [word != 0 for word in text], [True] * len(test), []
    while True:
        found = []
        for j in range(len(test)):
            for i in range(len(text)):
                n = 0
                while i + n < len(text) and j + n < len(test) and text[i + n] == test[j + n] and free_text[i + n] and free_test[j + n]:
                    n += 1
                found.append((n, j, i))
        longest = max(n for n, _, _ in found)
        if longest < least:
            return tiles
        for n, j, i in found:
            if n == longest and all(free_text[i : i + n]) and all(free_test[j : j + n]):
                tiles.append((i, j, n))
                free_text[i : i + n] = free_test[j : j + n] = [False] * n


def test_tiles_against_all_places():
    rng = random.Random(11)
    for _ in range(300):
        text, test = ([rng.randint(first, 3) for _ in range(rng.randint(1, most))] for first, most in ((0, 30), (1, 14)))
        least = rng.randint(1, 4)
        assert decontaminate.tile(np.array(text, np.uint64), np.array(test, np.uint64), least) == tile_slowly(text, test, least)


def test_leaks_against_tiling_of_all_pairs(spark):
    rng = random.Random(17)
    items = [prose(rng, n) for n in (1, 3, 5, 9, 20, 37, 60) for _ in range(3)] + ["ba " * 30, WORDS[0] + " " + " ".join(WORDS[:20])]
    texts = []
    for item in items * 4:
        words = item.split()
        cut = sorted(rng.randrange(len(words) + 1) for _ in range(2))
        texts.append(" ".join([prose(rng, 5), *words[cut[1]:], prose(rng, 1), *words[: cut[0]], " ".join(WORDS[:7]), "ba " * rng.choice([0, 40])]))
    found = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    number = {word: i + 1 for i, word in enumerate({w for text in [*texts, *items] for w in text.split()})}
    expected = set()
    for doc_id, text in enumerate(texts, 1):
        for item_id, item in enumerate(items):
            words, test = ([number[w] for w in t.split()] for t in (text, item))
            if sum(n for _, _, n in tile_slowly(words, test, min(decontaminate.RUN, len(test)))) >= 0.5 * len(test):
                expected.add((doc_id, item_id))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


@pytest.mark.parametrize("batch", [50, 10_000])
def test_nearest_vectors_against_all_distances(spark, batch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(240, 32)).astype(np.float32)
    vectors[40:60] = vectors[40]
    vectors[61:80] += 4 * vectors[60]
    odd = [(None, [1.0] * 32), (500, None), (501, []), (502, [1.0] * 5)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = binary_search.encode(units, binary_search.directions(32))
    found = {}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        for r in binary_search.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=5, candidates=30).collect():
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.distance))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for q in range(0, 240, 20):
        distance, cosine = np.bitwise_count(codes ^ codes[q]).sum(1), (units @ units[q]).round(5)
        nearest = sorted((int(distance[i]), i) for i in range(240) if i != q)[:30]
        best = sorted((-cosine[i], i, d) for d, i in nearest)[:5]
        assert [cosine[i] for _, i, _ in sorted(found[q])] == [-c for c, _, _ in best]
        assert {(i, d) for _, i, d in found[q]} <= {(i, d) for d, i in nearest}


def test_nearest_vectors_find_the_true_neighbours(spark):
    vectors = np.random.default_rng(8).normal(size=(3000, 48)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    hits = 0
    for r in binary_search.nearest_vectors(frame, frame.where("vec_id % 100 = 0")).collect():
        hits += r.vec_id in np.argsort(-(vectors @ vectors[r.query_id]))[:11]
    assert hits >= 0.9 * 300


def test_nearest_vectors_of_a_query_outside_a_small_table(spark):
    rows = [(1, [1.0] * 32), (2, [1.0] * 31 + [-1.0]), (3, ([1.0] * 10 + [-1.0] * 6) * 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(1, [1.0] * 32), (9, [1.0] * 32), (9, [1.0] * 32)], frame.schema)
    found = sorted((r.query_id, r.rank, r.vec_id) for r in binary_search.nearest_vectors(frame, queries, k=5).collect())
    assert found == [(1, 1, 2), (1, 2, 3), (9, 1, 1), (9, 2, 2), (9, 3, 3)]


def test_quality_of_unseen_texts(spark):
    rng = random.Random(5)
    good = [prose(rng, 60) for _ in range(60)]
    poor = [" ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for _ in range(30)] + [" ".join(rng.choice(WORDS) for _ in range(3) for _ in "x") * 1 + " spam" * 50 for _ in range(30)]
    frame = documents(spark, [*good, *poor])
    labels = spark.createDataFrame([(i, int(i <= 60)) for i in range(1, 121) if i % 3] + [(None, 1), (7777, 0), (5, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.score_quality(frame, quality.train_quality(frame, labels)).collect()}
    assert all((scores[i] > 0.5) == (i <= 60) for i in range(3, 121, 3)) and 0 <= scores[9001] <= 1


def test_quality_with_labels_of_one_kind(spark):
    frame = documents(spark, ["a text", "another one"])
    for label, expected in ((0, False), (1, True)):
        model = quality.train_quality(frame, spark.createDataFrame([(1, label), (2, label)], "doc_id long, label int"))
        assert {r.score > 0.5 for r in quality.score_quality(frame, model).collect()} == {expected}
        assert quality.keep_good(frame, model).isEmpty() != expected


def test_toxicity_of_unseen_and_misspelt_words(spark):
    rng = random.Random(9)
    texts = [prose(rng, 40) for _ in range(200)]
    for i in range(0, 200, 2):  # an invented insult in three forms
        texts[i] += " " + rng.choice(["grumblewort", "grumbleworts", "grumblewortig"]) + " " + prose(rng, 5)
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 2 == 0)) for i in range(150)], "doc_id long, label int")
    model = toxicity.train_toxicity(frame, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert np.mean([(scores[i + 1] >= 0.5) == (i % 2 == 0) for i in range(150, 200)]) >= 0.95
    unseen = documents(spark, [prose(rng, 20) + " grumblewrort", prose(rng, 20)])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(unseen, model).collect()}
    assert scores[1] > scores[2] and scores[9001] < 0.5


def test_languages_of_unseen_texts(spark):
    rng = random.Random(10)
    own = {"de": "ein der und schen keit ung", "en": "the and tion ing of ble", "fr": "le les eau tion que eux", "es": "el los ado que cion mente"}
    rows = [(k, " ".join(rng.choice(own[lang].split()) + rng.choice(["", "a", "er"]) for _ in range(20)), lang) for k, lang in enumerate(sorted(own) * 40)]
    frame = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", None), (None, "the", None)], "doc_id long, text string, lang string")
    model = language.train_languages(frame.where("doc_id < 100 OR doc_id >= 900"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(frame, model).collect()}
    assert all(found[k] == lang for k, _, lang in rows if k >= 100) and found[900] == found[901] == "und"


def test_empty_tables(spark):
    empty = documents(spark, []).where("false")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert near_duplicates.near_duplicates(empty).isEmpty() and repeats.remove_repeats(empty).isEmpty() and secrets.find_secrets(empty).isEmpty()
    assert bpe.encode_documents(empty).isEmpty() and quality.score_quality(empty, quality.train_quality(empty, labels)).isEmpty()
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, labels)).isEmpty()
    no_lang = empty.withColumn("lang", F.lit(None).cast("string"))
    assert language.identify_languages(documents(spark, ["a"]), language.train_languages(no_lang)).where("lang_pred != 'und'").isEmpty()
    assert decontaminate.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert binary_search.nearest_vectors(vectors, vectors).isEmpty()
