"""Byte-pair encoding by speculation: propose tokens greedily, verify them in bulk, merge exactly only where that fails.

Merging a word pair by pair is slow, while taking the longest known token at each place is fast and mostly gives the same
tokens.  It does so exactly if every two neighbours are compatible, that is if merging their joined characters gives just
these two tokens again.  Neighbours recur, so a batch of words needs few new compatibility tests.

The vocabulary file is one for the tokenizers library with a word-end suffix and no decoder: text is put in NFC and lower
case, split into words, digits and runs of symbols, and white space is dropped.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from lodgeflow.session import ship_package

CACHE = 300_000  # runs of text a task remembers; beyond that it starts over

LONG_WORD = 300  # symbols

# Letters and digits of newer Unicode versions than 16, by which the vocabulary's library sorts characters; to it they are symbols
NEWER_LETTERS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
    10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
NEWER_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
# Capitals of Unicode 16 and 17, whose small letters str.lower() may not know
NEWER_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
                  **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}


def _known(category: str, newer: str) -> str:
    ranges = "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in newer.split())
    return rf"[\p{{{category}}}--[{ranges}]]"


def _pieces(letter: str, digit: str) -> regex.Pattern:
    return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|{letter}+|{digit}|[^\p{{White_Space}}{letter}{digit}]+")


_PIECES, _RARE_PIECES = _pieces(r"\p{L}", r"\p{N}"), _pieces(_known("L", NEWER_LETTERS), _known("N", NEWER_DIGITS))
_RARE = "\u0558"  # the first character for which the versions differ


def split_words(chunk: str) -> list[str]:
    """The words, digits and runs of symbols of a text without white space."""
    if chunk.isascii() or max(chunk) < _RARE:
        return _PIECES.findall(chunk)
    return _RARE_PIECES.findall(chunk.translate(NEWER_CAPITALS))


_SPACES = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")  # white space to str.split(), but symbols here


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts with one vocabulary file; give it the file's content."""

    def __init__(self, content: str):
        described = json.loads(content)
        model = described["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(model["merges"])}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, "", object)
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # by the first four letters, the length of the longest token that starts so
        for token in self.ids:
            if not token.endswith(self.end):
                self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 0))
        self.letters = _byte_letters()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.compatible: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[str]) -> list[int]:
        """Exact encoding of one word: again and again merge the leftmost pair of the lowest rank."""
        if len(symbols) > LONG_WORD:
            return self._merge_long(symbols)
        parts, rank, never = list(symbols), self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return [self.ids[part] for part in parts]

    def _merge_long(self, symbols: list[str]) -> list[int]:
        """The same with a queue of pairs, whose time hardly grows faster than the word."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        parts: list[str | None] = list(symbols)
        queue = [(self.ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = pair[0] + pair[1], None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (new := (parts[left], parts[right])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[new], left, new))
        return [self.ids[p] for p in parts if p is not None]

    def propose(self, letters: str) -> list[int]:
        """The longest known token at each place; the last one has to carry the word-end suffix."""
        found, at, size = [], 0, len(letters)
        while at < size:
            if size - at <= self.longest and (whole := self.ids.get(letters[at:] + self.end)) is not None:
                found.append(whole)
                break
            for end in range(min(size - 1, at + self.reach.get(letters[at : at + 4], 3)), at, -1):
                if (token := self.ids.get(letters[at:end])) is not None:
                    break
            found.append(token)
            at = end
        return found

    def symbols(self, letters: str) -> list[str]:
        return [*letters[:-1], letters[-1] + self.end]

    def _fits(self, left: int, right: int) -> bool:
        joined = self.tokens[left] + self.tokens[right]
        symbols = self.symbols(joined.removesuffix(self.end)) if joined.endswith(self.end) else list(joined)
        return self.merge(symbols) == [left, right]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as the bytes of unsigned 32-bit integers."""
        letters = ["".join(map(self.letters.__getitem__, w.encode())) for w in words]
        proposed = [self.propose(x) for x in letters]
        first = np.concatenate([[0], np.cumsum([len(p) for p in proposed])]).astype(np.int64)
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(first[-1]))
        pairs = flat[:-1] << 32 | flat[1:]
        within = np.ones(len(pairs), bool)
        within[first[1:-1] - 1] = False
        different, place = np.unique(pairs[within], return_inverse=True)
        for pair in different.tolist():
            if pair not in self.compatible:
                self.compatible[pair] = self._fits(pair >> 32, pair & 0xFFFFFFFF)
        wrong = np.zeros(len(flat), bool)
        wrong[np.flatnonzero(within)] = ~np.fromiter(map(self.compatible.__getitem__, different.tolist()), bool, len(different))[place]
        failing = np.logical_or.reduceat(wrong, first[:-1])
        return [array("I", self.merge(self.symbols(x)) if fails else p).tobytes() for x, p, fails in zip(letters, proposed, failing)]

    def _chunks(self, text: str) -> Iterator[str]:
        """Special tokens as they stand, and the runs between white space, of which no word crosses an end."""
        for k, part in enumerate(self.split_special.split(text) if self.split_special else [text]):
            if k % 2:
                yield part
            elif part:
                # str.lower() changes a capital sigma by its neighbours; here each character stands alone
                part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                yield from _SPACES.split(part) if _SEPARATORS.search(part) else part.split()

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; a null text has none."""
        split = [list(self._chunks(text or "")) for text in texts]
        if len(self.known) > CACHE:
            self.known.clear()
            self.compatible.clear()
        new = [chunk for chunk in set().union(*split) if chunk not in self.known]
        pieces = [[] if chunk in self.special else split_words(chunk) for chunk in new]
        if words := list(set().union(*pieces)):
            ids = dict(zip(words, self.encode_words(words)))
            self.known.update((chunk, b"".join(map(ids.__getitem__, own))) for chunk, own in zip(new, pieces))
        self.known.update((token, np.uint32(self.special[token]).tobytes()) for token in self.special.keys() & set(new))
        for chunks in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens as they stand in the vocabulary, special ones too, with a space between."""
        return " ".join(self.tokens[ids])


_ENCODERS: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    """One encoder for each Python worker and file."""
    if name not in _ENCODERS:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _ENCODERS[name] = Encoder(file.read())
    return _ENCODERS[name]


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Rows (doc_id, token_ids), one for each document.

    vocabulary is the path of a vocabulary file that Spark's driver can read, by default the word vocabulary in the folder
    TOKENIZER_DIR; Spark hands it to the executors.  A null or empty text has no tokens.
    """
    return _scan(documents, "text", vocabulary, "token_ids array<int>", lambda encoder, texts: [
        pa.array([ids.astype(np.int32) for ids in encoder.encode(texts)], pa.list_(pa.int32()))])


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Rows (doc_id, text) from rows (doc_id, token_ids); null ids give an empty text."""
    return _scan(encoded, "token_ids", vocabulary, "text string", lambda encoder, rows: [
        pa.array([encoder.decode(np.array(ids or [], np.int64)) for ids in rows], pa.string())])


def token_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """For each document the number of its tokens and SHA-256 digests of its ids (little-endian, 32 bits) and decoded text."""

    def digests(encoder: Encoder, texts: list[str]) -> list[pa.Array]:
        rows = [(len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                for ids in encoder.encode(texts)]
        return [pa.array(column) for column in zip(*rows)]

    return _scan(documents, "text", vocabulary, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def _scan(rows: DataFrame, source: str, vocabulary: str | None, columns: str, describe) -> DataFrame:
    """doc_id and the columns that describe() makes of a hundred values of the source column at a time."""
    spark = rows.sparkSession
    ship_package(spark)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark.sparkContext.addFile(vocabulary)
    file, names = os.path.basename(vocabulary), ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for whole in batches:
            for start in range(0, whole.num_rows, 100):
                batch = whole.slice(start, 100)
                yield pa.RecordBatch.from_arrays([batch.column(0), *describe(encoder, batch.column(1).to_pylist())], names)

    return rows.select("doc_id", source).mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
