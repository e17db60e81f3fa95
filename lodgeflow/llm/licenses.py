"""License scans by template markup.

A template is the wording of a license or of a notice that names one.  In it, [ ] encloses words that may be left out, and
{n} stands for up to n words of any kind, such as the name of a copyright holder; both can't come first.  Everything else is
mandatory and has to match word for word; punctuation, layout and the case of A-Z don't count.  A template becomes an automaton over words,
which is run wherever a text has the template's first words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.terms import term_hashes
from lodgeflow.session import ship_package


@dataclass(frozen=True)
class Template:
    """phrase marks a short name of a license, which is reported apart from whole notices and texts."""

    label: str
    wording: str
    phrase: bool = False


PHRASES = (
    Template("mit", "under the MIT license", True),
    Template("apache-2", "Apache license version 2", True),
    Template("cc-by-nc", "CC BY NC", True),
)

# The texts and notices of common licenses, as their stewards publish them
NOTICES = (
    Template("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
        OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {12} BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
        OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    Template("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {12} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS."""),
    Template("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    Template("apache-2", """
        Licensed under the Apache License, Version 2.0 [(the "License"); you may not use {3} file except in compliance with the License]"""),
    Template("mit", "Released under the [terms of the] MIT License"),
    Template("gpl-3", """
        licensed under the [terms of the] GNU General Public License, [as published by the Free Software Foundation,] [either] version 3"""),
    Template("gpl-2", """
        licensed under the [terms of the] GNU General Public License, [as published by the Free Software Foundation,] [either] version 2"""),
    Template("gpl-3", """
        you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software
        Foundation, either version 3 of the License"""),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "licensed under [a] [the] Creative Commons Attribution [4.0] [International] License"),
    Template("cc-by-nc", "licensed under CC BY-NC [4.0]"),
    Template("cc-by-nc", "licensed under [a] [the] Creative Commons Attribution NonCommercial [4.0] [International] License"),
)
TEMPLATES = PHRASES + NOTICES


@dataclass
class Automaton:
    """A chain of states, one for each word of a template, held as bits of whole numbers.

    moves tells for a word's hash which states it leads on from, anything the states that any word leads on from.  Each of
    skips is a set of states that may go on to another one without a word.
    """

    template: Template
    first: np.ndarray
    moves: dict[int, int] = field(default_factory=dict)
    anything: int = 0
    skips: list[tuple[int, int]] = field(default_factory=list)
    end: int = 0

    def _settle(self, states: int) -> int:
        for sources, target in self.skips:
            if states & sources:
                states |= target
        return states

    def match(self, words: np.ndarray) -> int:
        """How many words from the first one on the template covers at most; 0 if it doesn't match."""
        states, longest = 1, 0
        for n, word in enumerate(words.tolist(), 1):
            states = self._settle((states & (self.moves.get(word, 0) | self.anything)) << 1)
            if states & self.end:
                longest = n
            if not states:
                break
        return longest


def compile_template(template: Template) -> Automaton:
    """The automaton of a template; its wording has to start with a mandatory word and may not nest regions wrongly."""
    parts = re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template.wording)
    words, opened, place = [], [], 0
    built = Automaton(template, np.zeros(0, np.uint64))
    for part in parts:
        if part == "[":
            opened.append((place, len(built.skips)))
            built.skips.append((0, 0))
        elif part == "]":
            if not opened:
                raise ValueError(f"unmatched ] in the template {template.wording!r}")
            start, slot = opened.pop()
            built.skips[slot] = (1 << start, 1 << place)
        elif part.startswith("{"):
            most = int(part[1:-1])
            built.anything |= ((1 << most) - 1) << place
            built.skips.append((((1 << most) - 1) << place, 1 << place + most))
            place += most
        else:
            for word in term_hashes(pa.array([part]))[0].tolist():
                built.moves[word] = built.moves.get(word, 0) | 1 << place
                if place == len(words) and not opened:
                    words.append(word)
                place += 1
    if opened or not words:
        raise ValueError(f"unclosed [ or no mandatory first word in the template {template.wording!r}")
    built.first, built.end = np.array(words[:4], np.uint64), 1 << place
    return built


def find_places(words: np.ndarray, automaton: Automaton) -> Iterator[tuple[int, int]]:
    """Places (first word, number of words) where a template matches; words may run over the ends of texts."""
    first = automaton.first
    starts = np.flatnonzero(words[: max(len(words) - len(first) + 1, 0)] == first[0])
    for i, word in enumerate(first[1:], 1):
        starts = starts[words[starts + i] == word]
    reach = automaton.end.bit_length()
    for start in starts.tolist():
        if length := automaton.match(words[start : start + reach]):
            yield start, length


PLACES = "array<struct<label: string, phrase: boolean, start: bigint, words: bigint>>"


def find_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Rows (doc_id, n_words, licenses, covered): every place where a template matches, by first word, and the share of covered words.

    A place has the template's label, whether it is a phrase, its first word, counted from 0, and its number of words.  Null
    and empty texts have no words, no places and a share of 0.  Repeated rows are scanned one by one.
    """
    ship_package(documents.sparkSession)
    automata = [compile_template(template) for template in templates]
    types = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("words", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, cuts = term_hashes(batch.column(1))
            places, covered = [[] for _ in range(batch.num_rows)], np.zeros(len(words) + 1, np.int64)
            for automaton in automata:
                for start, length in find_places(words, automaton):
                    row = int(np.searchsorted(cuts, start, "right")) - 1
                    if start + length > cuts[row + 1]:  # the words went on into the next text
                        length = automaton.match(words[start : cuts[row + 1]])
                    if length:
                        places[row].append((start - int(cuts[row]), length, automaton.template.label, automaton.template.phrase))
                        covered[start : start + length] = 1
            n_words = np.diff(cuts)
            inside = np.diff(np.concatenate([[0], np.cumsum(covered)])[cuts])
            rows = [[{"label": label, "phrase": phrase, "start": start, "words": length} for start, length, label, phrase in sorted(own)] for own in places]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(rows, types), pa.array(inside / np.maximum(n_words, 1))],
                                             ["doc_id", "n_words", "licenses", "covered"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {ids}, n_words bigint, licenses {PLACES}, covered double")


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the places of short license names, the labels of these and of all templates, and the share of license wording."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("licenses", lambda x: x["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(phrases, lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"), F.col("covered").alias("score"))
