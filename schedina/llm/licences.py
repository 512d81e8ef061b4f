"""Finding licence notices in documents by an exact set-similarity join.

Notices and passages of text are compared as sets of words: a passage matches a
notice when it holds at least ``threshold`` of the notice's words. Passages are
lines, and runs of words that go on over line ends, since the headers of files
are mostly wrapped. Of notices that differ in a word or two, a passage matches
the nearest.

Words are ordered by how many documents hold them, rarest first. A text can then
only match if it holds one of the notice's first few words (prefix filter), has
enough words (length filter), and enough of the notice's words are left behind
the first one found (position filter). Few texts of a large corpus pass, and only
the passages of those are compared. The notices are a short fixed list, so every
task has them all and texts are never shuffled.

Fixed phrases are looked up besides, as runs of words wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.sources.storage import ship_package

#: phrases that name a licence
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: notices by which works are put under a licence
NOTICES = [
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]
#: keeps notices apart that differ in one word of seven
THRESHOLD = 0.87

# words of ASCII letters, digits and all characters beyond ASCII
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.translate(_LOWER))


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[str, ...]  # distinct, rarest first
    needed: int
    reach: int  # words that a passage over line ends may have, twice the notice's own

    @property
    def prefix(self) -> tuple[str, ...]:
        """One of these is in every line that holds enough of the words."""
        return self.words[: len(self.words) - self.needed + 1]


def ordered_notices(frequency: dict[str, int], notices: list[tuple[str, str]], threshold: float) -> list[Notice]:
    ordered = []
    for label, text in notices:
        split = words_of(text)
        words = tuple(sorted(set(split), key=lambda w: (frequency.get(w, 0), w)))
        ordered.append(Notice(label, words, math.ceil(threshold * len(words) - 1e-9), 2 * len(split)))
    return ordered


def best_matches(line: set[str], notices: list[Notice]) -> dict[str, float]:
    """Labels of the notices that ``line`` holds enough of, with the share it holds."""
    found: dict[str, float] = {}
    for n in notices:
        if len(line) < n.needed:
            continue
        first = next((i for i, w in enumerate(n.prefix) if w in line), None)
        if first is None or len(n.words) - first < n.needed:
            continue
        held = sum(w in line for w in n.words[first:])
        if held >= n.needed:
            found[n.label] = max(found.get(n.label, 0.0), held / len(n.words))
    return found


def nearest_matches(passage: set[str], notices: list[Notice]) -> dict[str, float]:
    """Like :func:`best_matches`, without notices that only match since their words are nearly those of a nearer one."""
    matched = [(n, share) for n in notices for share in best_matches(passage, [n]).values()]
    found: dict[str, float] = {}
    for n, share in matched:
        own = (round(share * len(n.words)), share)
        alike = [(m, s) for m, s in matched if m.label != n.label and len(set(m.words) & set(n.words)) >= n.needed]
        if all((round(s * len(m.words)), s) <= own for m, s in alike):
            found[n.label] = max(found.get(n.label, 0.0), share)
    return found


def passages(words: list[str], notice: Notice) -> Iterator[set[str]]:
    """Runs of at most ``notice.reach`` words that hold enough of the notice's; of overlapping ones the fullest."""
    wanted, inside, places = set(notice.words), Counter(), deque()
    held = first = last = 0
    for at, word in enumerate(words):
        if word not in wanted:
            continue
        places.append(at)
        inside[word] += 1
        while places[0] <= at - notice.reach or inside[words[places[0]]] > 1:
            left = words[places.popleft()]
            inside[left] -= 1
            if not inside[left]:
                del inside[left]
        if len(inside) < notice.needed:
            continue
        if held and places[0] > last:
            yield set(words[first : last + 1])
            held = 0
        if len(inside) > held:
            held, first, last = len(inside), places[0], at
    if held:
        yield set(words[first : last + 1])


def phrase_places(words: list[str], phrases: dict[tuple[str, ...], str]) -> list[tuple[int, str]]:
    """Where each phrase's words stand one after another: ``(first word, label)``."""
    places = []
    for phrase, label in phrases.items():
        at = -1
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if tuple(words[at : at + len(phrase)]) == phrase:
                places.append((at, label))
    return places


def word_frequencies(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many texts each of a few given words occurs."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words.intersection(words_of(text)))
        yield pd.DataFrame(total.items(), columns=["word", "n"])

    parts = docs.select("text").where(F.col("text").isNotNull()).mapInPandas(counted, "word string, n long")
    return {r.word: r.n for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licences(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Licences that each document names or is put under.

    Returns for every row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places
    of phrases), ``first_word`` and ``last_word`` (smallest and largest start of
    these, null without any), ``base_labels`` (of the phrases), ``labels`` (those
    and the notices'), both distinct, sorted and comma-joined, and ``score``: the
    largest share of a matched notice found in one passage, 0 without a match.

    Null and empty texts have no words and labels. Repeated rows stay; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package()
    split = {tuple(words_of(p)): label for p, label in phrases.items()}
    wanted = {w for _, text in notices for w in words_of(text)}
    ordered = ordered_notices(word_frequencies(docs, wanted), notices, threshold)
    rare = {w for n in ordered for w in n.prefix}

    def scan(text: str | None) -> tuple:
        words = words_of(text or "")
        places = phrase_places(words, split)
        found: dict[str, float] = {}
        if not rare.isdisjoint(words):
            held = set(words)
            possible = [n for n in ordered if best_matches(held, [n])]
            lines = (set(words_of(line)) for line in text.split("\n")) if possible else ()
            for passage in chain(lines, *(passages(words, n) for n in possible)):
                for label, share in nearest_matches(passage, possible).items():
                    found[label] = max(found.get(label, 0.0), share)
        starts, base = [at for at, _ in places], {label for _, label in places}
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | set(found))), max(found.values(), default=0.0),
        )

    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(t) for t in batch["text"]], columns=columns, index=batch.index)
            found = found.astype({"first_word": "Int64", "last_word": "Int64"})
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scanned,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in, or granted by a notice in, every document."""
    return find_licences(read_table(spark, folder, "documents"))
