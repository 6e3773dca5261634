"""Find license texts and notices by matching marked-up templates word for word.

A template is mandatory wording with optional parts in ``[ ]``, choices in
``( | )`` and replaceable parts ``<name:n>`` that stand for up to ``n`` words.
It is compiled into an automaton over words; a place in a text matches only if
every mandatory word is there, in order and with nothing else between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moistura.llm.benchmark_overlap import normalize
from moistura.llm.tables import in_small_batches, read_corpus

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices and license wording by label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0 [the license]",
    "gpl-notice": "[this (work|program|software|file) is] licensed under the [terms of the] gnu general public license"
                  " [version <version:2>] [or [at your option] any later version]",
    "gpl-grant": "<name:6> is free software you can redistribute it and or modify it under the terms of the gnu [lesser|affero]"
                 " general public license as published by the free software foundation",
    "cc-notice": "[this (work|text|document|article) is] licensed under [a|the] (cc|creative commons) (by|attribution)"
                 " [nc|noncommercial] [nd|noderivatives|sa|sharealike] [<version:2>] [international|unported] [license]",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
                 " documentation files the software to deal in the software without restriction including without limitation the"
                 " rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that"
                 " the following conditions are met",
    "rights-reserved": "copyright [c] <holder:8> all rights reserved",
}
#: Words of license wording from which a text counts as all license.
FULL_SCORE_WORDS = 12


class TokenAutomaton:
    """A template as a graph: ``steps[state]`` lists (word, next state), where no word is a free move and ``*`` any word."""

    def __init__(self, template: str):
        self.steps: list[list[tuple[str | None, int]]] = [[]]
        tokens = re.findall(r"<\w+:\d+>|[\[\]()|]|[^\s\[\]()|<>]+", template)
        self.end = self._sequence(tokens, 0)
        self.start = self._closed({0})
        self.openers = {word for state in self.start for word, _ in self.steps[state] if word}

    def _state(self) -> int:
        self.steps.append([])
        return len(self.steps) - 1

    def _sequence(self, tokens: list[str], state: int) -> int:
        """Add the tokens up to a closing bracket or bar after ``state``; return the last state."""
        while tokens and tokens[0] not in ")]|":
            token = tokens.pop(0)
            if token in "([":
                first, state = state, self._state()
                if token == "[":
                    self.steps[first].append((None, state))
                while True:
                    self.steps[self._sequence(tokens, first)].append((None, state))
                    if tokens.pop(0) != "|":
                        break
            elif token[0] == "<":
                last = self._state()
                for _ in range(int(token[:-1].split(":")[1])):
                    following = self._state()
                    self.steps[state].append(("*", following))
                    self.steps[following].append((None, last))
                    state = following
                state = last
            else:
                following = self._state()
                self.steps[state].append((token, following))
                state = following
        return state

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for word, following in self.steps[todo.pop()]:
                if word is None and following not in states:
                    states.add(following)
                    todo.append(following)
        return states

    def match(self, words: list[str], at: int) -> int:
        """Number of words of the longest match that starts at word ``at``; 0 if there is none."""
        states, longest = self.start, 0
        for place in range(at, len(words)):
            word = words[place]
            states = self._closed({s for state in states for needed, s in self.steps[state] if needed in (word, "*")})
            if not states:
                break
            if self.end in states:
                longest = place + 1 - at
        return longest


def _anchor(template: str) -> tuple[str, int]:
    """The longest run of plain mandatory words and how many words can stand before it."""
    outside, depth, runs, before = [], 0, [], 0
    for token in [*re.findall(r"<\w+:\d+>|[\[\]()|]|[^\s\[\]()|<>]+", template), "|"]:
        plain = depth == 0 and token[0] not in "<[]()|"
        if not plain and outside:
            runs.append((" ".join(outside), before))
            before += len(outside)
            outside = []
        depth += (token in "[(") - (token in ")]")
        if plain:
            outside.append(token)
        elif token[0] == "<":
            before += int(token[:-1].split(":")[1])
        elif token not in "[]()|":
            before += 1
    words, before = max(runs, key=lambda run: len(run[0]))
    return f" {words} ", before


def occurrences(plain: str, needle: str) -> Iterator[int]:
    """Numbers of the words at which ``needle``, which begins with a space, stands in a normalized text."""
    at, counted, words = plain.find(needle), 0, 0
    while at >= 0:
        words += plain.count(" ", counted, at)
        counted = at
        yield words
        at = plain.find(needle, at + 1)


def scan_text(plain: str, automata: dict[str, tuple[TokenAutomaton, str, int]]) -> list[tuple[str, int, int]]:
    """(label, first word, word after the last) of all template matches in a normalized text, longest first at a place."""
    found, words = [], None
    for label, (automaton, anchor, before) in automata.items():
        done = 0
        for place in occurrences(plain, anchor):
            words = words or plain.split()
            for start in range(max(done, place - before), place + 1):
                if ("*" in automaton.openers or words[start] in automaton.openers) and (n := automaton.match(words, start)) \
                        and start + n > place:
                    found.append((label, start, start + n))
                    done = start + n
                    break
    return found


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Return (doc_id, n_words, phrases, matches, score) for every row of ``docs``.

    ``phrases`` and ``matches`` are arrays of (label, first, last) in words of
    the text counted from 0: where a phrase of ``PHRASES`` stands and where a
    template matches. ``score`` grows with the license wording to at most 1,
    where ``FULL_SCORE_WORDS`` words already count in full. A null text has no words. Other
    columns are ignored.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automata = {label: (TokenAutomaton(template), *_anchor(template)) for label, template in templates.items()}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                plain = normalize(text)
                phrases = []
                for phrase, label in PHRASES.items():
                    phrases += [(label, first, first + phrase.count(" ")) for first in occurrences(plain, f" {phrase} ")]
                matches = [(label, first, end - 1) for label, first, end in scan_text(plain, automata)]
                covered = {place for _, first, last in phrases + matches for place in range(first, last + 1)}
                as_rows = lambda spans: [{"label": a, "first": b, "last": c} for a, b, c in sorted(spans, key=lambda s: (s[1], s[0]))]
                rows.append((doc_id, max(0, plain.count(" ") - 1), as_rows(phrases), as_rows(matches),
                             min(1.0, len(covered) / FULL_SCORE_WORDS)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "phrases", "matches", "score"])

    spans = "array<struct<label: string, first: long, last: long>>"
    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        search, f"doc_id long, n_words long, phrases {spans}, matches {spans}, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names or quotes, and where."""
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans)), ",")
    return find_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "matches.label")).alias("labels"), "score")
