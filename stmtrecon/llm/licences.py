"""Find licence notices and evaluate licence expressions in texts.

One Aho-Corasick automaton over the words of a text finds all notice phrases
and identifier tags in a single pass.  What follows a tag is parsed as a
licence expression (``MIT OR (Apache-2.0 WITH x-exception AND BSD-3-Clause)``)
with two stacks and evaluated against the licences that are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from stmtrecon.llm.text import alnum, text_parts

#: Phrases whose places are reported, with the licence each one names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases that name a licence.
MORE_NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: Licences that permit reuse of the text.
ALLOWED = frozenset({"mit", "apache-2", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by", "cc-by-4.0"})
_EXPRESSION = re.compile(rb"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_RANK = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str, allowed: frozenset[str] = ALLOWED) -> tuple[list[str], bool] | None:
    """The licences an expression names and whether it permits reuse.

    ``WITH`` binds before ``AND``, and that before ``OR``; case is ignored.
    The expression ends where its grammar does; ``None`` if it has no start.
    """
    values: list[tuple[list[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        word = waiting.pop()
        (right, ok_right), (left, ok_left) = values.pop(), values.pop()
        if word == "with":  # an exception grants more, and is no licence
            values.append((left, ok_left))
        else:
            values.append((left + right, ok_left or ok_right if word == "or" else ok_left and ok_right))

    operand = True  # whether a licence or "(" may come next
    for token in _TOKEN.findall(expression.lower()):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in _RANK and token != ")":
            values.append(([token], token in allowed))
            operand = False
        elif not operand and token in _RANK:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand and waiting and waiting[-1] in _RANK:
        waiting.pop()  # an operator without a right side
    while waiting and values:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in ({TAG: ""} | MORE_NOTICES | NOTICES).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named in each text.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  Returns for
    each row ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number,
    first and last start of the places of :data:`NOTICES`, as word numbers from
    0; ``base_labels``: their licences; ``labels``: those of all phrases and
    expressions, both sorted and comma-joined; ``score``: 0 without a sign of a
    licence, 0.6 for one phrase and closer to 1 with each further one, a tag
    counting as 0.9; and ``permits_reuse``: whether every phrase and expression
    allows it (null without any).  Null and empty texts hold no words.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, permits_reuse boolean"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in text_parts(batches):
            rows = [_scan(automaton, text) for text in batch.column("text").to_pylist()]
            cols = [pa.array(c) for c in zip(*rows)] if rows else [pa.nulls(0)] * 8
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(c.cast(t) for c, t in zip(cols, types))], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(scan, schema)


def _scan(automaton: ahocorasick.Automaton, text: bytes | None) -> tuple:
    words = alnum(text).split()
    # One character for each byte, so that positions need no decoding.
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, doubt, permits = [], set(), set(), 1.0, []
    word = at = 0  # number and place of the last notice's first word
    for end, (phrase, label) in automaton.iter(line):
        if not label:
            continue
        if phrase in NOTICES:
            start = end - len(phrase) - 1
            word += line.count(" ", at, start) - line.count(" ", start, at)
            at = start
            places.append(word)
            base.add(label)
        labels.add(label)
        permits.append(label in ALLOWED)
        doubt *= 0.4
    if f" {TAG} " in line:
        for match in _EXPRESSION.finditer(text):
            if found := evaluate(match[1].decode(errors="replace")):
                labels.update(found[0])
                permits.append(found[1])
                doubt *= 0.1
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        1 - doubt,
        all(permits) if permits else None,
    )
