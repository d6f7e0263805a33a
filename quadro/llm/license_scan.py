"""Licence notices and licence expressions in texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quadro.llm.common import documents, text_bytes

# Notices that every scan reports, wherever they stand.
BASE_NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further notices. Of notices that lie within one another only the longest counts.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nc sa": "cc-by-nc-sa",
    "licensed under cc by nc nd": "cc-by-nc-nd",
    "all rights reserved": "proprietary",
}

# Words of the tags that a licence expression follows.
TAGS = ("spdx license identifier", "license expression")

# How strongly each licence binds reuse, from 0 (not at all) to 1 (no reuse).
TERMS = {
    0.1: ("public-domain", "cc0", "unlicense", "0bsd"),
    0.2: ("mit", "bsd", "isc", "zlib", "apache", "cc-by", "python", "bsl"),
    0.5: ("lgpl", "mpl", "epl", "cddl", "cc-by-sa"),
    0.7: ("gpl",),
    0.8: ("agpl",),
    0.9: ("cc-by-nc", "cc-by-nc-sa", "cc-by-nd", "cc-by-nc-nd"),
    1.0: ("proprietary",),
}
BINDING = {label: value for value, labels in TERMS.items() for label in labels}
UNKNOWN_BINDING = 0.6
# An exception, as in "GPL-2.0 WITH Classpath-exception-2.0", loosens a licence to this.
EXCEPTION_BINDING = 0.5

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns every byte that separates words into a space.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if WORD.fullmatch(bytes([b])) else 32 for b in range(256))
AFTER_TAG = re.compile(rb"[\"' \t]*[:=][\"' \t]*")
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")


def licence_family(identifier: str) -> str:
    """The label of a licence identifier: lower case, without its version."""
    return re.sub(r"-v?\d.*$", "", identifier.lower().rstrip("+"))


def read_expression(text: bytes, at: int = 0) -> tuple[set[str], float] | None:
    """The licence expression that begins at `at`: its labels, and how strongly
    it binds a user who picks the freest choice. `or` lets the user choose,
    `and` binds to both sides, `with` adds an exception; they bind in that
    order, the last one closest, and brackets come first.

    The expression ends where no token fits any more; brackets left open close
    there. None if not even one licence stands at `at`."""
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator == "(":
            return
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(a, EXCEPTION_BINDING)))
        else:
            values.append((left | right, max(a, b) if operator == "and" else min(a, b)))

    def fits(token: str) -> bool:
        family = licence_family(token)
        return token == "(" or family in BINDING or bool(re.search(r"[-\d]", token))

    operand_next = True
    token = TOKEN.match(text, at)
    while token:
        word, following = token[1].decode(), TOKEN.match(text, token.end())
        if operand_next:
            if word.lower() in PRECEDENCE or word == ")" or not fits(word):
                break
            if word == "(":
                waiting.append(word)
            else:
                family = licence_family(word)
                values.append(({family}, BINDING.get(family, UNKNOWN_BINDING)))
                operand_next = False
        elif word == ")":
            if "(" not in waiting:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word.lower() in PRECEDENCE and following and following[1] != b")" and fits(following[1].decode()):
            operator = word.lower()
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[operator]:
                apply()
            waiting.append(operator)
            operand_next = True
        else:
            break
        token = following
    if operand_next and waiting and values:  # "MIT AND (" leaves an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        waiting = waiting[:-1]
    while waiting and values:
        apply()
    return values[-1] if values else None


@cache
def notice_finder():
    """An Aho-Corasick automaton over all notices and tags, each as (label or
    None for a tag, number of words, whether it is a base notice)."""
    import ahocorasick

    finder = ahocorasick.Automaton()
    phrases = NOTICES | BASE_NOTICES | dict.fromkeys(TAGS)
    for phrase, label in phrases.items():
        finder.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, phrase in BASE_NOTICES))
    finder.make_automaton()
    return finder


def scan_text(text: bytes) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score of one text."""
    words = text.translate(TO_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "  # one character a byte
    found, tags, word, upto = [], [], 0, 0
    for end, (label, size, is_base) in notice_finder().iter(line):
        # Matches come by their ends, so words are counted once along the text.
        word, upto = word + line.count(" ", upto, end), end
        first = word - size
        if label:
            found.append((first, -size, label, is_base))
        else:
            tags.append(word - 1)
    base = [f for f in found if f[3]]
    labels, score, covered = {f[2] for f in base}, 0.0, -1
    for first, size, label, _ in sorted(found):
        if first - size > covered:
            covered = first - size
            labels.add(label)
            score = max(score, BINDING[label])
    if tags:
        last_words = set(tags)
        for i, w in enumerate(WORD.finditer(text.lower())):
            follows = i in last_words and AFTER_TAG.match(text, w.end())
            expression = follows and read_expression(text, follows.end())
            if expression:
                labels |= expression[0]
                score = max(score, expression[1])
    starts = [f[0] for f in base]
    joined = lambda names: ",".join(sorted(names))
    return (len(words), len(base), min(starts, default=None), max(starts, default=None), joined({f[2] for f in base}), joined(labels), score)


NAMES = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [scan_text(text) for text in text_bytes(batch["text"])]
        columns = zip(*rows, strict=True) if rows else [[]] * len(NAMES)
        arrays = [pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", *NAMES])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licence notices of every row of `docs` (doc_id, text): doc_id,
    n_words, n_base (places of base notices), first_word and last_word (where
    the first and the last of them begin, counted from 0), base_labels, labels
    (those of further notices and of tagged expressions too; both sorted and
    joined by commas) and score.

    Words are letters, digits and all beyond ASCII; what lies between them
    doesn't matter, so a notice may run over lines. score says how strongly the
    text's licences bind its reuse: 0 without any, up to 1; with several, the
    strictest counts, and in an expression the user's freest choice.

    Null and empty texts have no words, no notices, null places and empty
    labels. Rows are neither merged nor dropped, so repeated and null doc_ids
    stay; further columns are ignored; an empty table gives no rows."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every row of `documents`."""
    return scan_licenses(documents(spark, base_dir))
