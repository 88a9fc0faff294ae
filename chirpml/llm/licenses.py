"""Licence detection: exact short phrases, and whole notices found through their rarest words.

A notice (``NOTICES``) is reported when its key phrase is in the text and enough of
its words are in place.  Its rarest words, by document frequency over the corpus,
say where it could start.  So many of them are looked up that a notice with enough
words in place has one of them in place: frequencies change the work, not the result.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import flat_map

#: Label: phrase whose every occurrence counts.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: (label, key phrase that must occur, words of the notice).
NOTICES = (
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mit", "mit license", "released under the mit license"),
    ("apache-2", "apache license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-3", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mpl-2", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
)

#: The share of a notice's words that must be in place.
LEAST_SHARE = 0.6

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, ASCII letters and characters beyond ASCII."""
    return (text or "").encode().translate(LETTERS).split()


VOCABULARY = frozenset(w for _, _, notice in NOTICES for w in words_of(notice))


def places(joined: bytes, phrase: str) -> list[int]:
    """Word positions at which ``phrase`` starts in words joined (and enclosed) by single spaces."""
    wanted, found, at = b" " + phrase.encode() + b" ", [], -1
    while (at := joined.find(wanted, at + 1)) >= 0:
        found.append(joined.count(b" ", 0, at))
    return found


def document_frequencies(docs: DataFrame, text_column: str = "text") -> dict[bytes, int]:
    """In how many texts each licence word occurs; at most one row per word of the notices reaches the caller."""
    seen = flat_map(
        docs.select(text_column),
        {"word": "string"},
        lambda text: [(w.decode(),) for w in VOCABULARY.intersection(words_of(text))],
    )
    return {r["word"].encode(): r["count"] for r in seen.groupBy("word").count().collect()}


class NoticeIndex:
    """The notices, each with the positions of the rare words that are looked up for it."""

    def __init__(self, frequencies: dict[bytes, int]):
        self.notices = []
        for label, key, text in NOTICES:
            notice = words_of(text)
            ranked = sorted(range(len(notice)), key=lambda p: (frequencies.get(notice[p], 0), p))
            # one more than the words that may be missing
            looked_up = sum(n / len(notice) >= LEAST_SHARE for n in range(1, len(notice) + 1))
            self.notices.append((label, b" " + key.encode() + b" ", notice, ranked[:looked_up]))

    def matches(self, words: list[bytes], joined: bytes) -> dict[str, float]:
        """Label: share of the notice's words found in place, for the notices that the text carries."""
        found: dict[str, float] = {}
        named = [(label, notice, rare) for label, key, notice, rare in self.notices if key in joined]
        if not named:
            return found
        positions = defaultdict(list)
        for at, word in enumerate(words):
            if word in VOCABULARY:
                positions[word].append(at)
        for label, notice, rare in named:
            for start in {at - p for p in rare for at in positions.get(notice[p], ())}:
                here = words[max(start, 0) : start + len(notice)]
                share = sum(a == b for a, b in zip(here, notice[max(-start, 0) :])) / len(notice)
                if share >= LEAST_SHARE and share > found.get(label, 0):
                    found[label] = share
        return found


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its licences.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of ``PHRASES``
    (word numbers from 0; null where none occurs), ``base_labels`` their labels,
    ``labels`` these and the labels of whole notices, ``score`` the largest share
    of a notice found in place (1 for a phrase).  A null or empty text has no
    words and no labels.  Repeated rows give repeated rows.
    """
    index = NoticeIndex(document_frequencies(docs, text_column))

    def licences(doc_id: int | None, text: str | None) -> list[tuple]:
        words = words_of(text)
        joined = b" " + b" ".join(words) + b" "
        at = {label: found for label, phrase in PHRASES.items() if (found := places(joined, phrase))}
        starts = [p for found in at.values() for p in found]
        notices = index.matches(words, joined)
        return [(
            doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(at)), ",".join(sorted({*at, *notices})), 1.0 if at else max(notices.values(), default=0.0),
        )]

    fields = {
        "doc_id": "long", "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double",
    }
    return flat_map(docs.select(F.col(id_column).cast("long"), F.col(text_column)), fields, licences)
