"""Language identification by rank order of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, by
rank, counted over all its training texts.  A text is given the language whose
ranks are least out of place against the text's own most frequent n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpml.llm.common import ROWS_AT_ONCE, arrow_schema, ddl, flat_map, replace_columns, unused

#: N-grams in a profile, which is also the penalty for one that a profile lacks.
PROFILE = 400

UNDETERMINED = "und"

GRAMS = {"lang": "string", "gram": "long", "n": "long"}


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray:
    """All n-grams of one to three characters as numbers; every run of other characters counts as one space."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    is_letter = letters()[points]
    points[~is_letter] = 32
    points = points[is_letter | np.concatenate(([True], is_letter[:-1]))]
    two = (points[:-1] << 21) | points[1:]
    return np.concatenate([points, two, (two[:-1] << 21) | points[2:]])


def most_frequent(text: str | None) -> np.ndarray:
    """The text's n-grams from most to least frequent, at most ``PROFILE``; none if it has no letter."""
    found, counts = np.unique(grams(text or ""), return_counts=True)
    if not (found != 32).any():
        return found[:0]
    return found[np.lexsort((found, -counts))[:PROFILE]]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, n-gram, count) over the rows (language, text) of one task."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                found, counts = np.unique(grams(" ".join(own)), return_counts=True)
                known, before = totals.get(lang, (found[:0], counts[:0]))
                merged, at = np.unique(np.concatenate([known, found]), return_inverse=True)
                totals[lang] = merged, np.bincount(at, np.concatenate([before, counts])).astype(np.int64)
    schema = arrow_schema(GRAMS)
    for lang, (found, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(counts)], schema=schema)


def fit_profiles(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> dict[str, np.ndarray]:
    """Each language's ``PROFILE`` most frequent n-grams, by rank; rows without language or text are left out."""
    rows = labelled.select(lang_column, text_column).dropna()
    totals = rows.mapInArrow(count_grams, ddl(GRAMS)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(found) for lang, found in profiles.items()}


class Identifier:
    """Out-of-place distances of a text to every profile."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        # ranks[i, j]: rank of n-gram j in language i; the last column stands for n-grams in no profile
        self.ranks = np.full((len(profiles), len(self.known) + 1), -1)
        for i, lang in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The closest language and 1 - distance / largest possible distance; ``und`` and 0 without a letter."""
        found = most_frequent(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.known, found)
        at[self.known[np.minimum(at, len(self.known) - 1)] != found] = len(self.known)
        ranks = self.ranks[:, at]
        distances = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(found)))).sum(axis=1)
        best = int(distances.argmin())
        return self.languages[best], 1 - float(distances[best]) / (PROFILE * len(found))


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, from the whole text and nothing else.

    A null text or one without letters is ``und`` with score 0.  Ties go to the
    language first in the alphabet.  Repeated rows give repeated rows.
    """
    identifier = Identifier(profiles)
    return flat_map(
        docs.select(F.col(id_column).cast("long"), text_column),
        {"doc_id": "long", "lang_pred": "string", "score": "double"},
        lambda doc_id, text: [(doc_id, *identifier.predict(text))],
    )


def in_known_language(
    docs: DataFrame, profiles: dict[str, np.ndarray], least: float, text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose text is at least so much like the closest profile.

    Texts without letters go.  Without profiles there is nothing to compare with, and all other texts stay.
    """
    identifier = Identifier(profiles)

    def fits(text: str | None) -> tuple[str | None, bool]:
        known = identifier.predict(text)[1] >= least if profiles else len(most_frequent(text)) > 0
        return text, known

    (fit,) = unused(docs, "_fits")
    checked = replace_columns(docs, [text_column], {text_column: "string", fit: "boolean"}, fits)
    return checked.where(fit).drop(fit)
