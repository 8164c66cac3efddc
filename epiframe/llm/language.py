"""Language identification by rank-order profiles.

A text is reduced to its most frequent letter n-grams (one to three letters,
with word ends). Each language has such a profile too. The out-of-place
distance adds up how far each n-gram of the text lies from its rank in the
language's profile; n-grams that the profile lacks count as the profile's
length. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_LENGTH = 300
TRAINING_ROWS = 4000
UNKNOWN = "und"


@cache
def _folded() -> np.ndarray:
    """Each code point's lower-case letter; a space for all that are no letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], dtype=np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as integers, and their counts; none if it has no letter."""
    points = _folded()[np.frombuffer((f" {text or ''} ").encode("utf-32-le", "surrogatepass"), "<u4")]
    points = points[(points != 32) | np.append(points[1:] != 32, True)]  # one space between words
    if not (points != 32).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    return np.unique(np.concatenate((points[points != 32], pairs, triples)), return_counts=True)


def profile(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent n-grams, most frequent first; of equal counts, the smaller integer first."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


class Profiles:
    """The profiles of all languages, ready to measure texts."""

    def __init__(self, by_language: dict[str, np.ndarray], length: int = PROFILE_LENGTH):
        self.languages, self._length = sorted(by_language), length
        self._grams = np.unique(np.concatenate([np.zeros(1, np.int64), *by_language.values()]))
        self._ranks = np.full((len(self.languages), len(self._grams)), -1)
        for row, language in zip(self._ranks, self.languages):
            row[np.searchsorted(self._grams, by_language[language])] = np.arange(len(by_language[language]))

    def identify(self, text: str | None) -> tuple[str | None, float]:
        """The nearest language (None without any profile) and 1 less its distance as a share of the largest possible."""
        own = profile(*ngram_counts(text), self._length)
        if not len(own) or not self.languages:
            return None if len(own) else UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self._grams, own), len(self._grams) - 1)
        ranks = np.where(self._grams[at] == own, self._ranks[:, at], -1)
        distance = np.where(ranks < 0, self._length, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (len(own) * self._length))


def learn_profiles(docs: DataFrame, training_rows: int = TRAINING_ROWS, length: int = PROFILE_LENGTH) -> Profiles:
    """Learn a profile per language from the rows of (doc_id, text, lang) whose lang isn't null.

    About `training_rows` documents of each language are used, chosen by a
    hash of doc_id; a language with fewer gives all of them. The languages are
    assumed to be few enough to list.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Profiles({}, length)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, training_rows / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts: dict[str, list] = {}
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                texts.setdefault(lang, []).append(text)
            for lang, found in texts.items():
                grams, counts = ngram_counts(" ".join(found))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(counts)], ["lang", "gram", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = totals.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))),
                                              1, length).alias("grams")).collect()
    return Profiles({row["lang"]: np.array([x["gram"] for x in row["grams"]], dtype=np.int64) for row in best}, length)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, judged by its whole text.

    Texts that are null or have no letter get `und` and 0; without any
    profile, all others get null and 0. Columns of these
    two names are replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.identify(text) for text in texts], columns=["lang_pred", "score"])

    named = docs.drop("lang_pred", "score").withColumn("_found", identify(F.col("text").cast("string")))
    return named.select("*", "_found.lang_pred", "_found.score").drop("_found")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
