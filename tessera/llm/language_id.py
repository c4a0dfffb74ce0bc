"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams, most frequent
first. A text gets the same kind of list, and the language whose profile is
closest by out-of-place distance wins: every n-gram of the text costs the
difference between its two ranks, or the full profile length if the language's
profile lacks it.

Texts are lower-cased, runs of non-letters count as one space, and the n-grams
of one to three characters are packed into 64-bit integers, so counting is a
sort of an integer array. Null texts and texts without a letter are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Texts whose n-grams a task holds before it adds them up.
TEXTS_AT_ONCE = 1000
PROFILE_SIZE = 300
UNDETERMINED = "und"
#: A text fits no profile if it scores less than this share of what labelled texts usually score.
MIN_FIT = 1 / 3
_CODE_BITS = 21  # every Unicode code point fits


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of ``text``, packed as integers, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Code 1 is the space between words; letters follow from 2, so n-grams of unlike length differ.
    codes = np.concatenate(([1], np.where(is_letter, points.astype(np.int64) + 2, 1), [1]))
    codes = codes[np.concatenate(([True], (codes[1:] != 1) | (codes[:-1] != 1)))]
    pairs = (codes[:-1] << _CODE_BITS) | codes[1:]
    triples = (pairs[:-1] << _CODE_BITS) | codes[2:]
    return np.unique(np.concatenate((codes[codes != 1], pairs, triples)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties to the smaller code."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.lexsort((grams, -counts))][:size]


def fit_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles ``(lang, gram, rank)`` of every language in ``labelled (text, lang)``.

    All rows count. Each task adds up its own n-grams per language first, so a
    language holding most of the corpus costs one partial row per task and n-gram.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, pd.Series] = {}
        for batch in batches:
            for (lang, _), texts in batch.groupby(["lang", np.arange(len(batch)) // TEXTS_AT_ONCE])["text"]:
                found = [ngrams(t) for t in texts]
                part = pd.Series(np.concatenate([c for _, c in found]), index=np.concatenate([g for g, _ in found]))
                part = part.groupby(level=0).sum()
                totals[lang] = totals[lang].add(part, fill_value=0) if lang in totals else part
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "gram": total.index.astype("int64"), "n": total.to_numpy("int64")})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).drop("n")


def language_of(text: Column, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """A struct ``(lang, score)`` for each text.

    ``score`` is 1 for a text ranked exactly like its language's profile and 0
    for one that shares no n-gram with it. Ties go to the first language by
    name; without any profile every text is ``und`` with score 0. Profiles hold
    ``size`` rows for each language, so they travel with the task.
    """
    rows = profiles.toPandas()
    langs = sorted(rows["lang"].unique())
    known = np.unique(rows["gram"].to_numpy("int64"))
    ranks = np.full((len(known) + 1, len(langs)), -1, dtype=np.int64)  # the last row stands for unknown n-grams
    at = np.searchsorted(known, rows["gram"].to_numpy("int64"))
    ranks[at, np.searchsorted(langs, rows["lang"].to_numpy(str)) if langs else at] = rows["rank"].to_numpy("int64") - 1

    def nearest(text: str | None) -> tuple[str, float]:
        grams, counts = ngrams(text)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        own = ranked(grams, counts, size)
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        there = ranks[at]
        cost = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(cost.argmin())
        return langs[best], 1.0 - float(cost[best]) / (size * len(own))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return identify(text)


def least_score(labelled: DataFrame, profiles: DataFrame) -> float:
    """The score below which a text fits none of ``profiles``, from the scores of ``labelled (text, lang)``."""
    scores = labelled.where("lang is not null").select(language_of(F.col("text"), profiles).alias("found"))
    usual = scores.where(F.col("found.lang") != UNDETERMINED).agg(F.percentile_approx("found.score", 0.5)).first()[0]
    return MIN_FIT * (usual or 0.0)


def identify_languages(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    """``documents`` with the column ``language``, a struct ``(lang, score)``, in place of any such column."""
    return documents.withColumn("language", language_of(F.col("text"), profiles))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with one document in three held out of training.

    Returns ``(doc_id, held_out, lang_pred, score)``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, data_dir, "documents")
    profiles = fit_profiles(documents.where(~held_out).select("text", "lang"))
    found = identify_languages(documents.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
