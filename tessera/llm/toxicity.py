"""Toxicity scores from the nearest labelled examples.

A text is compared with labelled examples by the exact cosine of their TF-IDF
vectors over the terms that tell toxic examples from others. The examples sit
in an inverted index cut into blocks; each block stores the largest weight of
every term, so blocks that can't hold a near enough example are skipped without
changing the result. The nearest examples vote, closer ones more, and the vote
is the score; their ids are returned as evidence.

The classifier is fitted on at most ``EXAMPLES_PER_CLASS`` labelled rows of each
class, chosen by a hash of the id; every document is then scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

EXAMPLES_PER_CLASS = 4000
MAX_TERMS = 512
#: How many standard errors a term's log odds must lie above even odds.
MIN_EVIDENCE = 3.5
MIN_ODDS = 1.2
STEMS = (4, 5, 6, 7)
SEEN_WORDS = 300_000
NEIGHBOURS = 15
BLOCK = 512
THRESHOLD = 0.3
words_of = re.compile(r"[^\W\d_]+").findall


def labelled_examples(documents: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> DataFrame:
    """At most ``per_class`` rows ``(doc_id, text, toxic, weight)`` for each label 0 and 1.

    ``weight`` is the number of labelled rows that an example stands for.
    """
    usable = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_class).drop("_n")
    sizes = usable.groupBy("toxic").agg(F.greatest(F.lit(1.0), F.count("*") / F.lit(per_class)).alias("weight"))
    chosen = chosen.join(F.broadcast(sizes), "toxic")  # two rows
    # At most two times per_class ids are broadcast, so texts are not shuffled.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def terms_in(word: str) -> list[str]:
    """A word's terms: itself and its longer beginnings, marked ``*``, which inflected forms share."""
    return [word, *(f"{word[:n]}*" for n in STEMS if n <= len(word))]


def telling_terms(examples: DataFrame, max_terms: int = MAX_TERMS, min_evidence: float = MIN_EVIDENCE) -> list[str]:
    """Terms found clearly more often in toxic examples, strongest first; repeated texts count once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bad, good = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                (bad if toxic else good).update({t for w in set(words_of(text.lower())) for t in terms_in(w)})
        terms = list(bad.keys() | good.keys())
        yield pd.DataFrame({"term": terms, "bad": [bad[t] for t in terms], "good": [good[t] for t in terms]})

    once = examples.where("text is not null").select("text", "toxic").distinct()
    total = once.agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).first()
    n_bad = total["bad"] or 0
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / good) - F.lit(float(np.log((n_bad + 0.5) / (total["n"] - n_bad + 0.5))))
    evidence = odds / F.sqrt(1 / bad + 1 / good)
    counts = once.mapInPandas(count, "term string, bad long, good long").groupBy("term")
    best = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).select("term", odds.alias("odds"), evidence.alias("evidence"))
    best = best.where((F.col("evidence") >= min_evidence) & (F.col("odds") >= MIN_ODDS))
    return [r["term"] for r in best.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()]


class TermCounter:
    """Counts the telling terms of texts; remembers which words have any."""

    def __init__(self, terms: dict[str, int]):
        self.terms = terms
        self.seen: dict[str, list[int]] = {}

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "seen": {}}

    def _look_up(self, word: str) -> list[int]:
        if len(self.seen) > SEEN_WORDS:
            self.seen.clear()
        return self.seen.setdefault(word, [self.terms[t] for t in terms_in(word) if t in self.terms])

    def __call__(self, text: str | None) -> Counter[int]:
        seen, found = self.seen, Counter()
        for word in words_of((text or "").lower()):
            terms = seen.get(word)
            if terms is None:
                terms = self._look_up(word)
            if terms:
                found.update(terms)
        return found


@dataclass
class ExampleIndex:
    """Inverted index of example vectors in blocks, with each block's largest weight of every term."""

    counter: TermCounter
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    counts: list[dict[int, int]]
    base_rate: float = 0.0
    idf: np.ndarray = field(init=False)
    postings: list[dict[int, tuple[np.ndarray, np.ndarray]]] = field(init=False)
    most: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        n = len(self.counts)
        df = np.zeros(len(self.counter.terms))
        for counts in self.counts:
            df[list(counts)] += 1
        self.idf = np.log((n + 1) / (df + 1)) + 1
        self.postings, self.most = [], np.zeros((len(self.counter.terms), -(-n // BLOCK)))
        for b in range(self.most.shape[1]):
            lists: dict[int, list[tuple[int, float]]] = {}
            for place, counts in enumerate(self.counts[b * BLOCK : (b + 1) * BLOCK]):
                for t, w in zip(*self.vector(counts)):
                    lists.setdefault(int(t), []).append((place, w))
            self.postings.append({t: tuple(map(np.array, zip(*pairs))) for t, pairs in lists.items()})
            for t, (_, weights) in self.postings[-1].items():
                self.most[t, b] = weights.max()

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and their TF-IDF weights, scaled to length 1."""
        terms = np.array(sorted(counts))
        weights = (1 + np.log([counts[t] for t in terms])) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts: dict[int, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine above 0, ties to the earlier one, and their cosines."""
        terms, weights = self.vector(counts)
        bounds = weights @ self.most[terms]
        at, scores = np.empty(0, int), np.empty(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(scores) == k and bounds[b] < scores[-1] - 1e-12:
                break
            own = np.zeros(BLOCK)
            for t, w in zip(terms, weights):
                if found := self.postings[b].get(int(t)):
                    own[found[0]] += w * found[1]
            hit = np.flatnonzero(own)
            at, scores = np.append(at, b * BLOCK + hit), np.append(scores, own[hit])
            best = np.lexsort((at, -scores.round(12)))[:k]
            at, scores = at[best], scores[best]
        return at, scores

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Share of the weighted votes for toxic, and the ids of the voters."""
        counts = self.counter(text)
        if not counts or not len(self.ids):
            return self.base_rate, []
        at, scores = self.nearest(counts)
        votes = self.votes[at] / (1.05 - np.minimum(scores, 1))
        return float((votes @ self.toxic[at] + self.base_rate) / (votes.sum() + 1)), self.ids[at].tolist()


def fit(examples: DataFrame) -> ExampleIndex:
    """Choose terms and index the examples. Those without a term give the base rate of such texts."""
    counter = TermCounter({t: i for i, t in enumerate(telling_terms(examples))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [counter(t) for t in batch["text"]]
            yield batch[["doc_id", "toxic", "weight"]].assign(
                term=[list(c) for c in found], n=[list(c.values()) for c in found]
            )

    schema = "doc_id long, toxic int, weight double, term array<int>, n array<int>"
    rows = examples.mapInPandas(count, schema).toPandas().sort_values("doc_id", kind="stable")
    some = rows["term"].str.len() > 0
    rest, rows = rows[~some], rows[some]
    base = float((rest["toxic"] * rest["weight"]).sum() / (rest["weight"].sum() + 1))
    counts = [dict(zip(map(int, t), map(int, n))) for t, n in zip(rows["term"], rows["n"])]
    return ExampleIndex(
        counter, rows["doc_id"].to_numpy(int), rows["toxic"].to_numpy(float), rows["weight"].to_numpy(float), counts, base
    )


def toxicity_of(text: Column, index: ExampleIndex) -> Column:
    """A struct ``(score, neighbours)`` for each text; null and empty texts get the base rate."""

    @F.pandas_udf("score double, neighbours array<long>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.score(t) for t in texts], columns=["score", "neighbours"])

    return judge(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones.

    Returns ``(doc_id, held_out, score, predicted, neighbours)``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = fit(labelled_examples(documents, read_table(spark, data_dir, "labels").where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), index).alias("found"))
    score = F.col("found.score")
    return found.select(
        "doc_id", "held_out", score, (score >= THRESHOLD).cast("int").alias("predicted"), "found.neighbours"
    )
