"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words ``period`` apart are equal, at least
four times as long as its period, that no neighbouring word extends. Loops of
generated text and pasted rows of a table look like this.

Runs are found on a grammar of the text, as Re-Pair builds it: pairs of symbols
that occur often are replaced by a new symbol, round after round, until each
stretch is a single one. A run lies across the middle of exactly one smallest
symbol that holds it whole. So it is enough to search once across the middle of
every distinct symbol, however often the text holds it, and to carry what is
found to all the symbol's places. Parts of a run that smaller symbols report are
then swallowed by the whole one.

Re-Pair replaces one pair at a time. Here a round replaces every pair that is
more frequent than the pairs it overlaps with, so the rounds grow with the
logarithm of the text's length, and whole batches of texts share a grammar.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_REPEATS = 4
#: Texts are searched together up to this many words, which bounds a task's memory; a longer text is searched alone.
BATCH_WORDS = 1_000_000
#: Bytes of a word id.
ID = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def candidate_stretches(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``words`` that runs can cover, and the number of the stretch each lies in.

    Every word of a run occurs ``MIN_REPEATS`` times in it. Rarer words therefore
    separate stretches, in which other words may now be rare, and so on.
    """
    at, stretch = np.arange(len(words)), texts
    while True:
        _, inverse, n = np.unique(stretch * (int(words.max(initial=0)) + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = n[inverse] >= MIN_REPEATS
        kept, before = at[frequent], stretch[frequent]
        apart = (np.diff(kept, prepend=-2) > 1) | (np.diff(before, prepend=-1) != 0)
        stretch = np.cumsum(apart) - 1
        long = np.bincount(stretch, minlength=1)[stretch] >= MIN_WORDS
        shrunk = long.sum() < 0.95 * len(at)
        at, stretch = kept[long], stretch[long]
        if not shrunk:
            return at, stretch


def grammar(words: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols made of two others, until every stretch is one symbol.

    Returns the distinct symbols as rows ``(start, middle, end)`` of one place
    each, and all places as rows ``(symbol, start)``.
    """
    symbol, start = np.unique(words, return_inverse=True)[1].astype(np.int64), np.arange(len(words))
    end = start + 1
    made, places, known = [], [], len(words)
    n_made = 0
    while True:
        paired = stretch[1:] == stretch[:-1]
        if not paired.any():
            break
        _, pair, n = np.unique(symbol[:-1] * (known + 1) + symbol[1:], return_inverse=True, return_counts=True)
        # Frequent pairs first (by powers of two); among equals a fixed shuffle, so that equal stretches are parsed alike.
        order = np.lexsort((np.random.default_rng(len(n)).permutation(len(n)), np.log2(n).astype(int)))
        weight = np.empty_like(order)
        weight[order] = np.arange(1, len(n) + 1)
        weight = np.where(paired, weight[pair], 0)
        # Equal neighbours are one symbol repeated: every second pair of them is taken.
        group = np.cumsum(np.diff(weight, prepend=-1) != 0) - 1
        first = np.flatnonzero(np.diff(group, prepend=-1))
        peak = weight[first]
        top = (peak > np.append(0, peak[:-1])) & (peak > np.append(peak[1:], 0))
        chosen = np.flatnonzero(top[group] & ((np.arange(len(weight)) - first[group]) % 2 == 0))
        _, one, own = np.unique(pair[chosen], return_index=True, return_inverse=True)
        made.append(np.column_stack([start[chosen[one]], end[chosen[one]], end[chosen[one] + 1]]))
        places.append(np.column_stack([own + n_made, start[chosen]]))
        n_made += len(one)
        symbol[chosen] = known + own
        known += len(one)
        end[chosen] = end[chosen + 1]
        rest = np.ones(len(symbol), bool)
        rest[chosen + 1] = False
        symbol, start, end, stretch = symbol[rest], start[rest], end[rest], stretch[rest]
    empty = np.zeros((0, 3), np.int64)
    return np.concatenate([empty, *made]), np.concatenate([empty[:, :2], *places])


def common_words(data: bytes, i: int, j: int, most: int) -> int:
    """How many words from ``i`` and ``j`` on are equal, up to ``most``."""
    same, step = 0, 4
    while same < most:
        n = min(step, most - same)
        a, b = ID * (i + same), ID * (j + same)
        if data[a : a + ID * n] == data[b : b + ID * n]:
            same += n
            step *= 2
        else:
            most = same + n - 1
            step = max(1, n // 2)
    return same


def doubled_starts(data: bytes, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Each ``period`` with which ``data`` repeats its words from ``start`` at once, and how far that period holds.

    Only smallest periods are given. Once a period holds for ``reach`` words, no
    other one can begin before ``reach - period``, so few periods are compared.
    """
    head, at, free = data[ID * start : ID * start + ID], ID * start, 0
    half = ID * (start + (end - start) // 2) + ID
    while True:
        at = data.find(head, max(at + 1, ID * (start + free + 1)), half)
        if at < 0:
            return
        period = at // ID - start
        if at % ID == 0 and (reach := period + common_words(data, start, start + period, end - start - period)) >= 2 * period:
            yield period, reach
            free = reach - period


def runs_across(ahead: bytes, back: bytes, start: int, middle: int, end: int) -> set[tuple[int, int, int]]:
    """Runs ``(period, start, end)`` within ``start`` and ``end`` that cross ``middle``; ``back`` is ``ahead`` reversed."""
    n = len(ahead) // ID
    found = set()
    # A run of four periods has at least two of them on one side of the middle.
    for period, reach in doubled_starts(ahead, middle, end):
        found.add((period, middle - common_words(back, n - middle, n - middle - period, middle - start), middle + reach))
    for period, reach in doubled_starts(back, n - middle, n - start):
        found.add((period, middle - reach, middle + common_words(ahead, middle, middle - period, end - middle)))
    return {(p, a, b) for p, a, b in found if b - a >= max(MIN_WORDS, MIN_REPEATS * p)}


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs of many texts, as rows ``(start, length, period)`` by start, then period.

    ``words`` holds word ids of all texts in a row, ``texts`` the number of each word's text.
    """
    at, stretch = candidate_stretches(words, texts)
    symbols, places = grammar(words[at], stretch)
    ahead, back = words[at].astype("<u4").tobytes(), words[at][::-1].astype("<u4").tobytes()
    long = np.flatnonzero(symbols[:, 2] - symbols[:, 0] >= MIN_WORDS)
    across = [
        (number, period, a - start, b - start)
        for number, (start, middle, end) in zip(long.tolist(), symbols[long].tolist())
        for period, a, b in runs_across(ahead, back, start, middle, end)
    ]
    if not across:
        return np.zeros((0, 3), np.int64)
    # Every place of a symbol holds the symbol's runs.
    number, period, a, b = np.array(across).T
    places = places[np.argsort(places[:, 0], kind="stable")]
    begin = np.searchsorted(places[:, 0], number)
    times = np.searchsorted(places[:, 0], number, side="right") - begin
    of = np.repeat(np.arange(len(number)), times)
    start = places[begin[of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times), 1]
    a, b, period = start + a[of], start + b[of], period[of]
    # A part of a run lies within the whole one of the same period.
    order = np.lexsort((-b, a, period))
    a, b, period = a[order], b[order], period[order]
    reach = period * (len(words) + 1) + b
    whole = reach > np.append(-1, np.maximum.accumulate(reach)[:-1])
    a, b, period = at[a[whole]], at[b[whole] - 1] + 1, period[whole]
    order = np.lexsort((period, a))
    return np.column_stack([a, b - a, period])[order]


def without_runs(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are no repetition, joined by one space: of each run its first period stays."""
    if not len(runs):
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, gone in zip(words, np.cumsum(edge).tolist()) if not gone])


def search_texts(texts: list[list[bytes]]) -> Iterator[tuple[list, bytes]]:
    """The runs of every text and its words without them."""
    ids = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    words = np.fromiter((ids[w] for own in texts for w in own), np.int64, int(sizes.sum()))
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
    first = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(words)))
    for own, begin, a, b in zip(texts, first, cuts, cuts[1:]):
        found = runs[a:b] - [begin, 0, 0]
        yield [dict(zip(("start", "length", "period"), run)) for run in found.tolist()], without_runs(own, found)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every row of ``documents``.

    ``runs`` lists ``(start, length, period)`` by start, then period, counted in
    words from 0; words are separated by ASCII white space. ``collapsed`` is the
    text without repetitions, its words joined by one space. A null or empty
    text has no runs and an empty ``collapsed``. Repeated rows are searched each
    on their own, and columns other than ``doc_id`` and ``text`` are left out.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, size = [], [], 0
            for row, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
                texts.append((text or "").encode().split())
                ids.append(doc_id)
                size += len(texts[-1])
                if size >= BATCH_WORDS or row == len(batch):
                    runs, collapsed = zip(*search_texts(texts))
                    yield pd.DataFrame({"doc_id": ids, "runs": runs, "collapsed": [c.decode() for c in collapsed]})
                    texts, ids, size = [], [], 0

    return documents.select("doc_id", "text").mapInPandas(search, f"doc_id bigint, runs {RUNS}, collapsed string")
