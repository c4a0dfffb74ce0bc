"""Exact counts of long walks, and the leader that no later round can change.

The number of walks grows with every step and soon has more digits than any
number type holds. Counts are therefore kept as whole numbers of 9 digits each, least
first. A step sums each part over a node's links and then carries what exceeds
9 digits to the next part, which leaves room for the sums of a billion links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import adjacency_to_edges
from tessera.operators.ranking import SCORE_DECIMALS
from tessera.plans.link_analysis import start_vector, with_labels
from tessera.plans.link_blocks import NO_ID, ROUNDS_PER_CHECKPOINT, Block, LinkBlocks, ask, dealt, from_targets, started
from tessera.sources import tables

PART_DIGITS = 9
WALK_LENGTH = 20
LEADER_ROUNDS = 100
#: Rounds between two attempts to prove that the leader stays.
CHECK_EVERY = 5
#: Share by which a leader must stay ahead to count as settled; far above rounding errors of the scores.
SAFE_LEAD = 1e-5

_DIGITS = f"""
regexp_replace(array_join(transform(reverse(value), p -> lpad(cast(p as string), {PART_DIGITS}, '0')), ''), '^0+(?=.)', '')
"""


def long_walks(spark: SparkSession, edges: DataFrame, nodes: DataFrame, length: int = WALK_LENGTH) -> DataFrame:
    """Walks of exactly ``length`` edges from each node to a node of ``nodes (page_id)``.

    Returns ``(page_id, n_walks)`` for nodes with such a walk; ``n_walks`` is the
    exact count in decimal digits, however many. Repeated edges give distinct walks.
    """
    if length < 1:
        return nodes.select("page_id", F.lit("1").alias("n_walks"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, counts in zip(*(c.to_pylist() for c in batch.columns)):
                ids, counts = np.frombuffer(ids, "i8"), np.frombuffer(counts, "i8")
                bounds = np.arange(len(ids) + 1, dtype="i4") * (len(counts) // max(len(ids), 1))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(bounds, counts)], ["id", "value"])

    def packed(block: Block, messages: list[tuple]) -> Iterator[tuple]:
        counts, _ = ways_on(block, messages)
        some = counts.any(axis=0)
        yield block.ids[some].tobytes(), counts[:, some].T.tobytes()

    with LinkBlocks(edges) as links:
        start = nodes.where("page_id is not null").select("page_id", F.lit(1.0).alias("value"))
        moving = links.passed_on(dealt(start, links.n), no_way_yet, ask)
        for _ in range(length - 1):
            moving = links.passed_on(moving, ways_on, ask)
        counts = spark.createDataFrame(links.with_blocks(moving, packed), "ids binary, counts binary").checkpoint()
    found = counts.mapInArrow(unpacked, "id long, value array<long>")
    return found.select(F.nullif("id", F.lit(NO_ID)).alias("page_id"), F.expr(_DIGITS).alias("n_walks"))


def no_way_yet(block: Block, parts: list[tuple]) -> tuple[np.ndarray, None]:
    """How often each node of a block was given, as counts of one part."""
    scores, power = started(block, parts)
    return np.ldexp(np.nan_to_num(scores), power).astype("i8")[None], None


def ways_on(block: Block, messages: list[tuple]) -> tuple[np.ndarray, None]:
    """For each node the sum of the counts it links to, one row for each part."""
    received = {sender: counts for sender, counts, _ in messages}
    depth = max((len(counts) for counts in received.values()), default=1)
    ends = np.zeros((depth, max((places.stop for places in block.needed.values()), default=0)), "i8")
    for owner, places in block.needed.items():
        ends[: len(received[owner]), places] = received[owner]
    sums = np.zeros((depth + 1, len(block.ids)), "i8")
    for part in range(depth):
        np.add.at(sums[part], block.source, ends[part, block.target])
    for part in range(depth):
        sums[part + 1] += sums[part] // 10**PART_DIGITS
        sums[part] %= 10**PART_DIGITS
    return sums if sums[-1].any() else sums[:-1], None


def _asked(block: Block, held: list[tuple]) -> Iterator[tuple]:
    return ask(block, *held[0])


def _on_scale(scores: np.ndarray, power: int | None, top: int) -> np.ndarray:
    """Scores of a block in units of ``2 ** top``, 0 where a node has none."""
    return np.ldexp(np.nan_to_num(scores), max((power or 0) - top, -5000))


def two_best(links: LinkBlocks, held: RDD) -> list[tuple[float, int]]:
    """The scores and ids of the two best nodes, best first; scores have length 1 and are compared as rounded."""
    sizes = links.with_blocks(held, lambda _, own: [(float(np.nansum(own[0][0] ** 2)), own[0][1] or 0)]).collect()
    top = max((power for size, power in sizes if size), default=0)
    length = math.sqrt(sum(math.ldexp(size, max(2 * (power - top), -5000)) for size, power in sizes if size))
    if not length:
        return []

    def best_of(block: Block, own: list[tuple]) -> list[tuple]:
        scores = _on_scale(*own[0], top) / length
        places = np.flatnonzero(~np.isnan(own[0][0]))
        keys = -np.round(scores[places], SCORE_DECIMALS)
        if len(keys) > 2:
            near = keys <= np.partition(keys, 1)[1]
            places, keys = places[near], keys[near]
        order = np.lexsort((block.ids[places], keys))[:2]
        return [(float(keys[i]), int(block.ids[places[i]]), float(scores[places[i]])) for i in order]

    return [(score, node) for _, node, score in sorted(links.with_blocks(held, best_of).collect())[:2]]


def gain_on_leader(links: LinkBlocks, held: RDD, previous: RDD, leader: int, allowed: float) -> float:
    """A factor that no node gains on ``leader`` per round, in any round after ``held``.

    Links only add up scores. So if no score grows by more than ``b`` in the next
    round, none does later. And if some nodes grow by at least ``a`` on each other's
    scores alone, they do so in every later round. The factor is ``b / a``, taken
    over nodes whose growth since ``previous`` comes near the largest, with half of
    the ``allowed`` factor to spare. It is infinite if the leader is not among them.
    """
    top = max(links.with_blocks(held.union(previous), lambda _, own: [max(power or 0 for _, power in own)]).collect())

    def growth(own: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        now, before = (_on_scale(*scores, top) for scores in own)
        return now, np.divide(now, before, out=np.zeros(len(now)), where=before > 0)

    both = held.union(previous)
    most_grown = max(links.with_blocks(both, lambda _, own: [float(growth(own)[1].max(initial=0.0))]).collect())
    enough = most_grown / math.sqrt(allowed)

    def split(own: list[tuple]) -> np.ndarray:
        """All scores, and those of nodes that grow enough."""
        now, grown = growth(own)
        return np.array([now, np.where(grown >= enough, now, 0.0)])

    def compared(block: Block, items: list[tuple]) -> list[tuple]:
        now, strong = split([item for item in items if len(item) == 2])
        received = {item[0]: item[1] for item in items if len(item) == 3}
        ends = np.concatenate([received[owner] for owner in block.needed] or [np.zeros((2, 0))], axis=1)
        after, kept = (np.bincount(block.source, e[block.target], len(now)) for e in ends)
        held, firm = now > 0, strong > 0
        most = np.max(after[held] / now[held], initial=0.0)
        least = np.min(kept[firm] / strong[firm], initial=math.inf)
        return [(bool((after[~held] > 0).any()), float(most), float(least), bool((block.ids[firm] == leader).any()))]

    sent = links.deal(links.with_blocks(both, lambda block, own: ask(block, split(own), 0)))
    new, most, least, leads = zip(*links.with_blocks(both.union(sent), compared).collect())
    return max(most) / min(least) if min(least) and any(leads) and not any(new) else math.inf


def settled_leader(spark: SparkSession, edges: DataFrame, labels: DataFrame, rounds: int = LEADER_ROUNDS) -> DataFrame:
    """The node that leads after ``rounds`` rounds of centrality, without the rounds that can't change it.

    Every few rounds the runner-up's distance is compared with what any node can
    gain on the leader in the rounds that remain; the search ends once that is too
    little. Returns ``(page_id, title, leads_since, settled_in, rounds)``; no row if
    all nodes drop out.
    """
    leader, since, settled = None, 0, 0
    with LinkBlocks(edges) as links:
        held = links.kept(dealt(start_vector(labels.select("page_id")).where("id is not null"), links.n), started)
        for settled in range(1, rounds + 1):
            previous, held = held, links.kept(links.deal(links.with_blocks(held, _asked)), from_targets)
            if settled % ROUNDS_PER_CHECKPOINT == 0:
                held.checkpoint()
            best = two_best(links, held)
            if not best:
                leader = None
                break
            if best[0][1] != leader:
                leader, since = best[0][1], settled
            behind = best[1][0] / best[0][0] if len(best) > 1 else SAFE_LEAD
            left = rounds - settled
            if left and settled % CHECK_EVERY == 0 and behind < 1 - SAFE_LEAD:
                allowed = ((1 - SAFE_LEAD) / max(behind, SAFE_LEAD)) ** (1 / left)
                if gain_on_leader(links, held, previous, leader, allowed) < allowed:
                    break
            previous.unpersist()
        held.unpersist()
    found = [] if leader in (None, NO_ID) else [(leader, since, settled, rounds)]
    row = spark.createDataFrame(found, "page_id bigint, leads_since int, settled_in int, rounds int")
    return with_labels(row, labels, "page_id").select("page_id", "title", "leads_since", "settled_in", "rounds")


def long_walk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ways of exactly 20 clicks from every page, to see where readers can go on and on: ``(page_id, n_walks)``."""
    edges = adjacency_to_edges(tables.page_links(spark, data_dir))
    return long_walks(spark, edges, tables.page_ids(spark, data_dir))


def settled_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most central page after 100 rounds, without running the rounds that can't change it."""
    edges = adjacency_to_edges(tables.page_links(spark, data_dir))
    return settled_leader(spark, edges, tables.page_titles(spark, data_dir))
