"""Link-graph jobs over the page tables.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame. Iterative jobs cut lineage with reliable checkpoints in
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, linalg
from tessera.operators.ranking import global_rank, top_k
from tessera.plans import link_analysis as la
from tessera.plans.centrality import broadcast_plan, build_link_matrix, propagate
from tessera.sources import tables
from tessera.sources.writers import read_vector_text, write_vector_text
from tessera.session import new_work_dir

CENTRALITY_ROUNDS = la.CENTRALITY_ROUNDS


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency_to_edges(tables.page_links(spark, data_dir))


def centrality_scores(
    spark: SparkSession, edges: DataFrame, nodes: DataFrame, rounds: int = CENTRALITY_ROUNDS
) -> DataFrame:
    """Normalised power iteration from ``1/N`` on ``nodes``: ``(page_id, score)``."""
    return la.eigenvector_centrality(spark, edges, nodes, rounds)


# ---------------------------------------------------------------- edge views


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbour."""
    return _edges(spark, data_dir)


def reversed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transposed edge multiset."""
    return graph.reverse_edges(_edges(spark, data_dir))


def link_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 adjacency matrix ``(i, j, value)``."""
    return graph.edges_to_matrix(_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing edges per page, repeats included."""
    return graph.out_degree(tables.page_links(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edges per destination, pages or not."""
    return graph.in_degree(_edges(spark, data_dir))


def link_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the link graph."""
    return graph.graph_summary(tables.page_links(spark, data_dir), tables.page_ids(spark, data_dir))


def dangling_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges to ids without a page row, with their multiplicity."""
    return graph.dangling_links(_edges(spark, data_dir), tables.page_ids(spark, data_dir))


def pages_with_no_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that list no neighbour, with their titles."""
    return graph.pages_without_links(tables.page_titles(spark, data_dir), tables.page_links(spark, data_dir))


# ---------------------------------------------------------------- weights


def starting_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """``1/N`` for every page: ``(page_id, value)``."""
    return linalg.uniform_vector(tables.page_ids(spark, data_dir), "page_id")


def normalized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight vector scaled to unit length: ``(page_id, value)``."""
    v = tables.weight_vector(spark, data_dir)
    return linalg.l2_normalize(v).select(F.col("id").alias("page_id"), "value")


def weight_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of the weight vector."""
    return linalg.l2_norm(tables.weight_vector(spark, data_dir))


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge with its destination's weight; edges to unweighted pages vanish."""
    return graph.neighbor_scores(_edges(spark, data_dir), tables.weight_vector(spark, data_dir))


def edge_weights_map_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`edge_weights`, but edges stay where they are read while the weights are few enough to broadcast."""
    return graph.neighbor_scores_broadcast(_edges(spark, data_dir), tables.weight_vector(spark, data_dir))


def edge_weights_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge with its destination's weight, failing on a destination with no weight row."""
    stored = tables.page_weights(spark, data_dir).select(
        F.col("page_id").alias("id"), F.col("weight").alias("value")
    )
    return graph.neighbor_scores_strict(_edges(spark, data_dir), stored)


def titled_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weight row with its page title: ``(page_id, title, weight)``."""
    w = tables.page_weights(spark, data_dir)
    return graph.attach_labels(w, tables.page_titles(spark, data_dir)).select("page_id", "title", "weight")


def weights_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight vector over all pages, 0.0 where a page has no weight."""
    w = tables.weight_vector(spark, data_dir).withColumnRenamed("id", "page_id")
    return linalg.zero_fill(w, tables.page_ids(spark, data_dir), ["page_id"])


def heaviest_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest weights, ties to the lower page id: ``(rank, page_id, weight)``."""
    w = tables.page_weights(spark, data_dir).where(F.col("weight").isNotNull())
    best = top_k(w, [F.col("weight").desc(), F.col("page_id").asc()], k)
    return best.select("rank", "page_id", "weight")


def link_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """``y = A x`` with repeated links counted, x the weight vector: ``(page_id, value)``."""
    weighted = graph.weighted_edges(_edges(spark, data_dir))
    y = linalg.matvec(weighted, tables.weight_vector(spark, data_dir))
    return y.select(F.col("id").alias("page_id"), "value")


# ---------------------------------------------------------------- centrality


def eigenvector_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores after 10 normalised rounds over outgoing links: ``(page_id, score)``."""
    return la.eigenvector_centrality(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir))


def in_link_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the reversed graph, so pages score by the pages linking to them."""
    edges = graph.reverse_edges(_edges(spark, data_dir))
    return la.eigenvector_centrality(spark, edges, tables.page_ids(spark, data_dir))


def centrality_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for every page, 0.0 for pages that dropped out."""
    scores = eigenvector_centrality(spark, data_dir)
    pages = tables.page_ids(spark, data_dir)
    return pages.join(scores, "page_id", "left").select(
        "page_id", F.coalesce(F.col("score"), F.lit(0.0)).alias("score")
    )


def top_central_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scored pages with titles: ``(rank, page_id, title, score)``."""
    return la.most_central(spark, _edges(spark, data_dir), tables.page_titles(spark, data_dir), k=k)


def _labelled_ranking(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    ranked = global_rank(scores, la.ranking_order())
    titled = ranked.join(tables.page_titles(spark, data_dir), "page_id", "left")
    return titled.select("page_id", "title", "score", F.col("rank").cast("bigint"))


def ranked_page_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored page with title and consecutive rank: ``(page_id, title, score, rank)``."""
    return _labelled_ranking(spark, data_dir, eigenvector_centrality(spark, data_dir))


def in_link_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page scored on the reversed graph, with title and consecutive rank.

    Ranks pages by the pages that link to them: ``(page_id, title, score, rank)``,
    ties at 12 decimals going to the lower id.
    """
    return _labelled_ranking(spark, data_dir, in_link_centrality(spark, data_dir))


def most_central_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top page after 10 rounds with its title: ``(page_id, title, score)``."""
    return top_central_pages(spark, data_dir, k=1).select("page_id", "title", "score")


def leader_by_iteration(spark: SparkSession, data_dir: str, rounds: int = 6) -> DataFrame:
    """The top page after each of the first ``rounds`` rounds: ``(round, page_id, score)``."""
    return la.leaders_by_round(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir), rounds)


def centrality_convergence(spark: SparkSession, data_dir: str, rounds: int = CENTRALITY_ROUNDS) -> DataFrame:
    """Per round: nodes still scored and the distance moved: ``(round, n_scored, delta)``."""
    return la.convergence_trace(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir), rounds)


def centrality_until_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-9, max_rounds: int = 100
) -> DataFrame:
    """Iterate until a round moves the vector less than ``tolerance`` or ``max_rounds`` pass.

    Returns ``(page_id, score, n_rounds)``.
    """
    edges, pages = _edges(spark, data_dir), tables.page_ids(spark, data_dir)
    return la.iterate_until_converged(spark, edges, pages, tolerance, max_rounds)


def shifted_centrality(spark: SparkSession, data_dir: str, rounds: int = 500) -> DataFrame:
    """Normalised iteration of ``A + I``: every page keeps its own score each round."""
    return la.shifted_centrality(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir), rounds)


# ---------------------------------------------------------------- walks


def walk_counts(spark: SparkSession, data_dir: str, max_length: int = 3) -> DataFrame:
    """Walks of length 1..``max_length`` from each page ending at a page: ``(page_id, k, n_walks)``."""
    return la.walk_counts(spark, _edges(spark, data_dir), tables.page_ids(spark, data_dir), max_length)


def walk_scores_job(spark: SparkSession, data_dir: str, steps: int = 2, out_dir: str | None = None) -> DataFrame:
    """Unnormalised steps ``x <- A x`` from ``1/N``, each step written as text.

    Step ``s`` is written to ``<out_dir>/step-<s>`` as ``page_id<TAB>value``
    lines in id order, and step ``s + 1`` reads that text back, so every
    step's vector stays on disk. Returns the last step's vector read back.
    """
    out_dir = out_dir or new_work_dir(spark, "walk_scores")
    pages = tables.page_ids(spark, data_dir)
    x = la.start_vector(pages)
    with build_link_matrix(spark, _edges(spark, data_dir)) as m:
        first, later = broadcast_plan(m, x)
        for s in range(1, steps + 1):
            path = f"{out_dir}/step-{s}"
            write_vector_text(propagate(m, x, broadcast_vector=first if s == 1 else later), path, mode="errorifexists")
            x = read_vector_text(spark, path)
    return x.select(F.col("id").alias("page_id"), "value")


# ---------------------------------------------------------------- the same results in DuckDB SQL
#
# Each constant states in plain SQL what the job of the same subject returns,
# over the tables registered as views under their own names. Tests run them
# in DuckDB and compare the results with the Spark jobs.

_EDGES = "(SELECT page_id AS src, unnest(neighbors) AS dst FROM page_links)"

ADJACENCY_EDGES_SQL = f"SELECT src, dst FROM {_EDGES}"

REVERSED_EDGES_SQL = f"SELECT dst AS src, src AS dst FROM {_EDGES}"

LINK_MATRIX_CELLS_SQL = f"SELECT DISTINCT src AS i, dst AS j, 1.0::DOUBLE AS value FROM {_EDGES}"

STARTING_VECTOR_SQL = "SELECT page_id, 1.0 / count(*) OVER () AS value FROM page_titles"

NORMALIZED_WEIGHTS_SQL = """
SELECT page_id, CASE WHEN norm > 0 THEN weight / norm END AS value
FROM page_weights, (SELECT sqrt(sum(weight * weight)) AS norm FROM page_weights)
WHERE weight IS NOT NULL
"""

WEIGHT_NORM_SQL = "SELECT coalesce(sqrt(sum(weight * weight)), 0.0) AS norm FROM page_weights"

EDGE_WEIGHTS_SQL = f"""
SELECT e.src, e.dst, w.weight AS value
FROM {_EDGES} e JOIN page_weights w ON w.page_id = e.dst
WHERE w.weight IS NOT NULL
"""

TITLED_WEIGHTS_SQL = """
SELECT w.page_id, t.title, w.weight
FROM page_weights w LEFT JOIN page_titles t ON t.page_id = w.page_id
"""

OUT_DEGREES_SQL = """
SELECT page_id, sum(len(neighbors))::BIGINT AS degree
FROM page_links GROUP BY page_id HAVING sum(len(neighbors)) > 0
"""

IN_DEGREES_SQL = f"SELECT dst AS page_id, count(*) AS degree FROM {_EDGES} GROUP BY dst"

LINK_GRAPH_SUMMARY_SQL = f"""
WITH e AS {_EDGES},
touched AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT
  (SELECT count(*) FROM page_titles) AS n_pages,
  (SELECT count(*) FROM page_links) AS n_link_rows,
  (SELECT count(*) FROM e) AS n_edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS n_distinct_edges,
  (SELECT count(*) FROM e WHERE src = dst) AS n_self_loops,
  (SELECT count(*) FROM e ANTI JOIN page_titles t ON t.page_id = e.dst) AS n_dangling,
  (SELECT count(*) FROM page_titles p ANTI JOIN touched ON touched.id = p.page_id) AS n_isolated
"""

DANGLING_PAGE_LINKS_SQL = f"""
SELECT e.src, e.dst, count(*) AS n
FROM {_EDGES} e ANTI JOIN page_titles t ON t.page_id = e.dst
GROUP BY e.src, e.dst
"""

PAGES_WITH_NO_LINKS_SQL = """
SELECT p.page_id, p.title
FROM page_titles p ANTI JOIN (SELECT page_id FROM page_links WHERE len(neighbors) > 0) l
  ON l.page_id = p.page_id
"""

WEIGHTS_ZERO_FILLED_SQL = """
SELECT coalesce(t.page_id, w.page_id) AS page_id, coalesce(w.weight, 0.0) AS value
FROM page_titles t
FULL JOIN (SELECT page_id, weight FROM page_weights WHERE weight IS NOT NULL) w
  ON t.page_id = w.page_id
"""

HEAVIEST_PAGES_SQL = """
SELECT row_number() OVER (ORDER BY weight DESC, page_id)::INT AS rank, page_id, weight
FROM page_weights WHERE weight IS NOT NULL
ORDER BY rank LIMIT 10
"""

LINK_MATVEC_SQL = f"""
SELECT e.src AS page_id, sum(w.weight) AS value
FROM {_EDGES} e JOIN page_weights w ON w.page_id = e.dst
WHERE w.weight IS NOT NULL
GROUP BY e.src
"""


def power_iteration_sql(rounds: int, edges: str = _EDGES, normalise: bool = True) -> str:
    """SQL CTEs ``x0 .. x<rounds>`` of the power iteration, each round materialised.

    ``x0`` is ``1/N`` over page_titles. Each round joins the edge multiset on
    the destination and sums per source; normalised rounds divide by the
    Euclidean norm.
    """
    ctes = [
        f"e AS MATERIALIZED {edges}",
        "x0 AS MATERIALIZED (SELECT page_id AS id, 1.0 / (SELECT count(*) FROM page_titles) AS v FROM page_titles)",
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"y{r} AS MATERIALIZED (SELECT e.src AS id, sum(x.v) AS v FROM e JOIN x{r - 1} x ON e.dst = x.id GROUP BY e.src)"
        )
        if normalise:
            ctes.append(f"x{r} AS MATERIALIZED (SELECT id, v / (SELECT sqrt(sum(v * v)) FROM y{r}) AS v FROM y{r})")
        else:
            ctes.append(f"x{r} AS MATERIALIZED (SELECT id, v FROM y{r})")
    return "WITH " + ",\n".join(ctes)


_TEN_ROUNDS = power_iteration_sql(CENTRALITY_ROUNDS)

EIGENVECTOR_CENTRALITY_SQL = _TEN_ROUNDS + "\nSELECT id AS page_id, v AS score FROM x10"

IN_LINK_CENTRALITY_SQL = (
    power_iteration_sql(CENTRALITY_ROUNDS, f"(SELECT dst AS src, src AS dst FROM {_EDGES})")
    + "\nSELECT id AS page_id, v AS score FROM x10"
)

IN_LINK_RANKING_SQL = (
    power_iteration_sql(CENTRALITY_ROUNDS, f"(SELECT dst AS src, src AS dst FROM {_EDGES})")
    + """
SELECT id AS page_id, t.title, v AS score, row_number() OVER (ORDER BY round(v, 12) DESC, id) AS rank
FROM x10 LEFT JOIN page_titles t ON t.page_id = x10.id
"""
)

CENTRALITY_ZERO_FILLED_SQL = (
    _TEN_ROUNDS
    + "\nSELECT p.page_id, coalesce(x10.v, 0.0) AS score FROM page_titles p LEFT JOIN x10 ON x10.id = p.page_id"
)

TOP_CENTRAL_PAGES_SQL = _TEN_ROUNDS + """
SELECT row_number() OVER (ORDER BY round(v, 12) DESC, id)::INT AS rank, id AS page_id, t.title, v AS score
FROM x10 LEFT JOIN page_titles t ON t.page_id = x10.id
ORDER BY rank LIMIT 10
"""

RANKED_PAGE_CENTRALITY_SQL = _TEN_ROUNDS + """
SELECT id AS page_id, t.title, v AS score, row_number() OVER (ORDER BY round(v, 12) DESC, id) AS rank
FROM x10 LEFT JOIN page_titles t ON t.page_id = x10.id
"""

MOST_CENTRAL_PAGE_SQL = _TEN_ROUNDS + """
SELECT id AS page_id, t.title, v AS score
FROM x10 LEFT JOIN page_titles t ON t.page_id = x10.id
ORDER BY round(v, 12) DESC, id LIMIT 1
"""

LEADER_BY_ITERATION_SQL = power_iteration_sql(6) + "\n" + "\nUNION ALL\n".join(
    f"(SELECT {r}::INT AS round, id AS page_id, v AS score FROM x{r} ORDER BY round(v, 12) DESC, id LIMIT 1)"
    for r in range(1, 7)
)

CENTRALITY_CONVERGENCE_SQL = _TEN_ROUNDS + "\n" + "\nUNION ALL\n".join(
    f"""SELECT {r}::INT AS round, count(a.id) AS n_scored,
  sqrt(sum((coalesce(a.v, 0.0) - coalesce(b.v, 0.0)) ^ 2)) AS delta
FROM x{r} a FULL JOIN x{r - 1} b ON a.id = b.id"""
    for r in range(1, CENTRALITY_ROUNDS + 1)
)

WALK_SCORES_JOB_SQL = (
    power_iteration_sql(2, normalise=False) + "\nSELECT id AS page_id, v AS value FROM x2"
)

WALK_COUNTS_SQL = f"""
WITH e AS MATERIALIZED {_EDGES},
w1 AS MATERIALIZED (
  SELECT e.src AS id, count(*)::HUGEINT AS n FROM e JOIN page_titles p ON p.page_id = e.dst GROUP BY e.src),
w2 AS MATERIALIZED (SELECT e.src AS id, sum(w1.n) AS n FROM e JOIN w1 ON w1.id = e.dst GROUP BY e.src),
w3 AS MATERIALIZED (SELECT e.src AS id, sum(w2.n) AS n FROM e JOIN w2 ON w2.id = e.dst GROUP BY e.src)
SELECT id AS page_id, 1::INT AS k, n::DECIMAL(38,0) AS n_walks FROM w1
UNION ALL SELECT id, 2, n::DECIMAL(38,0) FROM w2
UNION ALL SELECT id, 3, n::DECIMAL(38,0) FROM w3
"""
