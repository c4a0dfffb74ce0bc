"""Every job with a DuckDB statement of its result, compared over the same tables.

Runs on the smallest scale and on the small copy of the tables that holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tessera.plans import feed_jobs, graph_jobs, matrix_jobs, page_insight_jobs, stats_jobs, text_jobs
from tessera.streaming import jobs as stream_jobs
from tessera.streaming import text_jobs as text_stream_jobs
from tests.support import compare, duck

CASES = [
    (graph_jobs.adjacency_edges, graph_jobs.ADJACENCY_EDGES_SQL),
    (graph_jobs.reversed_edges, graph_jobs.REVERSED_EDGES_SQL),
    (graph_jobs.link_matrix_cells, graph_jobs.LINK_MATRIX_CELLS_SQL),
    (graph_jobs.starting_vector, graph_jobs.STARTING_VECTOR_SQL),
    (graph_jobs.normalized_weights, graph_jobs.NORMALIZED_WEIGHTS_SQL),
    (graph_jobs.weight_norm, graph_jobs.WEIGHT_NORM_SQL),
    (graph_jobs.edge_weights, graph_jobs.EDGE_WEIGHTS_SQL),
    (graph_jobs.edge_weights_map_side, graph_jobs.EDGE_WEIGHTS_SQL),
    (graph_jobs.titled_weights, graph_jobs.TITLED_WEIGHTS_SQL),
    (graph_jobs.out_degrees, graph_jobs.OUT_DEGREES_SQL),
    (graph_jobs.in_degrees, graph_jobs.IN_DEGREES_SQL),
    (graph_jobs.link_graph_summary, graph_jobs.LINK_GRAPH_SUMMARY_SQL),
    (graph_jobs.dangling_page_links, graph_jobs.DANGLING_PAGE_LINKS_SQL),
    (graph_jobs.pages_with_no_links, graph_jobs.PAGES_WITH_NO_LINKS_SQL),
    (graph_jobs.weights_zero_filled, graph_jobs.WEIGHTS_ZERO_FILLED_SQL),
    (graph_jobs.heaviest_pages, graph_jobs.HEAVIEST_PAGES_SQL),
    (graph_jobs.link_matvec, graph_jobs.LINK_MATVEC_SQL),
    (graph_jobs.eigenvector_centrality, graph_jobs.EIGENVECTOR_CENTRALITY_SQL),
    (graph_jobs.in_link_centrality, graph_jobs.IN_LINK_CENTRALITY_SQL),
    (graph_jobs.in_link_ranking, graph_jobs.IN_LINK_RANKING_SQL),
    (graph_jobs.centrality_zero_filled, graph_jobs.CENTRALITY_ZERO_FILLED_SQL),
    (graph_jobs.top_central_pages, graph_jobs.TOP_CENTRAL_PAGES_SQL),
    (graph_jobs.ranked_page_centrality, graph_jobs.RANKED_PAGE_CENTRALITY_SQL),
    (graph_jobs.most_central_page, graph_jobs.MOST_CENTRAL_PAGE_SQL),
    (graph_jobs.leader_by_iteration, graph_jobs.LEADER_BY_ITERATION_SQL),
    (graph_jobs.centrality_convergence, graph_jobs.CENTRALITY_CONVERGENCE_SQL),
    (graph_jobs.walk_counts, graph_jobs.WALK_COUNTS_SQL),
    (graph_jobs.walk_scores_job, graph_jobs.WALK_SCORES_JOB_SQL),
    (matrix_jobs.cell_sums, matrix_jobs.CELL_SUMS_SQL),
    (matrix_jobs.nonzero_cells, matrix_jobs.NONZERO_CELLS_SQL),
    (matrix_jobs.matrix_partial_products, matrix_jobs.MATRIX_PARTIAL_PRODUCTS_SQL),
    (matrix_jobs.sparse_product, matrix_jobs.SPARSE_PRODUCT_SQL),
    (matrix_jobs.filled_product, matrix_jobs.FILLED_PRODUCT_SQL),
    (matrix_jobs.cell_summary, matrix_jobs.CELL_SUMMARY_SQL),
    (matrix_jobs.matrix_text_round_trip, matrix_jobs.MATRIX_TEXT_ROUND_TRIP_SQL),
    (matrix_jobs.vector_text_round_trip, matrix_jobs.VECTOR_TEXT_ROUND_TRIP_SQL),
    (matrix_jobs.matvec_one_pass, matrix_jobs.MATVEC_ONE_PASS_SQL),
    (matrix_jobs.matvec_two_pass, matrix_jobs.MATVEC_TWO_PASS_SQL),
    (stats_jobs.feed_max, stats_jobs.FEED_MAX_SQL),
    (stats_jobs.feed_mean, stats_jobs.FEED_MEAN_SQL),
    (stats_jobs.feed_distinct_values, stats_jobs.FEED_DISTINCT_VALUES_SQL),
    (stats_jobs.feed_count_distinct, stats_jobs.FEED_COUNT_DISTINCT_SQL),
    (stats_jobs.integer_raw_distinct, stats_jobs.INTEGER_RAW_DISTINCT_SQL),
    (stats_jobs.feed_distribution, stats_jobs.FEED_DISTRIBUTION_SQL),
    (stats_jobs.feed_rank_histogram, stats_jobs.FEED_RANK_HISTOGRAM_SQL),
    (stats_jobs.feed_sketch_bitmap, stats_jobs.FEED_SKETCH_BITMAP_SQL),
    (stats_jobs.feed_fm_estimate, stats_jobs.FEED_FM_ESTIMATE_SQL),
    (stats_jobs.feed_fm_estimate_alt, stats_jobs.FEED_FM_ESTIMATE_ALT_SQL),
    (stats_jobs.hourly_stats, stats_jobs.HOURLY_STATS_SQL),
    (stats_jobs.daily_sketch, stats_jobs.DAILY_SKETCH_SQL),
    (stats_jobs.integer_lines, stats_jobs.INTEGER_LINES_SQL),
    (stats_jobs.integer_file_stats, stats_jobs.INTEGER_FILE_STATS_SQL),
    (stats_jobs.integer_distinct_values, stats_jobs.INTEGER_DISTINCT_VALUES_SQL),
    (stats_jobs.integer_stats_by_file, stats_jobs.INTEGER_STATS_BY_FILE_SQL),
    (text_jobs.adjacency_lines, text_jobs.ADJACENCY_LINES_SQL),
    (text_jobs.title_lines, text_jobs.TITLE_LINES_SQL),
    (text_jobs.vector_lines, text_jobs.VECTOR_LINES_SQL),
    (text_jobs.matrix_lines, text_jobs.MATRIX_LINES_SQL),
    (text_jobs.line_quarantine_report, text_jobs.LINE_QUARANTINE_REPORT_SQL),
    (text_jobs.text_matrix_cell_sums, text_jobs.TEXT_MATRIX_CELL_SUMS_SQL),
    (text_jobs.text_matvec_one_pass, text_jobs.TEXT_MATVEC_ONE_PASS_SQL),
    (text_stream_jobs.text_tick_stats, text_stream_jobs.TEXT_TICK_STATS_SQL),
    (page_insight_jobs.related_pages, page_insight_jobs.RELATED_PAGES_SQL),
    (feed_jobs.late_arrivals, feed_jobs.LATE_ARRIVALS_SQL),
    (stream_jobs.window_counts, stream_jobs.WINDOW_COUNTS_SQL),
    (stream_jobs.window_max, stream_jobs.WINDOW_MAX_SQL),
    (stream_jobs.window_mean, stream_jobs.WINDOW_MEAN_SQL),
    (stream_jobs.window_fm, stream_jobs.WINDOW_FM_SQL),
    (stream_jobs.window_stats, stream_jobs.WINDOW_STATS_SQL),
    (stream_jobs.fm_vs_exact_by_window, stream_jobs.FM_VS_EXACT_BY_WINDOW_SQL),
    (stream_jobs.dedup_window_stats, stream_jobs.DEDUP_WINDOW_STATS_SQL),
    (stream_jobs.ingest_number_stream, stream_jobs.INGEST_NUMBER_STREAM_SQL),
    (stream_jobs.integer_stats_incremental, stream_jobs.INTEGER_STATS_INCREMENTAL_SQL),
]


def _folders(data_root):
    return [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root, d))]


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in _folders(data_root)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, connections, folder, job, sql):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    got = job(spark, os.path.join(data_root, folder)).toPandas()
    want = connections[folder].execute(sql).df()
    assert compare(got, want) is None, compare(got, want)
