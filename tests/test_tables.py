"""The jobs over the sf0.001 tables against their reference SQL in DuckDB."""

import glob
import math
import os

import duckdb
import pytest

from tessera.plans import clustering, graphs, histograms, joins

CASES = [
    (histograms.pixel_color_histogram, histograms.COLOR_HISTOGRAM_SQL),
    (histograms.pixel_channels, histograms.PIXEL_CHANNELS_SQL),
    (histograms.green_channel_histogram, histograms.GREEN_HISTOGRAM_SQL),
    (histograms.pixel_histogram_by_frequency, histograms.HISTOGRAM_BY_FREQUENCY_SQL),
    (histograms.pixel_histogram_lines, histograms.HISTOGRAM_LINES_SQL),
    (histograms.blue_channel_histogram_sql, histograms.BLUE_HISTOGRAM_SQL),
    (histograms.merged_pixel_histograms, histograms.MERGED_HISTOGRAM_SQL),
    (histograms.upserted_histogram_table, histograms.MERGED_HISTOGRAM_SQL),
    (graphs.adjacency_triangles, graphs.TRIANGLE_COUNTS_SQL),
    (histograms.lenient_pixel_lines, histograms.LENIENT_PIXELS_SQL),
    (histograms.untyped_pixel_lines, histograms.UNTYPED_PIXEL_LINES_SQL),
    (histograms.quarantined_pixel_lines, histograms.VALID_PIXEL_LINES_SQL),
    (joins.employee_department_pairs, joins.EMPLOYEE_DEPARTMENT_SQL),
    (joins.department_headcount, joins.DEPARTMENT_HEADCOUNT_SQL),
    (joins.unmatched_employees, joins.UNMATCHED_EMPLOYEES_SQL),
    (graphs.adjacency_edge_rows, graphs.ADJACENCY_EDGES_SQL),
    (graphs.adjacency_vertices, graphs.GRAPH_VERTICES_SQL),
    (graphs.one_round_labels, graphs.PROPAGATE_ONCE_SQL),
    (graphs.five_round_labels, graphs.FIVE_ROUND_LABELS_SQL),
    (graphs.five_round_labels_declared_only, graphs.LABELS_DECLARED_ONLY_SQL),
    (graphs.five_round_labels_from_edges, graphs.LABELS_FROM_EDGES_SQL),
    (graphs.label_snapshots, graphs.LABEL_SNAPSHOTS_SQL),
    (graphs.component_sizes_from_edges, graphs.FROM_EDGES_SIZES_SQL),
    (graphs.adjacency_components, graphs.CONNECTED_COMPONENTS_SQL),
    (graphs.adjacency_components_overview, graphs.COMPONENTS_OVERVIEW_SQL),
    (graphs.unconverged_vertices, graphs.UNCONVERGED_VERTICES_SQL),
    (graphs.min_reach_labels, graphs.MIN_REACH_SQL),
    (graphs.link_distances, graphs.SHORTEST_PATHS_SQL),
    (graphs.link_triplets, graphs.LINK_TRIPLETS_SQL),
    (graphs.link_reach_summary, graphs.REACH_SUMMARY_SQL),
    (clustering.nearest_initial_centroid, clustering.NEAREST_INITIAL_CENTROID_SQL),
    (clustering.nearest_neighbours, clustering.NEAREST_NEIGHBOURS_SQL),
    (graphs.adjacency_communities, graphs.COMMUNITIES_SQL),
    (graphs.missing_adjacency_links, graphs.MISSING_LINKS_SQL),
    (histograms.pixel_channel_summary, histograms.CHANNEL_SUMMARY_SQL),
    (graphs.label_round_profile, graphs.LABEL_ROUND_PROFILE_SQL),
]


def norm(v):
    if isinstance(v, float):
        return ("inf", v > 0) if math.isinf(v) else round(v, 6)
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_small, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_small, duck, job, sql):
    df = job(spark, sf_small)
    assert rows(df.collect()) == rows(duck.execute(sql).fetchall())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
