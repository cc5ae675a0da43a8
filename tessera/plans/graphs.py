"""Graph jobs over the ``graph_lines`` adjacency table, the ``links`` edge
table and adjacency text files.

``graph_lines`` rows are adjacency lines ``vertex,neighbour,...``; a vertex
may have several lines and neighbours may have no line of their own.
``links(src_id, dst_id, weight)`` are weighted directed edges.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import fresh_dir, table_path
from tessera.operators.graph import (
    adjacency_edges,
    bounded_labels,
    component_sizes,
    components_summary,
    connected_components,
    declared_vertices,
    edge_endpoints,
    graph_vertices,
    initial_distances,
    iterate_messages,
    merge_adjacency,
    page_rank,
    path_parents,
    reach_summary,
    rounds_to_settle,
    shortest_paths,
    triangle_counts,
    triplets,
)
from tessera.operators.neighbourhoods import communities, missing_links
from tessera.operators.reach import neighbourhood_sizes
from tessera.operators.routes import route_loads
from tessera.operators.states import commit_folder, snapshot_exists
from tessera.operators.structure import core_numbers, spanning_forest, strong_components
from tessera.sources.generators import lognormal_graph
from tessera.sources.sinks import write_key_value, write_lines
from tessera.sources.text import parse_adjacency, read_adjacency, validate_adjacency

SOURCE_VERTEX = 42
LOG = logging.getLogger(__name__)


def graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "graph_lines"))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_lines`` parsed strictly into ``(id, neighbors)`` rows."""
    return parse_adjacency(graph_lines(spark, data_dir))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "links"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``links`` as ``(src, dst, weight)`` edge rows."""
    return links(spark, data_dir).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), F.col("weight")
    )


# ------------------------------------------------------------ adjacency


def adjacency_edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per listed neighbour."""
    return adjacency_edges(adjacency(spark, data_dir))


def merged_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared vertex with its merged, distinct neighbours."""
    return merge_adjacency(adjacency(spark, data_dir))


def adjacency_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id of the adjacency table, flagged when it has a line."""
    return graph_vertices(adjacency(spark, data_dir))


def quarantine_adjacency(lines: DataFrame, output: str, line_col: str = "line") -> tuple[DataFrame, DataFrame, dict]:
    """Split adjacency text into parsed rows and a quarantine of malformed
    lines, both written by one scan to ``output`` (partitioned by status)."""
    tagged = validate_adjacency(lines, line_col=line_col)
    out = tagged.select(
        F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
        "id",
        "neighbors",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        "reason",
    )
    out.write.partitionBy("status").parquet(output)
    stored = lines.sparkSession.read.parquet(output)
    valid = stored.where(F.col("status") == "valid").select("id", "neighbors")
    quarantine = stored.where(F.col("status") == "quarantine").select("line", "reason")
    counts = {r["status"]: r["n"] for r in stored.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return valid, quarantine, {"valid": counts.get("valid", 0), "quarantine": counts.get("quarantine", 0)}


def validated_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed ``graph_lines`` as parsed rows; the rest quarantined."""
    valid, _, counts = quarantine_adjacency(graph_lines(spark, data_dir), fresh_dir(spark, "adjacency-quarantine"))
    LOG.info("adjacency lines: %(valid)d valid, %(quarantine)d quarantined", counts)
    return valid


# ------------------------------------------------------------ bounded labels


def one_round_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels after one round of propagation from the declared vertices."""
    return bounded_labels(adjacency(spark, data_dir), rounds=1, vertices="declared")


def five_round_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels after five rounds, vertices named only as neighbours kept."""
    return bounded_labels(adjacency(spark, data_dir), rounds=5, vertices="declared")


def five_round_labels_declared_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels after five rounds where only declared vertices exist."""
    return bounded_labels(adjacency(spark, data_dir), rounds=5, vertices="declared_only")


def five_round_labels_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels after five rounds on the graph of edge endpoints."""
    return bounded_labels(adjacency(spark, data_dir), rounds=5, vertices="endpoints")


def labels_with_snapshots(adj: DataFrame, snapshot_dir: str, rounds: int = 5) -> DataFrame:
    """Five-round labels with every round stored as ``f0`` .. ``f5`` and read
    back as the next round's input; returns ``(round, id, component)`` of
    all rounds, read from the snapshots."""
    spark = adj.sparkSession
    bounded_labels(adj, rounds=rounds, vertices="declared", snapshot_dir=snapshot_dir)
    rounds_df = None
    for k in range(rounds + 1):
        part = (
            spark.read.parquet(f"{snapshot_dir}/f{k}")
            .where(F.col("component").isNotNull())
            .select(F.lit(k).alias("round"), "id", "component")
        )
        rounds_df = part if rounds_df is None else rounds_df.unionByName(part)
    return rounds_df


def round_profile(rounds_df: DataFrame) -> DataFrame:
    """From ``(round, id, component)`` rows: per round after the first, the
    vertices present and how many of them got a new or lower label."""
    prev = rounds_df.select((F.col("round") + 1).alias("round"), "id", F.col("component").alias("__prev"))
    joined = rounds_df.where(F.col("round") > 0).join(prev, ["round", "id"], "left")
    changed = F.col("__prev").isNull() | (F.col("component") < F.col("__prev"))
    return joined.groupBy("round").agg(
        F.count(F.lit(1)).alias("vertices"), F.count(F.when(changed, True)).alias("changed")
    )


def label_round_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vertex labels each of the five rounds changed."""
    return round_profile(label_snapshots(spark, data_dir))


def label_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round of the five-round propagation, from durable snapshots."""
    return labels_with_snapshots(adjacency(spark, data_dir), fresh_dir(spark, "label-snapshots"))


def component_sizes_job(spark: SparkSession, input_path: str, output_path: str, rounds: int = 5) -> DataFrame:
    """The chained graph job: parse adjacency text, propagate labels for
    ``rounds`` rounds with snapshots ``f0``.. under ``{output}/rounds``
    (a rerun resumes from the last complete one), then write
    'label<TAB>size' lines ordered by label to ``{output}/sizes``."""
    adj = read_adjacency(spark, input_path)
    labels = bounded_labels(adj, rounds=rounds, vertices="declared", snapshot_dir=f"{output_path}/rounds")
    sizes = component_sizes(labels)
    if not snapshot_exists(spark, f"{output_path}/sizes"):
        attempt = f"{output_path}/sizes.attempt-{uuid.uuid4().hex[:12]}"
        write_lines(sizes, attempt, F.concat_ws("\t", "component", "size").alias("value"), order_by=["component"])
        commit_folder(spark, attempt, f"{output_path}/sizes")
    return sizes


def component_sizes_declared_only_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The in-memory graph job: five rounds over declared vertices only, then
    '(label,size)' lines ordered by label."""
    labels = bounded_labels(read_adjacency(spark, input_path), rounds=5, vertices="declared_only")
    sizes = component_sizes(labels)
    line = F.concat(F.lit("("), F.col("component"), F.lit(","), F.col("size"), F.lit(")"))
    write_lines(sizes, output_path, line.alias("value"), order_by=["component"])
    return sizes


def component_sizes_from_edges_job(adj: DataFrame, output_path: str, heading: str = "Component sizes") -> DataFrame:
    """The property-graph job: five rounds on the graph of edge endpoints,
    then a heading line and 'label size' lines ordered by label."""
    sizes = component_sizes(bounded_labels(adj, rounds=5, vertices="endpoints"))
    spark = adj.sparkSession
    head = spark.createDataFrame([(heading,)], "value STRING").select(
        F.lit(0).alias("__part"), F.lit(None).cast("bigint").alias("__key"), "value"
    )
    body = sizes.select(
        F.lit(1).alias("__part"), F.col("component").alias("__key"), F.concat_ws(" ", "component", "size").alias("value")
    )
    write_lines(head.unionByName(body), output_path, F.col("value"), order_by=["__part", "__key"])
    return sizes


def component_sizes_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component sizes of the property-graph job over ``graph_lines``."""
    return component_sizes_from_edges_job(adjacency(spark, data_dir), fresh_dir(spark, "edge-graph-sizes"))


# ------------------------------------------------------------ true components


def adjacency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the adjacency graph, edges both ways, every
    id in the file a vertex."""
    adj = adjacency(spark, data_dir)
    return connected_components(adjacency_edges(adj), vertices=declared_vertices(adj))


def adjacency_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per true connected component."""
    return component_sizes(adjacency_components(spark, data_dir))


def adjacency_components_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the true components."""
    return components_summary(adjacency_components(spark, data_dir))


def unconverged_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose five-round label is not their true component."""
    adj = adjacency(spark, data_dir)
    bounded = bounded_labels(adj, rounds=5, vertices="declared")
    true = connected_components(adjacency_edges(adj), vertices=declared_vertices(adj))
    joined = bounded.alias("b").join(true.alias("t"), "id", "inner")
    return joined.where(F.col("b.component") != F.col("t.component")).select(
        "id", F.col("b.component").alias("five_round"), F.col("t.component").alias("component")
    )


def component_round_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true component, the rounds after which its smallest id has arrived
    wherever it can: the round limit that would make bounded labels exact."""
    adj = adjacency(spark, data_dir)
    return rounds_to_settle(adjacency_edges(adj), declared_vertices(adj))


def adjacency_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles around each vertex and how closely its neighbours are linked."""
    adj = adjacency(spark, data_dir)
    return triangle_counts(adjacency_edges(adj), declared_vertices(adj))


def strong_adjacency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vertices that reach each other along the listed directions."""
    adj = adjacency(spark, data_dir)
    return strong_components(adjacency_edges(adj), declared_vertices(adj))


def adjacency_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each vertex sits in the graph's tightly linked part."""
    adj = adjacency(spark, data_dir)
    return core_numbers(adjacency_edges(adj), declared_vertices(adj))


def adjacency_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vertices that are linked mostly to each other, after ten
    rounds in which each vertex follows its neighbours' majority."""
    adj = adjacency(spark, data_dir)
    return communities(adjacency_edges(adj), declared_vertices(adj))


def missing_adjacency_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices that aren't linked although at least half of their neighbours,
    and no fewer than two, are the same."""
    return missing_links(adjacency_edges(adjacency(spark, data_dir)))


# ------------------------------------------------------------ weighted links


def min_reach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest id reaching each vertex along directed links, by general
    message iteration run to quiescence."""
    e = link_edges(spark, data_dir)
    vertices = edge_endpoints(e).select("id", F.col("id").alias("value"))
    result = iterate_messages(
        vertices,
        e.select("src", "dst").distinct(),
        send=lambda src_value, dst_value, _edge: F.when(src_value < dst_value, src_value),
        merge=F.min,
        update=lambda value, merged: F.least(value, merged),
    )
    return result.select("id", F.col("value").alias("label"))


def link_distances(spark: SparkSession, data_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Distances from ``source`` over ``links``; +infinity when unreachable."""
    return shortest_paths(link_edges(spark, data_dir), source)


def link_path_parents(spark: SparkSession, data_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Predecessor of every reached vertex on a cheapest path from ``source``."""
    e = link_edges(spark, data_dir)
    return path_parents(e, shortest_paths(e, source), source)


def page_rank_job(edges: DataFrame, output_path: str) -> DataFrame:
    """Rank vertices by the links they get from well-ranked vertices and write
    'id<TAB>rank' lines, highest rank first."""
    ranks = page_rank(edges)
    write_key_value(ranks, output_path, ["id"], "rank", order_by=[F.desc("rank"), "id"])
    return ranks


def link_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`page_rank_job` over ``links``."""
    return page_rank_job(link_edges(spark, data_dir), fresh_dir(spark, "link-ranks"))


def link_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest links that connect all that the links connect."""
    return spanning_forest(link_edges(spark, data_dir))


def link_route_loads(spark: SparkSession, data_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Bottlenecks: how much of what a vertex sends to all others along the
    cheapest routes passes through each vertex."""
    return route_loads(link_edges(spark, data_dir), source)


def vertex_reach_job(edges: DataFrame, output_path: str) -> DataFrame:
    """Estimate how many vertices each vertex reaches and how closely, and
    write 'steps<TAB>pairs' lines: vertex pairs at most that many steps apart."""
    reach, pairs = neighbourhood_sizes(edges)
    write_key_value(pairs, output_path, ["steps"], "pairs", order_by=["steps"])
    return reach


def link_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`vertex_reach_job` over ``links``."""
    return vertex_reach_job(link_edges(spark, data_dir), fresh_dir(spark, "link-reach"))


def link_triplets(spark: SparkSession, data_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Each link with the starting search distance of both ends attached."""
    e = link_edges(spark, data_dir)
    start = initial_distances(edge_endpoints(e), source).withColumnRenamed("distance", "attr")
    t = triplets(start, e)
    return t.select(
        F.col("src").alias("src_id"), "src_attr", F.col("dst").alias("dst_id"), "dst_attr", "weight"
    )


def link_reach_summary(spark: SparkSession, data_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Vertices, vertices reached from ``source`` and the farthest finite
    distance."""
    return reach_summary(link_distances(spark, data_dir, source), source)


def generated_graph(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A log-normal random graph with as many vertices as ``links`` has, so
    the generated work grows with the data."""
    n = edge_endpoints(link_edges(spark, data_dir)).count()
    return lognormal_graph(spark, max(int(n), 1), seed=seed)


def lognormal_distances(spark: SparkSession, n: int = 100, source: int = SOURCE_VERTEX, seed: int = 0) -> DataFrame:
    """The example distance job: a log-normal graph on ``n`` vertices, then
    distances from ``source`` (all vertices ``0..n-1`` listed)."""
    edges = lognormal_graph(spark, n, seed=seed)
    return shortest_paths(edges, source, vertices=spark.range(n))


def generated_graph_distances(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The example distance job sized like ``links``."""
    n = edge_endpoints(link_edges(spark, data_dir)).count()
    return lognormal_distances(spark, max(int(n), 1), seed=seed)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; tests compare the jobs above with them.  Iterations are written as
# recursive queries that keep every vertex's full label each round.

# graph_lines parsed: id and neighbour list, one trailing comma dropped.
_ADJACENCY = """
SELECT CAST(f[1] AS BIGINT) AS id, CAST(f[2:] AS BIGINT[]) AS nb
FROM (SELECT string_split(regexp_replace(line, ',$', ''), ',') AS f FROM graph_lines)
"""
_EDGES = "SELECT DISTINCT src, dst FROM (SELECT id AS src, UNNEST(nb) AS dst FROM adj)"


def _rounds_sql(start: str, rounds: int, edges: str = "edges") -> str:
    """Recursive minimum-label rounds; r(id, component, k) holds round k."""
    return f"""
r(id, component, k) AS (
  {start}
  UNION ALL
  SELECT id, MIN(component), MIN(k) FROM (
    SELECT r.id, r.component, r.k + 1 AS k FROM r WHERE r.k < {rounds}
    UNION ALL
    SELECT e.dst, r.component, r.k + 1 FROM r JOIN {edges} e ON e.src = r.id WHERE r.k < {rounds}
  ) GROUP BY id)"""


def _labels_sql(rounds: int, start: str = "SELECT id, id, 0 FROM (SELECT DISTINCT id FROM adj)") -> str:
    return f"""
WITH RECURSIVE adj AS ({_ADJACENCY}), edges AS ({_EDGES}),{_rounds_sql(start, rounds)}
SELECT id, component FROM r WHERE k = {rounds}
"""


ADJACENCY_EDGES_SQL = f"WITH adj AS ({_ADJACENCY}) SELECT id AS src, UNNEST(nb) AS dst FROM adj"

GRAPH_VERTICES_SQL = f"""
WITH adj AS ({_ADJACENCY})
SELECT id, bool_or(declared) AS declared FROM (
  SELECT id, TRUE AS declared FROM adj
  UNION ALL SELECT UNNEST(nb), FALSE FROM adj) GROUP BY id
"""

PROPAGATE_ONCE_SQL = _labels_sql(1)

FIVE_ROUND_LABELS_SQL = _labels_sql(5)


LABELS_DECLARED_ONLY_SQL = f"""
WITH labels AS ({FIVE_ROUND_LABELS_SQL}), adj AS ({_ADJACENCY})
SELECT id, component FROM labels WHERE id IN (SELECT id FROM adj)
"""


LABELS_FROM_EDGES_SQL = _labels_sql(
    5, start="SELECT id, id, 0 FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"
)

FROM_EDGES_SIZES_SQL = f"SELECT component, COUNT(*) AS size FROM ({LABELS_FROM_EDGES_SQL}) GROUP BY component"

LABEL_SNAPSHOTS_SQL = f"""
WITH RECURSIVE adj AS ({_ADJACENCY}), edges AS ({_EDGES}),
{_rounds_sql("SELECT id, id, 0 FROM (SELECT DISTINCT id FROM adj)", 5)}
SELECT CAST(k AS INTEGER) AS round, id, component FROM r
"""

# Enough rounds for every component of the test graphs to settle.
CONVERGENCE_ROUNDS = 200

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE adj AS ({_ADJACENCY}),
edges AS (SELECT src, dst FROM ({_EDGES}) UNION SELECT dst, src FROM ({_EDGES})),
{_rounds_sql("SELECT id, id, 0 FROM (SELECT id FROM adj UNION SELECT UNNEST(nb) FROM adj)", CONVERGENCE_ROUNDS)}
SELECT id, component FROM r WHERE k = {CONVERGENCE_ROUNDS}
"""

CONNECTED_COMPONENT_SIZES_SQL = f"SELECT component, COUNT(*) AS size FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY component"

COMPONENTS_OVERVIEW_SQL = f"""
SELECT CAST(SUM(size) AS BIGINT) AS vertices, COUNT(*) AS components, MAX(size) AS largest,
       COUNT(*) FILTER (WHERE size = 1) AS singletons
FROM ({CONNECTED_COMPONENT_SIZES_SQL})
"""

UNCONVERGED_VERTICES_SQL = f"""
SELECT b.id, b.component AS five_round, t.component
FROM ({FIVE_ROUND_LABELS_SQL}) b JOIN ({CONNECTED_COMPONENTS_SQL}) t ON b.id = t.id
WHERE b.component <> t.component
"""

_LINK_EDGES = "SELECT DISTINCT src_id AS src, dst_id AS dst FROM links"
_LINK_VERTICES = "SELECT src_id AS id FROM links UNION SELECT dst_id FROM links"

MIN_REACH_SQL = f"""
WITH RECURSIVE edges AS ({_LINK_EDGES}),
{_rounds_sql(f"SELECT id, id, 0 FROM ({_LINK_VERTICES})", CONVERGENCE_ROUNDS)}
SELECT id, component AS label FROM r WHERE k = {CONVERGENCE_ROUNDS}
"""

SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE
w AS (SELECT src_id AS src, dst_id AS dst, MIN(weight) AS weight FROM links WHERE weight IS NOT NULL GROUP BY 1, 2),
v AS ({_LINK_VERTICES}),
r(id, dist, k) AS (
  SELECT id, CAST(0 AS DOUBLE), 0 FROM v WHERE id = 42
  UNION ALL
  SELECT w.dst, MIN(r.dist + w.weight), r.k + 1 FROM r JOIN w ON w.src = r.id
  WHERE r.k < {CONVERGENCE_ROUNDS} GROUP BY w.dst, r.k)
SELECT v.id, COALESCE(MIN(r.dist), CAST('inf' AS DOUBLE)) AS distance
FROM v LEFT JOIN r ON r.id = v.id GROUP BY v.id
"""

LINK_TRIPLETS_SQL = """
SELECT src_id, CASE WHEN src_id = 42 THEN 0.0 ELSE CAST('inf' AS DOUBLE) END AS src_attr,
       dst_id, CASE WHEN dst_id = 42 THEN 0.0 ELSE CAST('inf' AS DOUBLE) END AS dst_attr, weight
FROM links
"""

REACH_SUMMARY_SQL = f"""
SELECT COUNT(*) AS vertices,
       COUNT(*) FILTER (WHERE distance < CAST('inf' AS DOUBLE)) AS reached,
       CASE WHEN bool_or(id = 42) THEN MAX(distance) FILTER (WHERE distance < CAST('inf' AS DOUBLE)) END AS max_distance
FROM ({SHORTEST_PATHS_SQL})
"""

LABEL_ROUND_PROFILE_SQL = f"""
WITH s AS ({LABEL_SNAPSHOTS_SQL})
SELECT c.round, COUNT(*) AS vertices,
       COUNT(*) FILTER (WHERE p.component IS NULL OR c.component < p.component) AS changed
FROM s c LEFT JOIN s p ON p.round = c.round - 1 AND p.id = c.id
WHERE c.round > 0
GROUP BY c.round
"""

TRIANGLE_COUNTS_SQL = f"""
WITH adj AS ({_ADJACENCY}),
e AS (SELECT src, dst FROM ({_EDGES}) WHERE src <> dst UNION SELECT dst, src FROM ({_EDGES}) WHERE src <> dst),
v AS (SELECT id FROM adj UNION SELECT UNNEST(nb) FROM adj),
d AS (SELECT src AS id, COUNT(*) AS degree FROM e GROUP BY src),
t AS (SELECT x.src AS id, COUNT(*) AS triangles
      FROM e x JOIN e y ON y.src = x.dst JOIN e z ON z.src = x.src AND z.dst = y.dst
      WHERE x.dst < y.dst GROUP BY x.src)
SELECT v.id, COALESCE(degree, 0) AS degree, COALESCE(triangles, 0) AS triangles,
       CASE WHEN degree > 1 THEN COALESCE(triangles, 0) / (degree * (degree - 1) / 2) END AS coefficient
FROM v LEFT JOIN d ON d.id = v.id LEFT JOIN t ON t.id = v.id
"""

# Both directions of every link between different vertices.
_NEIGHBOURS = f"SELECT src, dst FROM ({_EDGES}) WHERE src <> dst UNION SELECT dst, src FROM ({_EDGES}) WHERE src <> dst"

_COMMUNITY_ROUNDS = ",".join(
    f"""
c{k} AS MATERIALIZED (SELECT id, FIRST(community ORDER BY votes DESC, community) AS community FROM (
  SELECT id, community, COUNT(*) AS votes FROM (
    SELECT id, community FROM c{k - 1}
    UNION ALL SELECT e.dst, c.community FROM c{k - 1} c JOIN e ON e.src = c.id) GROUP BY id, community) GROUP BY id)"""
    for k in range(1, 11)
)
COMMUNITIES_SQL = f"""
WITH adj AS ({_ADJACENCY}), e AS MATERIALIZED ({_NEIGHBOURS}),
c0 AS (SELECT id, id AS community FROM (SELECT id FROM adj UNION SELECT UNNEST(nb) FROM adj)),{_COMMUNITY_ROUNDS}
SELECT id, community FROM c10
"""

MISSING_LINKS_SQL = f"""
WITH adj AS ({_ADJACENCY}), e AS MATERIALIZED ({_NEIGHBOURS}),
d AS (SELECT src AS id, COUNT(*) AS degree FROM e GROUP BY src),
p AS (SELECT a.src AS low_id, b.src AS high_id, COUNT(*) AS common
      FROM e a JOIN e b ON a.dst = b.dst AND a.src < b.src GROUP BY a.src, b.src)
SELECT low_id, high_id, common, common / (l.degree + h.degree - common) AS similarity
FROM p JOIN d l ON l.id = low_id JOIN d h ON h.id = high_id
WHERE common >= 2 AND common / (l.degree + h.degree - common) >= 0.5
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.src = low_id AND e.dst = high_id)
"""
