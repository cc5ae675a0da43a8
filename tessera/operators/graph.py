"""Graph operators on edge and vertex DataFrames.

A graph is an edge table ``(src, dst[, weight])`` plus, where it matters, a
vertex table ``(id)``.  Adjacency text parses to ``(id, neighbors)`` rows
(see :mod:`tessera.sources.text`); :func:`adjacency_edges` turns those into
edge rows.  Iterative operators run a short loop on the Spark driver; the
loop only sees a "did anything change" flag, never table rows.

How the loops are laid out for large graphs:

* **Edges are prepared once** (:func:`prepare_edges`): duplicates and
  self-loops removed, then split by out-degree.  Edges of ordinary sources
  are stored bucketed by ``src``, so a round only shuffles the (usually
  much smaller) set of changed vertices, or broadcasts it.  Edges of
  *heavy* sources - hubs whose out-degree is a large share of all edges -
  are spread evenly over partitions instead, and the few heavy senders are
  broadcast to them.  The heavy list is bounded by construction (at most
  ``total_edges / threshold`` rows), so the broadcast size is proven, and a
  hub never lands in a single task.
* **Only changed vertices send** (semi-naive iteration): a vertex whose
  value did not change last round has already offered it to every
  out-neighbour.  Messages are combined with a partial ``min`` before the
  shuffle, so a vertex with a huge in-degree receives one row per task.
* **Every round is cut**: its state is written as Parquet under
  ``spark.checkpoint.dir`` (or as a named snapshot when asked) and read
  back, so plans do not grow with the round count and a lost executor only
  costs the current round.
* **Connected components** use alternating large-star / small-star steps
  on the edge set, which settle in about log-many rounds; minimum-label
  propagation would need one round per hop of the longest path.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.config import checkpoint_dir
from tessera.operators.states import (
    materialize,
    resume,
    round_path,
    store_counting,
    store_state,
)

LOG = logging.getLogger(__name__)
INFINITY = float("inf")

# Heavy-source split: a source is heavy when its out-degree exceeds
# max(MIN_HEAVY_DEGREE, total_edges / MAX_HEAVY_SOURCES).  The heavy list
# therefore never exceeds MAX_HEAVY_SOURCES rows and is safe to broadcast.
MIN_HEAVY_DEGREE = 10_000
MAX_HEAVY_SOURCES = 100_000


# --------------------------------------------------------------------------
# Adjacency lists
# --------------------------------------------------------------------------


def adjacency_edges(adj: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbour; nothing is de-duplicated."""
    return adj.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def graph_vertices(adj: DataFrame) -> DataFrame:
    """Every id of an adjacency table, with ``declared`` = it has a line."""
    declared = adj.select(F.col("id"), F.lit(True).alias("declared"))
    named = adj.select(F.explode("neighbors").alias("id"), F.lit(False).alias("declared"))
    return declared.unionByName(named).groupBy("id").agg(F.max("declared").alias("declared"))


def declared_vertices(adj: DataFrame) -> DataFrame:
    """Distinct ids that have a line of their own."""
    return adj.select("id").distinct()


def merge_adjacency(adj: DataFrame) -> DataFrame:
    """One row per declared vertex: all of its lines' neighbours, distinct and
    sorted; an empty list when no line names any."""
    pairs = adj.select("id", F.explode_outer("neighbors").alias("n"))
    return pairs.groupBy("id").agg(F.array_sort(F.collect_set("n")).alias("neighbors"))


def edge_endpoints(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct vertex ids that occur at either end of an edge, as ``id``."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id")).distinct()


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Each edge in both directions (duplicates are removed by prepare_edges)."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


# --------------------------------------------------------------------------
# Prepared, skew-split edge tables
# --------------------------------------------------------------------------


def _bucketed(df: DataFrame, key: str, buckets: int) -> tuple[DataFrame, str]:
    """Store ``df`` bucketed by ``key`` as an external table under the
    checkpoint folder and read it back.

    A bucketed scan reports its hash partitioning to the planner (a
    checkpointed relation does not, once adaptive execution is on), so a
    join on ``key`` shuffles only the other side.  Returns the DataFrame
    and the catalog name to drop when done."""
    spark = df.sparkSession
    name = f"tessera_edges_{uuid.uuid4().hex[:16]}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}"
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return spark.table(name), name


@dataclass
class PreparedEdges:
    """Distinct, loop-free edges split by source out-degree.

    ``light``: edges of ordinary sources, bucketed by ``src``.
    ``heavy``: edges of hub sources, spread evenly over partitions.
    ``heavy_sources``: ids of the hubs (bounded, broadcast to ``heavy``).
    ``value``: name of the edge value column (e.g. ``weight``) or None.
    """

    light: DataFrame
    heavy: DataFrame | None
    heavy_sources: DataFrame | None
    value: str | None
    has_heavy: bool = False
    tables: tuple[str, ...] = ()

    def release(self) -> None:
        """Drop the catalog entries of the stored edge tables (their files
        stay in the checkpoint folder)."""
        spark = self.light.sparkSession
        for name in self.tables:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})

    def heads(self) -> DataFrame:
        """Edge heads as ``id``, one row per edge."""
        heads = self.light.select(F.col("dst").alias("id"))
        if self.has_heavy:
            heads = heads.unionByName(self.heavy.select(F.col("dst").alias("id")))
        return heads

    def send(self, senders: DataFrame, message: Callable[[Column, Column | None], Column]) -> DataFrame:
        """Messages ``(dst, msg)`` from ``senders(id, value)`` along out-edges.

        ``message(sender_value, edge_value)`` builds the message column."""
        edge_val = (lambda: F.col(self.value)) if self.value else (lambda: None)
        s = senders.select(F.col("id").alias("__sid"), F.col("value").alias("__sval"))
        light = s.join(self.light, F.col("__sid") == F.col("src"), "inner").select(
            "dst", message(F.col("__sval"), edge_val()).alias("msg")
        )
        if not self.has_heavy:
            return light
        hub_senders = s.join(F.broadcast(self.heavy_sources), F.col("__sid") == F.col("__hid"), "left_semi")
        heavy = self.heavy.join(F.broadcast(hub_senders), F.col("src") == F.col("__sid"), "inner").select(
            "dst", message(F.col("__sval"), edge_val()).alias("msg")
        )
        return light.unionByName(heavy)


def prepare_edges(
    edges: DataFrame,
    value: str | None = None,
    combine: str | None = "min",
    min_heavy_degree: int = MIN_HEAVY_DEGREE,
    max_heavy_sources: int = MAX_HEAVY_SOURCES,
) -> PreparedEdges:
    """De-duplicate edges, drop self-loops and split hubs from the rest.

    With ``value`` set, parallel edges keep the ``combine`` ("min"/"max") of
    their values and rows with a NULL value are dropped.  With ``combine``
    None, every row that has both ends is kept as it is, self-loops included.

    One aggregate over the out-degrees gives the edge total and the number
    of sources above ``min_heavy_degree``; the hub list is only built when
    some source is heavy, and it holds at most ``max_heavy_sources`` rows."""
    spark = edges.sparkSession
    cols = ["src", "dst"] + ([value] if value else [])
    e = edges.select(*cols).where("src is not null and dst is not null" if combine is None else "src != dst")
    if value and combine:
        e = e.where(F.col(value).isNotNull())
    degrees = e.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    stats = degrees.agg(
        F.sum("__deg").alias("total"),
        F.count(F.when(F.col("__deg") > F.lit(min_heavy_degree), True)).alias("above"),
    ).first()
    total, above = int(stats["total"] or 0), int(stats["above"] or 0)
    threshold = max(min_heavy_degree, -(-total // max_heavy_sources))

    def dedupe(df: DataFrame) -> DataFrame:
        if combine is None:
            return df
        if value:
            agg = F.min(value) if combine == "min" else F.max(value)
            return df.groupBy("src", "dst").agg(agg.alias(value))
        return df.dropDuplicates(["src", "dst"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    heavy_sources = None
    if above:
        heavy_sources = materialize(degrees.where(F.col("__deg") > F.lit(threshold)).select(F.col("src").alias("__hid")))
        n_heavy = heavy_sources.count()
        if n_heavy > max_heavy_sources:
            raise RuntimeError("heavy-source list exceeds its bound")
        if n_heavy == 0:
            heavy_sources = None
    if heavy_sources is None:
        light, name = _bucketed(dedupe(e.repartition(parts, "src")), "src", parts)
        return PreparedEdges(
            light=light, heavy=None, heavy_sources=None, value=value, has_heavy=False, tables=(name,)
        )
    marked = e.join(F.broadcast(heavy_sources), F.col("src") == F.col("__hid"), "left")
    light_rows = marked.where(F.col("__hid").isNull()).select(*cols)
    heavy_rows = marked.where(F.col("__hid").isNotNull()).select(*cols)
    light, name = _bucketed(dedupe(light_rows.repartition(parts, "src")), "src", parts)
    spread = [] if combine is None else ["src", "dst"]
    heavy = materialize(dedupe(heavy_rows.repartition(parts, *spread)))
    return PreparedEdges(
        light=light,
        heavy=heavy,
        heavy_sources=heavy_sources,
        value=value,
        has_heavy=True,
        tables=(name,),
    )


# --------------------------------------------------------------------------
# Minimum-label propagation
# --------------------------------------------------------------------------


def propagate_labels(
    labels: DataFrame,
    edges: PreparedEdges,
    rounds: int | None = 5,
    keep_new_vertices: bool = True,
    snapshot_dir: str | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """Minimum-label propagation along directed edges.

    ``labels(id, component)`` are the starting labels (an id listed more
    than once keeps its smallest label).  Each round every
    vertex offers its label to its out-neighbours and keeps the smallest
    offer, its own included.  After k rounds a vertex holds the smallest
    starting label that reaches it along at most k edges.

    * ``rounds`` - stop after this many rounds even if labels still change;
      ``None`` runs until no label changes (or fails after ``max_rounds``, if set).
    * ``keep_new_vertices`` - a vertex that is not in ``labels`` but receives
      an offer joins with that label (it never offers its own id); when
      False such offers are dropped.
    * ``snapshot_dir`` - write round k's labels to ``{snapshot_dir}/f{k}``
      as Parquet and read them back as round k+1's input; a rerun resumes
      from the last complete snapshot.  Vertices not yet reached are kept
      in a snapshot with a NULL label.

    The state holds every vertex that can ever get a label from the start
    (unreached ones with a NULL label), so each round is a left join of the
    state with that round's offers: once the offers are small, adaptive
    execution broadcasts them and the state is not shuffled at all.
    """
    spark = labels.sparkSession
    written: list[str] = []
    state, start = resume(spark, snapshot_dir, rounds)
    if state is None:
        # One grouped minimum removes repeated starting rows and, when new
        # vertices may join, adds every edge head not yet labelled with a
        # NULL label - a single shuffle for the whole starting state.
        init = labels.select("id", F.col("component").cast("bigint").alias("component"))
        if keep_new_vertices:
            init = init.unionByName(edges.heads().select("id", F.lit(None).cast("bigint").alias("component")))
        init = init.groupBy("id").agg(F.min("component").alias("component"))
        init = init.withColumn("changed", F.col("component").isNotNull())
        state = store_state(init, round_path(snapshot_dir, 0), written)

    k = start
    pending = True  # whether the last stored round changed anything
    while True:
        if rounds is not None and k >= rounds:
            break
        if rounds is None and not pending:
            break
        if rounds is None and max_rounds is not None and k >= max_rounds:
            raise RuntimeError(f"labels still changing after {max_rounds} rounds")
        k += 1
        senders = state.where("changed").select("id", F.col("component").alias("value"))
        offers = edges.send(senders, lambda v, _e: v).groupBy(F.col("dst").alias("id")).agg(F.min("msg").alias("__m"))
        merged = state.join(offers, "id", "left").select(
            "id",
            F.least("component", "__m").alias("component"),
            F.coalesce(F.col("__m") < F.col("component"), F.col("__m").isNotNull()).alias("changed"),
        )
        if rounds is None:
            state, n_changed = store_counting(merged, round_path(snapshot_dir, k), written)
            pending = n_changed > 0
        else:
            state = store_state(merged, round_path(snapshot_dir, k), written)
    return state.where(F.col("component").isNotNull()).select("id", "component")


def propagate_once(labels: DataFrame, edges: PreparedEdges, keep_new_vertices: bool = True) -> DataFrame:
    """One round of :func:`propagate_labels`."""
    return propagate_labels(labels, edges, rounds=1, keep_new_vertices=keep_new_vertices)


def own_labels(vertices: DataFrame) -> DataFrame:
    """Each vertex labelled with its own id: ``(id, component)``."""
    return vertices.select("id", F.col("id").alias("component"))


def bounded_labels(
    adj: DataFrame,
    rounds: int = 5,
    vertices: str = "declared",
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Labels after ``rounds`` rounds of propagation over adjacency rows.

    ``vertices``:
      * ``"declared"`` - declared vertices start with their own id; a vertex
        named only as a neighbour joins when an offer reaches it;
      * ``"declared_only"`` - only declared vertices exist; offers to others
        are dropped;
      * ``"endpoints"`` - the vertices are the edge endpoints, each starting
        with its own id; a lone id in no edge does not exist.
    """
    if vertices not in ("declared", "declared_only", "endpoints"):
        raise ValueError(f"unknown vertex set {vertices!r}")
    edges = adjacency_edges(adj)
    prepared = prepare_edges(edges)
    # Starting labels may repeat ids: propagate_labels groups them once.
    if vertices == "endpoints":
        start = own_labels(edges.select(F.explode(F.array("src", "dst")).alias("id")))
    else:
        start = own_labels(adj.select("id"))
    try:
        return propagate_labels(
            start, prepared, rounds, keep_new_vertices=vertices == "declared", snapshot_dir=snapshot_dir
        )
    finally:
        prepared.release()


def _star_step(pairs: DataFrame, written: list[str]) -> DataFrame:
    """One large-star then one small-star step on undirected ``(a, b)``
    pairs stored with ``a < b``; returns the new pairs, same convention.

    Large-star: every vertex u links each larger neighbour to the smallest
    of u and its neighbours.  Small-star: every vertex links itself and its
    smaller neighbours to the smallest of them.  Both are grouped minima
    and one join on the vertex, partially aggregated before the shuffle.  The
    minima and the links between the steps are stored first: only then can
    adaptive execution split the many rows of a hub over several tasks."""
    sym = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    large_min = materialize(sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), written)
    large = sym.join(large_min, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    large = materialize(large, written)
    small_min = materialize(large.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m")), written)
    small = large.join(small_min, large["hi"] == small_min["u"]).select(F.col("lo").alias("x"), F.col("m").alias("y"))
    small = small.unionByName(small_min.select(F.col("u").alias("x"), F.col("m").alias("y")))
    return (
        small.where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    snapshot_dir: str | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """``(id, component)``: the smallest id of each vertex's connected
    component, edges taken in both directions.

    Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", SoCC 2014) rewire the
    edge set until every component is a star around its smallest vertex;
    that takes about log-many rounds instead of one round per hop of the
    longest shortest path.  Each round's pairs are stored as Parquet (as
    ``f0``.. under ``snapshot_dir`` when given, resumable); the loop stops
    when a round leaves the pairs unchanged.  ``vertices(id)`` adds
    vertices that may lie on no edge."""
    spark = edges.sparkSession
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id"))
    ids = ids.distinct()
    written: list[str] = []
    pairs, k = resume(spark, snapshot_dir)
    if pairs is None:
        start = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        pairs = store_state(start.where(F.col("a") != F.col("b")).distinct(), round_path(snapshot_dir, 0), written)
    before = None
    while True:
        if max_rounds is not None and k >= max_rounds:
            raise RuntimeError(f"components still changing after {max_rounds} rounds")
        k += 1
        # Distinct pairs are compared by their number and a 128-bit checksum,
        # observed while they are written.
        obs = Observation(f"pairs-{uuid.uuid4().hex[:12]}")
        checks = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a")))
        step = _star_step(pairs, written).observe(obs, *(c.alias(f"c{i}") for i, c in enumerate(checks)))
        pairs = store_state(step, round_path(snapshot_dir, k), written)
        after = obs.get
        if after == before or not after["c0"]:
            break
        before = after
    # Every remaining pair is (component minimum, member).
    parent = pairs.select(F.col("b").alias("id"), F.col("a").alias("__root"))
    return ids.join(parent, "id", "left").select("id", F.coalesce("__root", "id").alias("component"))


def component_sizes(labels: DataFrame, label: str = "component") -> DataFrame:
    """``(component, size)``: vertices per label."""
    return labels.groupBy(F.col(label).alias("component")).agg(F.count(F.lit(1)).alias("size"))


def components_summary(labels: DataFrame) -> DataFrame:
    """One row: vertices, components, largest component and singletons."""
    sizes = component_sizes(labels)
    return sizes.agg(
        F.sum("size").cast("bigint").alias("vertices"),
        F.count(F.lit(1)).alias("components"),
        F.max("size").cast("bigint").alias("largest"),
        F.count(F.when(F.col("size") == 1, True)).alias("singletons"),
    ).select(
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.col("components").cast("bigint"),
        F.coalesce("largest", F.lit(0)).cast("bigint").alias("largest"),
        F.col("singletons").cast("bigint"),
    )


def page_rank(
    edges: DataFrame, vertices: DataFrame | None = None, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """``(id, rank)``: how likely a reader is at each vertex who follows a
    random edge with probability ``damping`` and else, or where no edge
    leaves, goes to any vertex.

    Parallel edges count once and a self-loop is an edge like any other.
    Ranks add up to 1 and each is within ``tolerance`` (relative) of the exact
    one.  In a graph so large that rounding moves ranks by more than that, the
    rounds end once all moves together stop shrinking, with a warning.  ``vertices(id)`` adds vertices that may lie on no edge."""
    written: list[str] = []
    pairs = materialize(edges.select("src", "dst").dropna().distinct())
    ids = edge_endpoints(pairs)
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id").dropna()).distinct()
    obs = Observation(f"vertices-{uuid.uuid4().hex[:12]}")
    ids = materialize(ids.observe(obs, F.count(F.lit(1)).alias("n")), written)
    n = int(obs.get["n"])
    if not n:
        return ids.select("id", F.lit(0.0).alias("rank"))
    leaving = pairs.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out"), F.max(F.col("src") == F.col("dst")).alias("loop")
    )
    start = ids.join(leaving, "id", "left").select(
        "id", F.coalesce("out", F.lit(0)).alias("out"), F.coalesce("loop", F.lit(False)).alias("loop"), F.lit(1.0 / n).alias("rank"), F.lit(1.0).alias("moved")
    )
    jump = (1 - damping) / n
    share = F.when(F.col("out") > 0, F.col("rank") / F.col("out"))

    def store(state: DataFrame) -> tuple[DataFrame, float, float, float]:
        obs = Observation(f"ranks-{uuid.uuid4().hex[:12]}")
        stuck = F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0))
        moves = (F.max("moved").alias("moved"), F.sum("moved").alias("all_moves"))
        stored = store_state(state.observe(obs, stuck.alias("stuck"), *moves), None, written)
        return stored, obs.get["stuck"], obs.get["moved"], obs.get["all_moves"]

    prepared = prepare_edges(pairs)
    try:
        state, stuck, moved, all_moves = store(start)
        # Every rank is a sum of jumps carried along edges.  Once no rank moves
        # by more than a fraction of a jump, all that is still to come is at
        # most that fraction of each rank.
        while moved > tolerance * jump:
            # Every vertex takes part in every round, so nothing is broadcast:
            # the ranks would pass through the driver twice a round.
            senders = state.where("out > 0").select("id", share.alias("value")).hint("merge")
            sent = prepared.send(senders, lambda v, _e: v)
            got = sent.groupBy(F.col("dst").alias("id")).agg(F.sum("msg").alias("__m"))
            arriving = F.coalesce("__m", F.lit(0.0)) + F.when(F.col("loop"), share).otherwise(F.lit(0.0))
            rank = F.lit(jump + damping * stuck / n) + damping * arriving
            ranked = state.join(got.hint("merge"), "id", "left").select("id", "out", "loop", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("moved"))
            before = all_moves
            state, stuck, moved, all_moves = store(ranked)
            # Each round shrinks the sum of all moves by the damping at least;
            # what no longer shrinks is rounding.
            if all_moves > before * (1 + damping) / 2:
                LOG.warning("ranks still move by up to %g, a share of %g of the least rank", moved, moved / jump)
                break
    finally:
        prepared.release()
    return state.select("id", "rank")


def triangle_counts(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(id, degree, triangles, coefficient)`` of every vertex, edges taken
    without direction, repeats and self-loops ignored.

    ``coefficient`` is the share of a vertex's pairs of neighbours that are
    neighbours themselves, NULL below two neighbours.  Every edge points to
    its end of higher degree, so no vertex has more than sqrt(2 * edges)
    edges leaving it and a hub's neighbours are never paired with each other.
    ``vertices(id)`` adds vertices that may lie on no edge."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id"))
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    pairs = materialize(pairs.distinct())
    degrees = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree")))
    ends = [degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"{end}_rank")) for end in ("a", "b")]
    ranked = pairs.join(ends[0], "a").join(ends[1], "b")
    pointed = materialize(
        ranked.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high")).select(
            F.col("low.id").alias("low"), F.col("high.id").alias("high"), F.col("high.degree").alias("high_degree")
        )
    )
    first = pointed.select("low", F.col("high").alias("mid"), F.struct("high_degree", "high").alias("mid_rank"))
    second = pointed.select("low", F.col("high").alias("top"), F.struct("high_degree", "high").alias("top_rank"))
    wedges = first.join(second, "low").where("mid_rank < top_rank").select("low", "mid", "top")
    closing = pointed.select(F.col("low").alias("mid"), F.col("high").alias("top"))
    corners = wedges.join(closing, ["mid", "top"]).select(F.explode(F.array("low", "mid", "top")).alias("id"))
    found = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    counted = ids.distinct().join(degrees, "id", "left").join(found, "id", "left").na.fill(0, ["degree", "triangles"])
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return counted.select("id", "degree", "triangles", F.when(F.col("degree") > 1, F.col("triangles") / possible).alias("coefficient"))


# --------------------------------------------------------------------------
# Shortest paths and general message iteration
# --------------------------------------------------------------------------


def shortest_paths(
    edges: DataFrame,
    source: int | DataFrame,
    weight: str = "weight",
    vertices: DataFrame | None = None,
    max_rounds: int | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Directed distances ``(id, distance)`` from a source vertex, or from the
    nearest of several when ``source`` is a table ``(id)``.

    Vertices are the edge endpoints (all rows, also those with a NULL
    weight) plus ``vertices(id)`` if given; edges with a NULL weight are not
    used.  Unreachable vertices get +infinity, and all do when ``source`` is
    not a vertex.  Only vertices whose distance dropped relax their edges in
    the next round.  Rounds are capped at the vertex count (a shortest path
    has fewer edges than that); if distances still change then, a negative
    cycle is reachable and the job fails rather than loop; so it does if a
    reached vertex has an edge below zero to itself.  ``snapshot_dir``
    keeps every round's distances (NULL for not yet reached) as ``f0``..
    and a rerun resumes from the last complete one."""
    e = edges.select(F.col("src"), F.col("dst"), F.col(weight).cast("double").alias("weight"))
    sinking = (F.col("src") == F.col("dst")) & (F.col("weight") < 0)
    loops = Observation(f"loops-{uuid.uuid4().hex[:12]}")
    ids = edge_endpoints(e.observe(loops, F.count_if(sinking).alias("n")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id")).distinct()
    obs = Observation(f"vertices-{uuid.uuid4().hex[:12]}")
    ids = materialize(ids.observe(obs, F.count(F.lit(1)).alias("n")))
    n_vertices = int(obs.get["n"])
    cap = n_vertices if max_rounds is None else max_rounds
    prepared = prepare_edges(e, value="weight")
    written: list[str] = []
    state, k = resume(edges.sparkSession, snapshot_dir)
    if state is None:
        if isinstance(source, DataFrame):
            given = source.select("id", F.lit(True).alias("__given")).distinct()
            start, is_source = ids.join(given, "id", "left"), F.col("__given").isNotNull()
        else:
            start, is_source = ids, F.col("id") == F.lit(source)
        start = start.select("id", F.when(is_source, F.lit(0.0)).alias("distance"), is_source.alias("changed"))
        state = store_state(start, round_path(snapshot_dir, 0), written)
    try:
        pending = not state.where("changed").isEmpty()
        while pending:
            if k >= cap:
                raise RuntimeError(f"distances still changing after {cap} rounds: negative cycle reachable")
            k += 1
            senders = state.where("changed").select("id", F.col("distance").alias("value"))
            offers = prepared.send(senders, lambda d, w: d + w).groupBy(F.col("dst").alias("id")).agg(
                F.min("msg").alias("__m")
            )
            merged = state.join(offers, "id", "left").select(
                "id",
                F.least("distance", "__m").alias("distance"),
                F.coalesce(F.col("__m") < F.col("distance"), F.col("__m").isNotNull()).alias("changed"),
            )
            state, n_changed = store_counting(merged, round_path(snapshot_dir, k), written)
            pending = n_changed > 0
    finally:
        prepared.release()
    if loops.get["n"]:
        reached = state.where("distance is not null")
        if not reached.join(e.where(sinking), F.col("id") == F.col("src"), "left_semi").isEmpty():
            raise RuntimeError("a reached vertex has an edge below zero to itself: negative cycle reachable")
    return state.select("id", F.coalesce(F.col("distance"), F.lit(INFINITY)).alias("distance"))


def path_parents(edges: DataFrame, distances: DataFrame, source: int, weight: str = "weight") -> DataFrame:
    """``(id, parent, distance)`` for every vertex reached from ``source``
    (the source itself excluded): the smallest predecessor ``p`` with an
    edge ``p -> id`` such that ``distance(p) + weight = distance(id)``.
    Of those, only predecessors fewer steps from the source count, so
    following parents from any vertex walks a cheapest path back to the
    source even where edges cost nothing."""
    finite = distances.where(F.col("distance") < F.lit(INFINITY))
    d_src = finite.select(F.col("id").alias("__p"), F.col("distance").alias("__pd"))
    d_dst = finite.where(F.col("id") != F.lit(source)).select(F.col("id").alias("__v"), F.col("distance").alias("__vd"))
    e = edges.select("src", "dst", F.col(weight).cast("double").alias("__w")).where(
        F.col("__w").isNotNull() & (F.col("src") != F.col("dst"))
    )
    tight = (
        e.join(d_src, F.col("src") == F.col("__p"), "inner")
        .join(d_dst, F.col("dst") == F.col("__v"), "inner")
        .where(F.col("__pd") + F.col("__w") == F.col("__vd"))
    )
    tight = materialize(tight.select("src", "dst", "__vd", F.lit(1.0).alias("step")))
    steps = shortest_paths(tight, source, "step")
    near = steps.select(F.col("id").alias("__p"), F.col("distance").alias("__ps"))
    far = steps.select(F.col("id").alias("__v"), F.col("distance").alias("__vs"))
    closer = tight.join(near, F.col("src") == F.col("__p")).join(far, F.col("dst") == F.col("__v")).where("__ps < __vs")
    # Stored before it is grouped, so that a hub's edges can be split.
    closer = materialize(closer.select("src", "dst", "__vd"))
    return closer.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("parent"), F.first("__vd").alias("distance"))


def reach_summary(distances: DataFrame, source: int) -> DataFrame:
    """One row: vertices, vertices at finite distance, largest finite distance
    (NULL when the source is not a vertex)."""
    finite = F.col("distance") < F.lit(INFINITY)
    return distances.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(finite, True)).alias("reached"),
        F.max(F.when(finite, F.col("distance"))).alias("max_distance"),
        F.max(F.when(F.col("id") == F.lit(source), True)).alias("__has_source"),
    ).select(
        F.col("vertices").cast("bigint"),
        F.col("reached").cast("bigint"),
        F.when(F.col("__has_source"), F.col("max_distance")).alias("max_distance"),
    )


def rounds_to_settle(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``(component, vertices, rounds, unreached)`` per connected component:
    the rounds in which its smallest id, passed along directed edges, arrives
    at every vertex it can reach, and the vertices it never reaches."""
    labels = materialize(connected_components(edges, vertices))
    smallest = labels.select(F.col("component").alias("id")).distinct()
    # Edges stay within a component, so a vertex is only reached from its own.
    hops = shortest_paths(edges.select("src", "dst", F.lit(1.0).alias("hop")), smallest, "hop", vertices)
    reached = F.col("distance") < F.lit(INFINITY)
    return labels.join(hops, "id").groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.max(F.when(reached, F.col("distance"))).cast("int").alias("rounds"),
        F.count(F.when(~reached, True)).alias("unreached"),
    )


def initial_distances(vertices: DataFrame, source: int) -> DataFrame:
    """``(id, distance)``: 0 at the source, +infinity elsewhere."""
    return vertices.select(
        "id", F.when(F.col("id") == F.lit(source), F.lit(0.0)).otherwise(F.lit(INFINITY)).alias("distance")
    )


def triplets(vertices: DataFrame, edges: DataFrame, attr: str = "attr", src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge row with the attribute of both end vertices attached:
    ``src_attr`` and ``dst_attr`` next to every edge column.  Two inner
    joins on unique vertex ids.  The vertices are stored first: only then can
    adaptive execution split the many edges of a hub over several tasks."""
    vertices = materialize(vertices.select("id", attr))
    vs = vertices.select(F.col("id").alias("__sid"), F.col(attr).alias("src_attr"))
    vd = vertices.select(F.col("id").alias("__did"), F.col(attr).alias("dst_attr"))
    t = edges.join(vs, F.col(src) == F.col("__sid"), "inner").join(vd, F.col(dst) == F.col("__did"), "inner")
    return t.drop("__sid", "__did")


def iterate_messages(
    vertices: DataFrame,
    edges: DataFrame,
    send: Callable[[Column, Column, Column], Column],
    merge: Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
    max_rounds: int | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """General vertex-message iteration.

    ``vertices(id, value)`` and ``edges(src, dst, ...)``.  Each round, every
    vertex whose value changed in the previous round (all of them in the
    first) evaluates ``send(src_value, dst_value, edge)`` on its out-edges,
    where ``edge["weight"]`` is the edge's column ``weight``; a NULL result
    sends nothing.  Every edge row sends its own message, parallel edges and
    self-loops included.  Each receiver merges its messages with the
    aggregate ``merge(msg)`` and sets ``value = update(value, merged)``.
    Rounds run until no message is sent or no value changes, or
    ``max_rounds`` is reached.  Returns ``(id, value)``.  ``snapshot_dir``
    keeps every round as ``f0``.. and a rerun resumes from the last one."""
    named = edges.select("src", "dst", F.struct(*edges.columns).alias("__edge"))
    prepared = prepare_edges(named, value="__edge", combine=None)
    written: list[str] = []
    try:
        state, k = resume(vertices.sparkSession, snapshot_dir, max_rounds)
        if state is None:
            state = store_state(vertices.select("id", "value", F.lit(True).alias("changed")), round_path(snapshot_dir, 0), written)
        elif state.where("changed").isEmpty():
            return state.select("id", "value")
        while max_rounds is None or k < max_rounds:
            k += 1
            senders = state.where("changed").select("id", "value")
            reached = prepared.send(senders, lambda v, e: F.struct(v.alias("value"), e.alias("edge")))
            receivers = state.select(F.col("id").alias("__did"), F.col("value").alias("__dv"))
            trip = reached.join(receivers, F.col("dst") == F.col("__did"), "inner")
            msgs = trip.select(F.col("dst"), send(F.col("msg.value"), F.col("__dv"), F.col("msg.edge")).alias("__msg")).where(
                F.col("__msg").isNotNull()
            )
            # Stored before they are merged: only then can adaptive execution
            # split the many messages to a hub over several tasks.
            agg = materialize(msgs, written).groupBy(F.col("dst").alias("id")).agg(merge(F.col("__msg")).alias("__merged"))
            new_value = F.when(F.col("__merged").isNull(), F.col("value")).otherwise(
                update(F.col("value"), F.col("__merged"))
            )
            merged = state.join(agg, "id", "left").select(
                "id",
                new_value.alias("value"),
                (F.col("__merged").isNotNull() & ~new_value.eqNullSafe(F.col("value"))).alias("changed"),
            )
            state, n_changed = store_counting(merged, round_path(snapshot_dir, k), written)
            if n_changed == 0:
                break
        return state.select("id", "value")
    finally:
        prepared.release()
