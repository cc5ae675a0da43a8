"""How much of the traffic from one vertex passes through each other vertex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import edge_endpoints, iterate_messages
from tessera.operators.states import materialize


def route_loads(edges: DataFrame, source: int, weight: str = "weight") -> DataFrame:
    """``(id, distance, steps, load)`` of every vertex that ``source`` reaches.

    A vertex's best routes have the least total weight and, among these, the
    fewest edges; ``distance`` and ``steps`` are theirs.  The source sends one
    unit to every vertex it reaches, itself included, split equally over the
    vertex's best routes, and ``load`` is what starts, ends or passes at a
    vertex.  Parallel edges make routes of their own.  Edges without a finite
    weight of 0 or more are not used; a source on no other edge gives no rows.

    Edges on best routes lead from each number of steps to the next, so loads
    are summed backwards with one pass over the edges in all."""
    usable = edges.select("src", "dst", (F.col(weight) + 0.0).alias("weight")).where("weight >= 0 and weight < double('infinity')")
    parallel = usable.groupBy("src", "dst", "weight").agg(F.count(F.lit(1)).alias("n"))
    cheapest = parallel.groupBy("src", "dst").agg(F.min(F.struct("weight", "n")).alias("best"))
    links = materialize(cheapest.where("src != dst").select("src", "dst", "best.weight", "best.n"))

    def place(distance: Column, steps: Column) -> Column:
        return F.struct(distance.alias("distance"), steps.cast("int").alias("steps"))

    def offer(sender: Column, receiver: Column, edge: Column) -> Column:
        offered = place(sender["distance"] + edge["weight"], sender["steps"] + 1)
        return F.when(sender.isNotNull() & (receiver.isNull() | (offered < receiver)), offered)

    start = edge_endpoints(usable).select("id", F.when(F.col("id") == source, place(F.lit(0.0), F.lit(0))).alias("value"))
    reached = iterate_messages(start, links, offer, merge=F.min, update=F.least).where("value is not null")
    reached = materialize(reached.select("id", "value"))

    ends = [reached.select(F.col("id").alias(end), F.col("value").alias(f"{end}_value")) for end in ("src", "dst")]
    onward = place(F.col("src_value.distance") + F.col("weight"), F.col("src_value.steps") + 1)
    arcs = links.join(ends[0], "src").join(ends[1], "dst").where(onward == F.col("dst_value"))
    arcs = materialize(arcs.select("src", "dst", "n", F.col("dst_value.steps").alias("steps")))
    # All routes to a vertex have as many edges, so their numbers arrive at once.
    first = reached.select("id", F.when(F.col("id") == source, 1.0).otherwise(0.0).alias("value"))
    routes = iterate_messages(first, arcs, lambda s, _d, edge: F.when(s > 0, s * edge["n"]), merge=F.sum, update=lambda _, n: n)
    routes = materialize(routes)
    for end in ("src", "dst"):
        arcs = arcs.join(routes.select(F.col("id").alias(end), F.col("value").alias(f"{end}_routes")), end)
    share = F.col("n") * F.col("src_routes") / F.col("dst_routes")
    arcs = materialize(arcs.select("src", "dst", "steps", share.alias("share")))

    written: list[str] = []
    farthest = arcs.agg(F.max("steps")).first()[0] or 0
    passed = arcs.limit(0).select(F.col("src").alias("id"), F.col("share").alias("passed"))
    for steps in range(farthest, -1, -1):
        here = reached.where(F.col("value.steps") == steps).join(passed, "id", "left")
        loads = materialize(here.select("id", "value.*", (F.coalesce("passed", F.lit(0.0)) + 1).alias("load")), written)
        sent = arcs.where(F.col("steps") == steps).join(loads.select(F.col("id").alias("dst"), "load"), "dst")
        passed = sent.groupBy(F.col("src").alias("id")).agg(F.sum(F.col("load") * F.col("share")).alias("passed"))
    return edges.sparkSession.read.schema(loads.schema).parquet(*written)
