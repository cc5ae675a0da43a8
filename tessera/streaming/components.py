"""Connected components kept current while adjacency text arrives as files.

After every micro-batch the component of each vertex so far is published as a
new Parquet version ``{output}/batch={id}``.  A batch's edges are first
translated to the components that their ends were in, so only components that
the batch touches are connected anew; the edges of earlier batches are never
read again.  Replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import adjacency_edges, connected_components, graph_vertices
from tessera.operators.states import materialize
from tessera.sources.text import parse_adjacency
from tessera.streaming.histogram import published_versions, publisher


def merge_components(labels: DataFrame | None, adj: DataFrame) -> DataFrame:
    """``(id, component)`` after the edges of ``adj(id, neighbors)`` are added
    to a graph with the components ``labels``, or to an empty one."""
    ids = graph_vertices(adj).select("id")
    if labels is None:
        labels = ids.sparkSession.createDataFrame([], "id long, component long")
    known = materialize(ids.join(labels, "id", "left"))
    ends = known.select("id", F.coalesce("component", "id").alias("root"))
    edges = adjacency_edges(adj)
    for end in ("src", "dst"):
        edges = edges.join(ends.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root")), end)
    edges = edges.select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst")).where("src != dst").distinct()
    merged = connected_components(materialize(edges)).select(F.col("id").alias("component"), F.col("component").alias("__into"))
    new = known.where("component is null").select("id", F.col("id").alias("component"))
    # Stored, so that Spark can split the many vertices of a large component.
    merged = materialize(merged)
    return labels.unionByName(new).join(merged, "component", "left").select("id", F.coalesce("__into", "component").alias("component"))


def run_components_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every adjacency file now in ``source_dir`` and return the
    component of each vertex: the smallest id that edges connect it with, in
    either direction.

    Rerunning with the same ``checkpoint`` only reads new files.  A malformed
    line fails the query, which resumes with that batch."""
    publish = publisher(output)

    def update(lines: DataFrame, batch_id: int) -> None:
        before = [v for v in published_versions(lines.sparkSession, output) if v < batch_id]
        labels = lines.sparkSession.read.parquet(f"{output.rstrip('/')}/batch={before[-1]}") if before else None
        publish(merge_components(labels, materialize(parse_adjacency(lines, "value"))), batch_id)

    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(source_dir).select(F.regexp_replace("value", "\r\\z", "").alias("value"))
    query = lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    versions = published_versions(spark, output)
    if not versions:
        return spark.createDataFrame([], "id long, component long")
    return spark.read.parquet(f"{output.rstrip('/')}/batch={versions[-1]}")
