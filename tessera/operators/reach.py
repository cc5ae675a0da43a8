"""How much of a graph each vertex reaches, estimated with sketches.

Every vertex keeps a sketch of the vertices it reaches within some steps; one
step more is the union with the sketches of the vertices its edges lead to.  A
sketch has a fixed size however many vertices it stands for.

Full sketches are large to send along every edge.  Vertices that reach most of a
large graph are therefore measured by the steps to a sample of its vertices, for
which a bit each is sent, and only once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.operators.graph import PreparedEdges, edge_endpoints, prepare_edges
from tessera.operators.states import materialize, store_counting, store_state

#: Base-2 logarithm of the numbers in a sketch.  2^11 of them give a standard
#: error of about 2 %.
SKETCH_SIZE = 11

#: Vertices in the sample, a multiple of 64.  Smaller graphs need none.
SAMPLE_SIZE = 1024

#: Steps that are sketched for all vertices.  Sketches are still small then, and
#: a sample would miss the few vertices that many others reach so soon.
NEAR_STEPS = 2


def steps_to_sample(prepared: PreparedEdges, vertices: DataFrame, written: list[str]) -> DataFrame:
    """``(id, own, found)`` of every vertex: whether it is in the sample of
    ``SAMPLE_SIZE`` vertices itself, and how many others of the sample it reaches
    in how many steps, as ``(steps, n)`` structs.  ``prepared`` has the edges
    turned round; ``written`` as in :func:`store_state`."""
    words = [f"w{i}" for i in range(SAMPLE_SIZE // 64)]
    sample = vertices.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_SIZE)
    sample = sample.agg(F.collect_list("id").alias("ids")).select(F.posexplode("ids").alias("bit", "id"))
    own = F.struct(*[F.expr(f"if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L)").alias(w) for i, w in enumerate(words)])
    start = vertices.join(F.broadcast(sample), "id", "left").select(
        "id",
        F.col("bit").isNotNull().alias("own"),
        own.alias("seen"),
        own.alias("fresh"),
        F.expr("cast(array() as array<struct<steps: int, n: int>>)").alias("found"),
        F.col("bit").isNotNull().alias("changed"),
    )
    state, pending = store_counting(start, None, written)
    steps = 0
    while pending:
        steps += 1
        sent = prepared.send(state.where("changed").select("id", F.col("fresh").alias("value")), lambda v, _e: v)
        got = sent.groupBy(F.col("dst").alias("id")).agg(*[F.bit_or(F.col("msg")[w]).alias(w) for w in words])
        fresh = [F.coalesce(F.col(w).bitwiseAND(F.bitwise_not(F.col("seen")[w])), F.lit(0)).alias(w) for w in words]
        joined = state.drop("fresh", "changed").join(got, "id", "left").select("id", "own", "seen", "found", F.struct(*fresh).alias("fresh"))
        n = sum((F.bit_count(F.col("fresh")[w]) for w in words), F.lit(0))
        state, pending = store_counting(
            joined.withColumn("n", n).select(
                "id",
                "own",
                F.struct(*[F.col("seen")[w].bitwiseOR(F.col("fresh")[w]).alias(w) for w in words]).alias("seen"),
                "fresh",
                F.when(F.col("n") > 0, F.array_append("found", F.struct(F.lit(steps).alias("steps"), F.col("n")))).otherwise(F.col("found")).alias("found"),
                (F.col("n") > 0).alias("changed"),
            ),
            None,
            written,
        )
    return state.select("id", "own", "found")


def far_reaching(prepared: PreparedEdges, vertices: DataFrame, total: int, sketch_size: int) -> tuple[DataFrame, dict[int, float]]:
    """``(id, reached, closeness)`` of the vertices that reach so much of the
    graph's ``total`` vertices that a sample shows it as well as a sketch, and the
    pairs that they form with others, by steps.

    Whoever reaches one of these is one of them, so that the rest of the graph
    can be measured without them."""
    # The squared relative error of n found among s is (s - n) / (s * n).
    enough = SAMPLE_SIZE / (1 + SAMPLE_SIZE / 2**sketch_size)
    own = F.col("own").cast("int")
    others = F.aggregate("found", F.lit(0), lambda n, x: n + x["n"])
    near = F.aggregate("found", F.lit(0.0), lambda n, x: n + x["n"] / x["steps"])
    share = (total - 1) / (SAMPLE_SIZE - own)
    written: list[str] = []
    many = steps_to_sample(prepared, vertices, written).where(own + others >= enough)
    measured = many.select("id", (1 + share * others).alias("reached"), (share * near).alias("closeness"), share.alias("share"), "found")
    far = store_state(measured, None, written)
    by_steps = far.select("share", F.inline("found")).groupBy("steps").agg(F.sum(F.col("share") * F.col("n")).alias("pairs"))
    return far.select("id", "reached", "closeness"), {0: float(far.count())} | {r.steps: r.pairs for r in by_steps.collect()}


def neighbourhood_sizes(edges: DataFrame, sketch_size: int = SKETCH_SIZE) -> tuple[DataFrame, DataFrame]:
    """``(id, reached, closeness)`` of every vertex on an edge, and the pairs
    ``(steps, pairs)`` of vertices at most that many steps apart.

    ``reached`` estimates the vertices that a vertex reaches along directed
    edges, itself included, and ``closeness`` the sum of 1 / steps over all
    others.  Vertices that reach no other have exactly 1 and 0.  The standard
    error of a size is about 1 / sqrt(2 ** ``sketch_size``).  Rounds run until
    no vertex reaches more than before (Boldi et al., "HyperANF", 2011).

    In graphs of more than ``SAMPLE_SIZE`` vertices, those that reach most of it
    leave the rounds after ``NEAR_STEPS``, see :func:`far_reaching`.  Their pairs
    within few steps more are known less closely if hubs form most of them."""
    spark = edges.sparkSession
    ends = edges.select("src", "dst").dropna()
    # Sketches travel against the edges: a vertex learns what its heads reach.
    prepared = prepare_edges(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    written: list[str] = []
    sketches = edge_endpoints(ends).groupBy("id").agg(F.hll_sketch_agg("id", sketch_size).alias("sketch"))
    start = sketches.select("id", "sketch", F.lit(1.0).alias("reached"), F.lit(0.0).alias("closeness"), F.lit(True).alias("changed"))
    profile, steps = [], 0
    far, far_pairs = None, {}

    def store(state: DataFrame) -> tuple[DataFrame, int]:
        obs = Observation(f"reach-{uuid.uuid4().hex[:12]}")
        stored = store_state(state.observe(obs, F.sum("reached").alias("pairs"), F.count_if("changed").alias("n")), None, written)
        profile.append(float(obs.get["pairs"] or 0.0))
        return stored, obs.get["n"]

    try:
        state, pending = store(start)
        total = pending
        while pending:
            if steps == NEAR_STEPS and total > SAMPLE_SIZE:
                far, far_pairs = far_reaching(prepared, state.select("id"), total, sketch_size)
                state = state.join(far, "id", "left_anti")
            steps += 1
            sent = prepared.send(state.where("changed").select("id", F.col("sketch").alias("value")), lambda v, _e: v)
            # Stored before they are merged, so that a hub's can be split.
            got = materialize(sent, written).groupBy(F.col("dst").alias("id")).agg(F.hll_union_agg("msg").alias("__more"))
            joined = state.join(got, "id", "left").withColumn("__all", F.when(F.col("__more").isNotNull(), F.hll_union("sketch", "__more")))
            size = F.hll_sketch_estimate("__all").cast("double")
            more = F.coalesce(size > F.col("reached"), F.lit(False))
            state, pending = store(
                joined.select(
                    "id",
                    F.coalesce("__all", "sketch").alias("sketch"),
                    F.when(more, size).otherwise(F.col("reached")).alias("reached"),
                    (F.col("closeness") + F.when(more, (size - F.col("reached")) / steps).otherwise(0.0)).alias("closeness"),
                    more.alias("changed"),
                )
            )
    finally:
        prepared.release()
    reach = state.select("id", "reached", "closeness")
    if far is not None:
        reach = reach.unionByName(far)
        profile += profile[-1:] * (max(far_pairs) + 1 - len(profile))
        for n in range(NEAR_STEPS + 1, len(profile)):
            within = sum(pairs for k, pairs in far_pairs.items() if k <= n)
            profile[n] = max(profile[n - 1], profile[n] + within)
    return reach, spark.createDataFrame([*enumerate(profile)], "steps int, pairs double")
