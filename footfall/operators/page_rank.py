"""Join-based PageRank, checkpointed to shared scratch storage so that losing an executor recomputes few iterations.

Edges are represented as paths. A path is a sequence of hops, each a DataFrame of ``start``, ``end`` and ``weight``.
The weights of all routes from one node to another sum to 1 if there is an edge and to 0 otherwise. An explicit edge
list is a single-hop path. A multi-hop path can represent far more edges than it has rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_with_fanout, join_lookup
from footfall.operators.rows import union_by_name
from footfall.storage.scratch import materialize

Path = Sequence[DataFrame]

_CHECKPOINT_INTERVAL = 5


def page_rank(
    nodes: DataFrame, paths: Sequence[Path], iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after exactly ``iterations`` iterations.

    Each iteration adds the same base score to every node: the teleport term plus the mass redistributed from
    dangling nodes. Because the update is linear, the score is a sum over walk lengths of the mass reaching the node
    when all nodes start at 1, each weighted by an earlier base score. This avoids a global aggregation between
    iterations: the base scores are derived afterwards from the constraint that scores sum to 1.
    """
    paths = _normalize_weights(paths, damping)
    # With multiple paths, every iteration without a checkpoint would multiply the size of the query plan.
    checkpoint_interval = _CHECKPOINT_INTERVAL if len(paths) == 1 else 1
    scores = nodes.select("node", F.lit(1.0).alias("amount"))
    walks = [scores.withColumn("length", F.lit(0))]
    for start_length in range(1, iterations + 1, checkpoint_interval):
        pending_walks = []
        for length in range(
            start_length, min(start_length + checkpoint_interval, iterations + 1)
        ):
            scores = _added([_propagate_scores(scores, path) for path in paths])
            pending_walks.append(scores.withColumn("length", F.lit(length)))
        walks.append(
            materialize(
                union_by_name(*pending_walks).filter(F.col("node").isNotNull()), "walks"
            )
        )
        scores = walks[-1].filter(F.col("length") == length)

    all_walks = union_by_name(*walks)
    mass_by_length = dict(all_walks.groupBy("length").sum("amount").collect())
    base_scores = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base_score * mass_by_length.get(lag, 0.0)
            for lag, base_score in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated_mass) / mass_by_length.get(0, 1.0))
    return all_walks.groupBy("node").agg(
        F.sum(F.col("amount") * F.get(F.lit(base_scores), "length")).alias("score")
    )


def build_bundle_paths(
    endpoints: DataFrame, bundle_keys: list[str], wide_threshold: int
) -> list[Path]:
    """Build paths connecting every source to every target in each bundle, without self-loops or duplicate edges.

    ``endpoints`` has the ``bundle_keys`` columns, ``node`` and ``is_source``. Bundles with at least ``wide_threshold``
    source-target pairs are represented without their cross product; all others become an explicit edge list.
    """
    endpoints = materialize(endpoints.distinct(), "ends")
    pair_counts = endpoints.groupBy(*bundle_keys).agg(
        (F.count_if("is_source") * F.count_if(~F.col("is_source"))).alias("pairs")
    )
    wide_bundles = pair_counts.filter(F.col("pairs") >= wide_threshold).select(
        *bundle_keys, F.monotonically_increasing_id().alias("wide_id")
    )
    if wide_bundles.isEmpty():
        return [[_enumerate_edges(endpoints, bundle_keys)]]
    wide_bundles = materialize(wide_bundles, "bundles")
    return _with_wide_bundles(
        _enumerate_edges(
            join_lookup(endpoints, wide_bundles, bundle_keys, "left_anti"), bundle_keys
        ),
        join_lookup(endpoints, wide_bundles, bundle_keys),
    )


def _enumerate_edges(endpoints: DataFrame, bundle_keys: list[str]) -> DataFrame:
    sources = endpoints.filter("is_source").withColumnRenamed("node", "start")
    targets = endpoints.filter("NOT is_source").withColumnRenamed("node", "end")
    edges = sources.join(targets, bundle_keys).filter(F.col("start") != F.col("end"))
    return edges.select("start", "end").distinct().withColumn("weight", F.lit(1))


def _with_wide_bundles(
    explicit_edges: DataFrame, wide_endpoints: DataFrame
) -> list[Path]:
    """Add wide bundles as a path through node equivalence classes, removing duplicate edges and cancelling self-loops.

    Nodes that are sources of the same set of wide bundles form a class, identified by a 128-bit digest of that set,
    and likewise for targets. A source class is connected to a target class if they share a bundle.
    """
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "wide_id")).alias(half)
            for half in ("high", "low")
        )
    )
    classes = materialize(
        wide_endpoints.groupBy("node", "is_source").agg(digest.alias("class")),
        "classes",
    )
    members = join_lookup(wide_endpoints, classes, ["node", "is_source"]).select(
        "wide_id", "is_source", "class"
    )
    members = materialize(members.distinct(), "members")
    sources = members.filter("is_source").selectExpr("wide_id", "class AS leaves")
    targets = members.filter("NOT is_source").selectExpr("wide_id", "class AS enters")
    class_edges = materialize(
        join_with_fanout(sources, targets, "wide_id", ["leaves"])
        .drop("wide_id")
        .distinct(),
        "links",
    )

    source_classes = classes.filter("is_source").selectExpr(
        "node AS start", "class AS leaves"
    )
    target_classes = classes.filter("NOT is_source").selectExpr(
        "node AS end", "class AS enters"
    )
    class_path = [
        source_classes.selectExpr("start", "leaves AS end", "1 AS weight"),
        class_edges.selectExpr("leaves AS start", "enters AS end", "1 AS weight"),
        target_classes.selectExpr("enters AS start", "end", "1 AS weight"),
    ]

    def filter_by_class_edges(edges: DataFrame, how: str) -> DataFrame:
        classified = join_lookup(
            join_lookup(edges, source_classes, "start", "left"),
            target_classes,
            "end",
            "left",
        )
        return join_lookup(classified, class_edges, ["leaves", "enters"], how).select(
            "start", "end", "weight"
        )

    self_loop_corrections = filter_by_class_edges(
        source_classes.selectExpr("start", "start AS end", "-1 AS weight"), "left_semi"
    )
    return [
        [
            filter_by_class_edges(explicit_edges, "left_anti").union(
                self_loop_corrections
            )
        ],
        class_path,
    ]


def _normalize_weights(paths: Sequence[Path], damping: float) -> list[Path]:
    """Scale the paths so that each node's outgoing weights sum to ``damping``."""

    def count_successors(path: Path) -> DataFrame:
        last_hop, *earlier_hops = (
            hop.selectExpr("end AS start", "start AS end", "weight")
            for hop in reversed(path)
        )
        return _propagate_scores(
            last_hop.groupBy("end").sum("weight").toDF("node", "amount"), earlier_hops
        )

    out_degrees = _added([count_successors(path) for path in paths]).toDF(
        "start", "degree"
    )
    normalized_weight = (F.col("weight") * damping / F.col("degree")).alias("weight")
    return [
        [
            materialize(
                join_lookup(first_hop, out_degrees, "start").select(
                    "start", "end", normalized_weight
                ),
                "shares",
            ),
            *later_hops,
        ]
        for first_hop, *later_hops in paths
    ]


def _propagate_scores(scores: DataFrame, path: Path) -> DataFrame:
    for hop in path:
        contributions = join_lookup(
            scores.selectExpr("node AS start", "amount"), hop, "start"
        )
        scores = contributions.groupBy(F.col("end").alias("node")).agg(
            F.expr("sum(amount * weight) AS amount")
        )
    return scores


def _added(dfs: list[DataFrame]) -> DataFrame:
    return (
        dfs[0]
        if len(dfs) == 1
        else union_by_name(*dfs).groupBy("node").agg(F.sum("amount").alias("amount"))
    )
