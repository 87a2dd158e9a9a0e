"""Find near-duplicate embeddings using NN-descent (Dong, Charikar and Li, 2011).

Random-hyperplane trees initialise each vector's neighbour list. Each round then compares a vector's
neighbours with each other and keeps the most similar. A link is a pair that meets the similarity threshold.
A list containing only links doubles in capacity; if it is still saturated at the maximum size, the search
falls back to exact comparison. Recall against a brute-force sample determines when the graph is good enough.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    first,
    forall,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from flowloom.errors import InputError
from flowloom.functions.columns import hash_values
from flowloom.llm.components import (
    connected_components,
    propagate_to_duplicates,
    label_components,
)
from flowloom.llm.frames import (
    bounded_sample,
    identified,
    salted_join,
    stored,
    aggregate_with_salts,
)
from flowloom.llm.tasks import map_block_pairs, map_groups

log = logging.getLogger(__name__)

# Bridge entries record reachability, not direct neighbours. They keep clusters connected when lists overflow.
_ENTRY_SCHEMA = "id bigint, neighbour bigint, cosine double, bridge boolean"
_TREE_DEPTH = 48
_CONVERGENCE_TOLERANCE = 0.001
# Widens a ball's search radius enough to absorb floating-point rounding error.
_COSINE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class DescentConfig:
    """Configuration for the NN-descent search.

    Neighbour lists start at ``neighbours`` entries and double up to ``max_neighbours``. Each round samples up
    to ``visits`` forward and reverse neighbours per vector. No task compares more than ``group_size`` vectors
    with each other at once. To measure recall, every vector whose id is divisible by ``audit_every`` is compared
    with all others. So is a random sample of ``audit_queries`` vectors, in case the table has few such ids.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 32
    visits: int = 4
    trees: int = 4
    group_size: int = 1024
    audit_queries: int = 2000
    target_recall: float = 0.99
    max_rounds: int = 30
    seed: int = 42
    audit_every: int = 50


@dataclass(frozen=True)
class VectorLinks:
    """The result of a near-duplicate search.

    ``vectors`` holds ``n_links``, ``component_id`` and the ``kept`` flag for each ``vec_id``.
    ``edges`` holds the links (``id``, ``neighbour``, ``cosine``) in the distinct vectors' final neighbour lists.
    ``recall`` is the mean fraction of an audited vector's true links counted in ``n_links``. Links to exact
    duplicates need no search and are excluded from recall. It is ``None`` if no audited vector has any other link.
    """

    vectors: DataFrame
    edges: DataFrame
    recall: float | None


def link_similar_vectors(
    embeddings: DataFrame, config: DescentConfig = DescentConfig()
) -> VectorLinks:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity (double precision) meets the threshold.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or has a null or
    non-finite element. Vectors of different dimensions are never compared. Exact duplicates are searched once and
    linked to each other. ``vec_id`` is handled as in ``identified``, other columns are ignored, and empty input
    produces empty output. Raises ``InputError`` if the target recall is not reached within ``max_rounds``.

    The list size limit never drops links: a component with a saturated list is compared exactly, block by
    block, with itself and with every other vector of the same label that is close enough to link with it. This
    takes time, but not memory, quadratic in the component size.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite & exists(vector, lambda x: x != 0) & col("label").isNotNull()
    ).eqNullSafe(True)
    rows = identified(embeddings, "vec_id", "embedding").select(
        col("vec_id").cast("long").alias("id"),
        xxhash64("label", size(vector)).alias("space"),
        vector.alias("vector"),
        struct(*hash_values(is_valid, col("label"), vector)).alias("fingerprint"),
        is_valid.alias("usable"),
    )
    dedup_aggs = [
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ]
    is_audited = bool_or(col("id") % config.audit_every == 0).alias("audited")
    distinct_vectors = stored(
        aggregate_with_salts(
            rows.filter("usable"),
            ["fingerprint", "space"],
            ["id"],
            *dedup_aggs,
            is_audited,
        ),
        "vectors",
    )
    nodes = distinct_vectors.select("id", "space", "vector", "copies")

    ground_truth = _true_link_counts(distinct_vectors, config)
    graph = _run_nn_descent(nodes, ground_truth, config)
    edges = _filter_links(graph, config)
    component_edges = graph.filter(
        col("bridge") | ((col("cosine") >= config.threshold) & ~col("saturated"))
    )
    components = connected_components(component_edges.select("id", "neighbour"))
    link_counts, components = _complete_saturated_components(
        nodes, edges, components, config
    )
    recall = _estimate_recall(link_counts, ground_truth)
    if _is_below_target_recall(recall, config):
        raise InputError(
            f"Recall is {recall:.3f} after {config.max_rounds} rounds; allow more rounds or trees"
        )
    labelled = propagate_to_duplicates(rows, distinct_vectors, link_counts, components)
    vectors = labelled.selectExpr(
        "id AS vec_id", "n_links", "component AS component_id", "id = component AS kept"
    )
    return VectorLinks(vectors, edges.select("id", "neighbour", "cosine"), recall)


def _run_nn_descent(
    nodes: DataFrame, ground_truth: DataFrame, config: DescentConfig
) -> DataFrame:
    """Refine the graph until it converges and meets the target recall, building more trees while recall is too low.

    Saturated lists are excluded from both checks because their vectors are compared exactly afterwards.
    """
    graph = _merge_neighbour_lists(
        _tree_neighbours(nodes, config, 0).withColumn("round", lit(0)), config
    )
    recall = _estimate_unsaturated_recall(nodes, graph, ground_truth, config)
    for round_no in range(1, config.max_rounds + 1):
        candidates = _neighbours_of_neighbours(nodes, graph, config, round_no)
        if _is_below_target_recall(recall, config):
            candidates = candidates.unionByName(
                _tree_neighbours(nodes, config, round_no)
            )
        candidates = candidates.withColumn("round", lit(round_no))
        graph = _merge_neighbour_lists(
            graph.drop("saturated").unionByName(candidates), config
        )
        recall = _estimate_unsaturated_recall(nodes, graph, ground_truth, config)
        links = _filter_links(graph, config).filter("NOT saturated")
        n_new, n_total = links.agg(
            count_if(col("round") == round_no), count("*")
        ).first()
        log.info(
            "Round %d added %d of %d links; audited recall %s",
            round_no,
            n_new,
            n_total,
            recall,
        )
        if (
            not _is_below_target_recall(recall, config)
            and n_new <= _CONVERGENCE_TOLERANCE * n_total
        ):
            break
    return graph


def _filter_links(graph: DataFrame, config: DescentConfig) -> DataFrame:
    return graph.filter(~col("bridge") & (col("cosine") >= config.threshold))


def _estimate_recall(link_counts: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the mean fraction of true links found per audited vector, or ``None`` if there are no true links."""
    audited = ground_truth.join(
        link_counts.groupBy("id").agg(F.sum("n_links").alias("found")), "id", "left"
    ).fillna(0)
    vector_recall = least(col("found") / col("n_links"), lit(1.0))
    return audited.agg(avg(vector_recall)).first()[0]


def _is_below_target_recall(recall: float | None, config: DescentConfig) -> bool:
    return recall is not None and recall < config.target_recall


def _estimate_unsaturated_recall(
    nodes: DataFrame, graph: DataFrame, ground_truth: DataFrame, config: DescentConfig
) -> float | None:
    """Apply ``_estimate_recall`` to the vectors whose neighbour lists are not saturated."""
    edges = _filter_links(graph, config).join(ground_truth, "id", "left_semi")
    return _estimate_recall(
        _with_link_counts(edges, nodes),
        ground_truth.join(edges.filter("saturated"), "id", "left_anti"),
    )


def _with_link_counts(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``id`` and ``n_links`` (the neighbour's copy count) for each pair whose neighbour is in ``nodes``."""
    return pairs.join(
        nodes.selectExpr("id AS neighbour", "copies AS n_links"), "neighbour"
    ).select("id", "n_links")


def _tree_neighbours(
    nodes: DataFrame, config: DescentConfig, round_no: int
) -> DataFrame:
    """Generate candidates by sorting vectors by their random-hyperplane tree path and comparing nearby ones."""
    n_trees, seed = config.trees, config.seed

    @arrow_udf("array<bigint>")
    def compute_paths(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), n_trees), np.int64)
        for length in np.unique(lengths):
            planes = np.random.default_rng([seed, round_no]).normal(
                size=(length, n_trees * _TREE_DEPTH)
            )
            sign_bits = (
                _to_scaled_matrix(vectors.filter(lengths == length)) @ planes > 0
            )
            codes[lengths == length] = sign_bits.reshape(-1, n_trees, _TREE_DEPTH) @ (
                1 << np.arange(_TREE_DEPTH)
            )
        return pa.array(list(codes), pa.list_(pa.int64()))

    members = nodes.select(
        "id",
        "vector",
        "space",
        posexplode(compute_paths("vector")).alias("tree", "path"),
    )
    return _local_joins(
        members.withColumn("group", xxhash64("space", "tree")), "path", config
    )


def _neighbours_of_neighbours(
    nodes: DataFrame, graph: DataFrame, config: DescentConfig, round_no: int
) -> DataFrame:
    """Group each vector with a sample of its forward and reverse neighbours, and compare them pairwise.

    All vectors sample by the same hash priority within a round, so top-priority vectors are grouped with their
    whole neighbourhood. Sampling is done by aggregation, so high-degree vectors do not cause task skew.
    """
    edges = graph.select("id", "neighbour")
    priority = xxhash64(lit(config.seed), lit(round_no), "neighbour")
    buckets = edges.union(graph.select("neighbour", "id")).groupBy(
        "id", pmod(priority, lit(config.visits))
    )
    sampled = buckets.agg(min_by("neighbour", priority).alias("group")).join(
        nodes, "id"
    )
    members = sampled.select("group", "id", "vector").union(
        nodes.select("id", "id", "vector")
    )
    return _local_joins(
        members.withColumn("seat", xxhash64(lit(round_no), "id")), "seat", config
    )


def _local_joins(members: DataFrame, sort_col: str, config: DescentConfig) -> DataFrame:
    """Find each member's nearest neighbours in its ``group``. Large groups are split across tasks by ``sort_col``."""
    threshold = config.threshold
    min_neighbours = config.neighbours
    max_neighbours = config.max_neighbours

    def generate_candidates(group: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ids = group["id"].to_numpy()
        vectors = _to_scaled_matrix(group["vector"])
        cosines = _cosine_similarities(vectors, vectors)
        np.fill_diagonal(cosines, -np.inf)
        is_linked = cosines >= threshold
        top_k = np.argsort(-cosines, axis=1)[:, : min(max_neighbours, len(ids) - 1)]
        rows, ranks = np.nonzero(
            np.arange(top_k.shape[1])
            < np.maximum(is_linked.sum(axis=1), min_neighbours)[:, None]
        )
        columns = top_k[rows, ranks]
        roots = (
            label_components(ids, *np.nonzero(is_linked)) if is_linked.any() else ids
        )
        bridge_rows = np.flatnonzero(roots != ids)
        return (
            ids[np.append(rows, bridge_rows)],
            np.append(ids[columns], roots[bridge_rows]),
            np.append(cosines[rows, columns], np.zeros(len(bridge_rows))),
            np.arange(len(rows) + len(bridge_rows)) >= len(rows),
        )

    members = members.select("group", sort_col, "id", "vector")
    sorted_members = members.repartitionByRange(
        "group", sort_col, "id"
    ).sortWithinPartitions("group", sort_col, "id")
    return map_groups(
        sorted_members, ["group"], generate_candidates, _ENTRY_SCHEMA, config.group_size
    )


def _merge_neighbour_lists(entries: DataFrame, config: DescentConfig) -> DataFrame:
    """Merge candidates into the neighbour lists. Capacity doubles until it exceeds the link count or hits the limit."""
    merged = entries.repartition("id").groupBy("id", "neighbour", "bridge")
    merged = merged.agg(F.max("cosine").alias("cosine"), F.min("round").alias("round"))
    node_window = Window.partitionBy("id", "bridge")
    ranked = merged.withColumns(
        {
            "rank": row_number().over(node_window.orderBy(desc("cosine"), "neighbour")),
            "n_links": count_if(col("cosine") >= config.threshold).over(node_window),
        }
    )
    doublings = greatest(ceil(log2((col("n_links") + 1) / config.neighbours)), lit(0))
    capacity = least(
        config.neighbours * F.pow(lit(2), doublings), lit(config.max_neighbours)
    )
    pruned_graph = ranked.filter(col("bridge") | (col("rank") <= capacity))
    is_saturated = col("n_links") >= config.max_neighbours
    return stored(
        pruned_graph.withColumn("saturated", is_saturated).drop("rank", "n_links"),
        "graph",
    )


def _true_link_counts(distinct_vectors: DataFrame, config: DescentConfig) -> DataFrame:
    """Count each audited vector's links by brute force, weighted by neighbour copy count. Omit unlinked vectors."""
    threshold = config.threshold

    def count_links(
        queries: pa.RecordBatch, block: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = queries["id"].to_numpy()
        is_linked = (
            _cosine_similarities(
                _to_scaled_matrix(queries["vector"]), _to_scaled_matrix(block["vector"])
            )
            >= threshold
        )
        counts = (is_linked & (ids[:, None] != block["id"].to_numpy())) @ block[
            "copies"
        ].to_numpy()
        return ids[counts > 0], counts[counts > 0]

    nodes = distinct_vectors.select("id", "space", "vector", "copies", "audited")
    sampled = bounded_sample(nodes, "id", config.audit_queries, config.seed).filter(
        "NOT audited"
    )
    audited = stored(nodes.filter("audited").unionByName(sampled), "audited")
    counts = map_block_pairs(
        audited,
        nodes,
        "space",
        count_links,
        "id bigint, n_links bigint",
        config.group_size,
    )
    return stored(counts.groupBy("id").agg(F.sum("n_links").alias("n_links")), "audit")


def _complete_saturated_components(
    nodes: DataFrame, edges: DataFrame, components: DataFrame, config: DescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return link counts (weighted by copy count) and components, including links that overflowed the lists.

    A component with a saturated list is partitioned into balls of about ``group_size`` vectors. Every link with an
    endpoint in a ball is found by exact comparison; the rest come from the neighbour lists.
    """
    pairs = (
        edges.select("id", "neighbour")
        .union(edges.select("neighbour", "id"))
        .distinct()
    )
    if edges.filter("saturated").isEmpty():
        return _with_link_counts(pairs, nodes), components

    saturation_flags = edges.groupBy("id").agg(F.max("saturated").alias("saturated"))
    members = components.join(saturation_flags, "id", "left").fillna(False)
    n_balls = when(F.max("saturated"), ceil(count("*") / config.group_size)).alias(
        "balls"
    )
    members = salted_join(
        components,
        aggregate_with_salts(members, ["component"], ["id"], n_balls),
        ["component"],
        ["id"],
    )
    ball_id = when(
        col("balls").isNotNull(), xxhash64("component", pmod(xxhash64("id"), "balls"))
    )
    members = stored(
        members.select("id", "component", ball_id.alias("own_ball")), "members"
    )
    labelled_nodes = nodes.join(members, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )

    exact_counts = stored(_find_ball_links(labelled_nodes, config), "exact-links")
    pairs = pairs.join(members.filter("own_ball IS NOT NULL"), "id", "left_anti")
    graph_counts = _with_link_counts(pairs, labelled_nodes.filter("own_ball IS NULL"))
    merge_edges = exact_counts.filter("component != root").select("component", "root")
    if not merge_edges.isEmpty():
        components = connected_components(components.union(merge_edges))
    return exact_counts.select("id", "n_links").union(graph_counts), components


def _find_ball_links(labelled_nodes: DataFrame, config: DescentConfig) -> DataFrame:
    """Compare each ball's vectors with all candidates in its search radius, counting each pair once.

    Returns one row per vector and block pair in which it has links: ``id``, ``n_links``, ``component``
    and ``root``, the smallest component id it is connected to within that block pair.
    """
    threshold = config.threshold

    def compare_blocks(
        members: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        in_same_ball = candidates["at_home"].to_numpy(zero_copy_only=False)
        dedup_mask = ~in_same_ball | (
            members["id"].to_numpy()[:, None] < candidates["id"].to_numpy()
        )
        is_linked = dedup_mask & (
            _cosine_similarities(
                _to_scaled_matrix(members["vector"]),
                _to_scaled_matrix(candidates["vector"]),
            )
            >= threshold
        )
        n_links = np.append(
            is_linked @ candidates["copies"].to_numpy(),
            members["copies"].to_numpy() @ is_linked,
        )
        ids, components = (
            np.append(members[name].to_numpy(), candidates[name].to_numpy())
            for name in ("id", "component")
        )
        rows, columns = np.nonzero(is_linked)
        roots = label_components(components, rows, len(members) + columns)
        return tuple(
            column[n_links > 0] for column in (ids, n_links, components, roots)
        )

    members = labelled_nodes.filter("own_ball IS NOT NULL").withColumnRenamed(
        "own_ball", "ball"
    )
    candidates = stored(
        _find_ball_candidates(members, labelled_nodes, config), "reach"
    ).join(labelled_nodes, "id")
    # Each endpoint of a link between two balls is a candidate for the other's ball, so one direction is enough.
    candidates = candidates.filter("own_ball IS NULL OR own_ball <= ball")
    common_cols = ["ball", "id", "vector", "copies", "component"]
    join_inputs = members.select(*common_cols), candidates.selectExpr(
        *common_cols, "own_ball <=> ball AS at_home"
    )
    schema = "id bigint, n_links bigint, component bigint, root bigint"
    return map_block_pairs(
        *join_inputs, "ball", compare_blocks, schema, config.group_size
    )


def _find_ball_candidates(
    members: DataFrame, nodes: DataFrame, config: DescentConfig
) -> DataFrame:
    """Pair each ``ball`` with the ``id`` of every vector in its space that could link with one of its ``members``.

    Angular distance obeys the triangle inequality, so a candidate's distance from the ball's centroid is at
    most the ball's radius plus the threshold angle.
    """
    threshold_angle = np.arccos(np.clip(config.threshold, -1, 1))

    def compute_bounds(ball: pa.Table) -> pa.Table:
        vectors = _to_scaled_matrix(ball["vector"].combine_chunks())
        centroid = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).mean(
            axis=0, keepdims=True
        )
        # A near-zero centroid has no direction, so fall back to the first vector. The bound holds for any centre.
        centre = (
            centroid if np.linalg.norm(centroid) > _COSINE_TOLERANCE else vectors[:1]
        )
        radius = np.arccos(np.clip(_cosine_similarities(centre, vectors).min(), -1, 1))
        min_cosine = np.cos(min(radius + threshold_angle, np.pi)) - _COSINE_TOLERANCE
        columns = [ball["ball"][:1], ball["space"][:1], centre.tolist(), [min_cosine]]
        return pa.table(columns, names=["id", "space", "centre", "least_cosine"])

    def find_within_radius(
        balls: pa.RecordBatch, block: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = _cosine_similarities(
            _to_scaled_matrix(balls["centre"]), _to_scaled_matrix(block["vector"])
        )
        rows, columns = np.nonzero(cosines >= balls["least_cosine"].to_numpy()[:, None])
        return balls["id"].to_numpy()[rows], block["id"].to_numpy()[columns]

    schema = "id bigint, space bigint, centre array<double>, least_cosine double"
    balls = stored(
        members.select("ball", "space", "vector")
        .groupBy("ball")
        .applyInArrow(compute_bounds, schema),
        "balls",
    )
    vectors = nodes.select("id", "space", "vector")
    return map_block_pairs(
        balls,
        vectors,
        "space",
        find_within_radius,
        "ball bigint, id bigint",
        config.group_size,
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )
