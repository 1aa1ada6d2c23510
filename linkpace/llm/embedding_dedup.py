"""Near-duplicate detection for embeddings using range search on a robust-pruned graph index.

Identical vectors are deduplicated first. The rest are clustered, and each is assigned to a shard in its two nearest
clusters. A graph is built per shard, and each vector's adjacency lists are merged across its shards. Each vector then
probes nearby shards with a greedy search from the medoid, followed by a range search. Candidates are verified in
double precision. Recall is measured against brute force on a sample, and the search is widened and retried if too low.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from linkpace.llm.arrays import (
    iter_blocks,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    with_arrow_columns,
)
from linkpace.llm.components import find_local_roots, find_component_roots
from linkpace.llm.pruned_graph import (
    build_graph,
    cosine_similarities,
    greedy_search,
    build_adjacency_lists,
    range_search,
)
from linkpace.llm.scratch import (
    Materializer,
    broadcast_if_small,
    join_materialized,
    keep,
    scratch_tables,
)
from linkpace.llm.vectors import (
    sample_vectors,
    to_matrix,
    normalize_rows,
    select_valid_vectors,
)

_CLUSTER_KEYS = ["label", "dimensions", "cluster"]
_BLOCK_BYTES = 2**18

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphIndexConfig:
    """Configuration for the graph index and its recall audit.

    Clusters are trained on `sample_rows` vectors, and each shard holds up to about `shard_rows` vectors. `degree`,
    `beam` and `alpha` configure each shard's graph. A vector also probes clusters whose boundaries are within `margin`
    standard deviations of a match's offset. Recall is measured by brute force on `audit_rows` vectors. While it is
    below `min_recall`, the search is retried with `beam` and `margin` doubled, up to `attempts` searches in total.
    """

    shard_rows: int = 1024
    sample_rows: int = 20_000
    degree: int = 20
    beam: int = 20
    alpha: float = 1.2
    margin: float = 2.5
    audit_rows: int = 2_000
    min_recall: float = 0.97
    attempts: int = 4


def dedup_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Group near-duplicates and return `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` per input row.

    Two vectors are linked if they have the same `label` and dimension and the search finds their cosine similarity
    to be at least `min_cosine`; there are no false positives. `n_links` counts directly linked vectors, `component_id`
    is the smallest id in the connected component, and `kept` marks the vector with that id. Rows with a null id or
    label, or a null, zero or non-finite vector, are never linked and are always kept. Rows with duplicate ids are
    treated as one vector and get the same result. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the least cosine must be above 0 and at most 1")
    with scratch_tables(embeddings.sparkSession) as materialize:
        content_hash = struct(
            *[
                xxhash64(lit(half), "label", "embedding").alias(half)
                for half in ("high", "low")
            ]
        )
        vectors = materialize(
            select_valid_vectors(
                embeddings.filter("label IS NOT NULL"), "label"
            ).withColumn("content", content_hash)
        )
        duplicate_groups = vectors.groupBy(
            "content", "label", "dimensions", "embedding"
        )
        nodes = materialize(
            duplicate_groups.agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
        )
        matches, match_counts, recall = _search_with_recall_audit(
            nodes.drop("content"), min_cosine, index, materialize
        )
        roots = find_component_roots(
            matches.selectExpr("vec_id AS a", "root AS b"), materialize
        ).toDF("vec_id", "root")
        results_by_content = (
            nodes.join(broadcast_if_small(match_counts), "vec_id", "left")
            .join(broadcast_if_small(roots), "vec_id", "left")
            .selectExpr(
                "content",
                "copies - 1 + nvl(partners, 0) AS n_links",
                "nvl(root, vec_id) AS component_id",
            )
        )
        results_by_id = join_materialized(
            vectors.select("vec_id", "content"),
            materialize(results_by_content),
            ["content"],
        )
        return keep(
            embeddings.select(col("vec_id").cast("long"))
            .join(results_by_id, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "nvl(n_links, 0) AS n_links",
                "nvl(component_id, vec_id) AS component_id",
            )
            .withColumns(
                {"kept": expr("vec_id <=> component_id"), "audited_recall": lit(recall)}
            )
        )


def _search_with_recall_audit(
    nodes: DataFrame,
    min_cosine: float,
    index: GraphIndexConfig,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame, float]:
    """Return the per-shard matches, per-node match counts (`partners`) and recall of the final search attempt."""
    # Use 2 ** bits clusters per label, enough for its vectors to fit into shards when each is assigned twice.
    cluster_bits = expr(
        f"int(greatest(0, ceil(log2(2.5 * count(*) / {index.shard_rows})))) AS bits"
    )
    bits_by_label = materialize(nodes.groupBy("label", "dimensions").agg(cluster_bits))
    sample = (
        sample_vectors(nodes, index.sample_rows, seed=0)
        .select("embedding")
        .toArrow()["embedding"]
    )
    quantizer = _ProductQuantizer(
        sample, bits_by_label.agg(F.max("bits")).first()[0] or 0
    )
    nodes = join_materialized(nodes, bits_by_label, ["label", "dimensions"])
    ground_truth = materialize(
        _count_exact_matches(nodes, min_cosine, index.audit_rows)
    )
    members = None
    for attempt in range(index.attempts):
        route = partial(
            quantizer.route,
            radius=math.sqrt(2 - 2 * min_cosine),
            margin=index.margin * 2**attempt,
        )
        routing_schema = "homes array<long>, probes array<long>"
        routed = materialize(
            with_arrow_columns(
                nodes, struct("embedding", "bits"), routing_schema, route, _BLOCK_BYTES
            )
        )
        if members is None:
            members, shard_counts = _build_shards(routed, index, materialize)
        search = partial(_search_shard, min_cosine, index.beam * 2**attempt)
        tiles = _build_search_tiles(
            routed, members, shard_counts, index.shard_rows, materialize
        )
        matches = materialize(
            tiles.applyInArrow(search, "vec_id long, partners long, root long")
        )
        match_counts = materialize(
            matches.groupBy("vec_id").agg(F.sum("partners").alias("partners"))
        )
        if (recall := _compute_recall(ground_truth, match_counts)) >= index.min_recall:
            break
        _log.warning(
            "search %d of %d found %.3f of the audited links",
            attempt + 1,
            index.attempts,
            recall,
        )
    return matches, match_counts, recall


class _ProductQuantizer:
    """Product quantizer over two subspaces. Each cluster is a centroid pair, so few centroids yield many clusters."""

    def __init__(self, sample: pa.ChunkedArray, max_bits: int):
        self.width = int(np.median(pc.list_value_length(sample))) if len(sample) else 1
        subspaces = self._halves(sample) if len(sample) else []
        self.centroids = [
            [_fit_kmeans(subspace, 2**bits) for bits in range((max_bits + 1) // 2 + 1)]
            for subspace in subspaces
        ]

    def _halves(self, embeddings: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Normalize, pad or truncate to the median dimension, and split in two. Resizing never increases distances."""
        lengths = pc.list_value_length(embeddings).to_numpy()
        matrix = np.zeros((len(lengths), self.width), np.float32)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            matrix[rows, :length] = normalize_rows(to_matrix(embeddings.take(rows)))[
                :, : self.width
            ]
        return [matrix[:, 0::2], matrix[:, 1::2]]

    def route(
        self, rows: pa.StructArray, radius: float, margin: float
    ) -> list[pa.Array]:
        """Return each vector's two nearest clusters and all the clusters it should probe."""
        subspaces = self._halves(rows.field("embedding"))
        bits_per_row = rows.field("bits").to_numpy()
        probe_radius = radius * min(1, margin / math.sqrt(self.width)) + 1e-5
        assignments = np.zeros((len(rows), 2), np.int64)
        probes = []
        for bits in np.unique(bits_per_row):
            row_indices = np.flatnonzero(bits_per_row == bits)
            code_a, dist_a = _compute_boundary_distances(
                subspaces[0][row_indices], self.centroids[0][(bits + 1) // 2]
            )
            code_b, dist_b = _compute_boundary_distances(
                subspaces[1][row_indices], self.centroids[1][bits // 2]
            )
            row, probe_a = np.nonzero(dist_a <= probe_radius)
            pair, probe_b = np.nonzero(
                np.hypot(dist_a[row, probe_a, None], dist_b[row]) <= probe_radius
            )
            probes.append(
                np.column_stack((row_indices[row[pair]], probe_a[pair] << 32 | probe_b))
            )
            dist_a[np.arange(len(code_a)), code_a] = dist_b[
                np.arange(len(code_b)), code_b
            ] = np.inf
            adjacent_a = dist_a.argmin(axis=1) << 32 | code_b
            adjacent_b = code_a << 32 | dist_b.argmin(axis=1)
            second_nearest = np.where(
                dist_a.min(axis=1) <= dist_b.min(axis=1), adjacent_a, adjacent_b
            )
            assignments[row_indices] = np.column_stack(
                (code_a << 32 | code_b, second_nearest)
            )
        row, cluster = np.unique(np.vstack(probes), axis=0).T
        offsets = np.arange(len(rows) + 1)
        return [
            to_list_array(assignments.ravel(), 2 * offsets),
            to_list_array(cluster.copy(), np.searchsorted(row, offsets)),
        ]


def _score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return points @ centroids.T - np.square(centroids).sum(axis=1) / 2


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, n_iterations: int = 8
) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(n_iterations):
        blocks = np.array_split(points, math.ceil(len(points) / 2048))
        nearest = np.concatenate(
            [_score_centroids(block, centroids).argmax(axis=1) for block in blocks]
        )
        for cluster in np.unique(nearest):
            centroids[cluster] = points[nearest == cluster].mean(axis=0)
    return centroids


def _compute_boundary_distances(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and its distance to the boundary between that centroid and every other."""
    scores = _score_centroids(points, centroids)
    nearest = scores.argmax(axis=1)
    squared_norms = np.square(centroids).sum(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(
            squared_norms[nearest, None]
            - 2 * _score_centroids(centroids[nearest], centroids),
            1e-12,
        )
    )
    return nearest, (scores.max(axis=1, keepdims=True) - scores) / centroid_distances


def _build_shards(
    routed: DataFrame, index: GraphIndexConfig, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each shard's members with their merged `neighbours`, and the shard count (`parts`) per cluster."""
    members = routed.selectExpr("*", "explode(array_distinct(homes)) AS cluster")
    shard_counts = materialize(
        members.groupBy(_CLUSTER_KEYS).agg(
            expr(f"int(ceil(count(*) / {index.shard_rows})) AS parts")
        )
    )
    members = join_materialized(members, shard_counts, _CLUSTER_KEYS).selectExpr(
        *_CLUSTER_KEYS,
        "pmod(hash(vec_id), parts) AS part",
        "vec_id",
        "embedding",
        "copies",
        "cluster = homes[0] AS at_home",
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vectors = normalize_rows(to_matrix(shard["embedding"])).astype(np.float32)
        graph = build_graph(vectors, index.degree, index.beam, index.alpha)
        ids, (src, slots) = shard["vec_id"].to_numpy(), np.nonzero(graph >= 0)
        offsets = np.searchsorted(src, np.arange(len(ids) + 1))
        return pa.table(
            {
                "vec_id": ids,
                "neighbours": to_list_array(ids[graph[src, slots]], offsets),
            }
        )

    adjacency = members.groupBy(*_CLUSTER_KEYS, "part").applyInArrow(
        build_shard_graph, "vec_id long, neighbours array<long>"
    )
    merged_neighbours = sort_array(
        array_distinct(flatten(collect_list("neighbours")))
    ).alias("neighbours")
    return (
        materialize(
            members.join(adjacency.groupBy("vec_id").agg(merged_neighbours), "vec_id")
        ),
        shard_counts,
    )


def _build_search_tiles(
    routed: DataFrame,
    members: DataFrame,
    shard_counts: DataFrame,
    shard_rows: int,
    materialize: Materializer,
):
    """Cogroup each shard with each query block of its cluster, spreading skewed clusters across many tasks."""
    queries = routed.selectExpr(
        "label",
        "dimensions",
        "explode(probes) AS cluster",
        "vec_id",
        "embedding",
        "copies",
    )
    block_counts = queries.groupBy(_CLUSTER_KEYS).agg(
        expr(f"int(ceil(count(*) / {2 * shard_rows})) AS blocks")
    )
    layout = materialize(block_counts.join(shard_counts, _CLUSTER_KEYS))

    def group_by_tile(df: DataFrame, *tile_exprs: str) -> GroupedData:
        tiled = (
            join_materialized(df, layout, _CLUSTER_KEYS)
            .selectExpr("*", *tile_exprs)
            .drop("parts", "blocks")
        )
        return tiled.groupBy(*_CLUSTER_KEYS, "part", "block")

    return group_by_tile(members, "explode(sequence(0, blocks - 1)) AS block").cogroup(
        group_by_tile(
            queries,
            "explode(sequence(0, parts - 1)) AS part",
            "int(pmod(xxhash64(vec_id), blocks)) AS block",
        )
    )


def _search_shard(
    min_cosine: float, beam: int, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    """Search one shard and return each matched vector's match count (`partners`) and local component `root`.

    To avoid double counting, a pair is recorded only when the larger id finds the smaller id in the latter's primary
    cluster. It then counts towards both vectors.
    """
    if not len(shard) or not len(queries):
        return pa.table(
            dict.fromkeys(("vec_id", "partners", "root"), np.empty(0, np.int64))
        )
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vectors_f64 = normalize_rows(to_matrix(shard["embedding"]))
    queries_f64 = normalize_rows(to_matrix(queries["embedding"]))
    vectors_f32 = vectors_f64.astype(np.float32)
    queries_f32 = queries_f64.astype(np.float32)

    def to_shard_indices(vec_ids: np.ndarray) -> np.ndarray:
        return pc.index_in(vec_ids, pa.array(ids)).fill_null(-1).to_numpy()

    neighbours, offsets = flatten_lists(shard["neighbours"])
    dst = to_shard_indices(neighbours)
    graph = build_adjacency_lists(
        len(ids), offsets_to_segment_ids(offsets)[dst >= 0], dst[dst >= 0]
    )
    entry_points = np.column_stack(
        (
            greedy_search(vectors_f32, graph, queries_f32, beam),
            to_shard_indices(query_ids),
        )
    )
    # Relax the threshold slightly, because the path to a match may pass through a node just outside the range.
    candidates = range_search(
        vectors_f32, graph, queries_f32, entry_points, 1 - 2 * (1 - min_cosine) - 1e-5
    )
    query_idx, node_idx = np.nonzero(
        candidates & shard["at_home"].to_numpy() & (ids < query_ids[:, None])
    )
    is_match = (
        cosine_similarities(queries_f64, query_idx, vectors_f64, node_idx) >= min_cosine
    )
    unique_ids, inverse = np.unique(
        np.concatenate((query_ids, ids)), return_inverse=True
    )
    a = inverse[query_idx[is_match]]
    b = inverse[len(query_ids) + node_idx[is_match]]
    copies = np.zeros(len(unique_ids))
    copies[inverse] = np.concatenate((queries["copies"], shard["copies"]))
    match_counts = (
        np.bincount(a, copies[b], len(unique_ids))
        + np.bincount(b, copies[a], len(unique_ids))
    ).astype(np.int64)
    result = pa.table(
        {
            "vec_id": unique_ids,
            "partners": match_counts,
            "root": unique_ids[find_local_roots(len(unique_ids), a, b)],
        }
    )
    return result.filter(match_counts > 0)


def _count_exact_matches(
    nodes: DataFrame, min_cosine: float, audit_rows: int
) -> DataFrame:
    """Count the `expected` matches for a bounded sample of vectors by brute force, omitting vectors with none."""
    keyed_nodes = nodes.select(
        "vec_id", "embedding", "copies", xxhash64("label", "dimensions").alias("space")
    )
    sample = sample_vectors(keyed_nodes, audit_rows, seed=1).toArrow()

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in np.intersect1d(batch["space"], sample["space"]):
                queries = sample.filter(pc.equal(sample["space"], space))
                ids = queries["vec_id"].to_numpy()
                vectors = normalize_rows(to_matrix(queries["embedding"]))
                for block in iter_blocks(
                    batch.filter(pc.equal(batch["space"], space)), _BLOCK_BYTES
                ):
                    is_match = (
                        vectors @ normalize_rows(to_matrix(block["embedding"])).T
                        >= min_cosine
                    )
                    counts = (
                        is_match & (ids[:, None] != block["vec_id"].to_numpy())
                    ) @ block["copies"].to_numpy()
                    yield pa.record_batch({"vec_id": ids, "expected": counts}).filter(
                        counts > 0
                    )

    counts = keyed_nodes.mapInArrow(count_matches, "vec_id long, expected long")
    return counts.groupBy("vec_id").agg(F.sum("expected").alias("expected"))


def _compute_recall(ground_truth: DataFrame, match_counts: DataFrame) -> float:
    """Return the lower of per-link and per-vector recall, to detect misses in both large groups and isolated pairs."""
    expected = dict(ground_truth.collect())
    if not expected:
        return 1.0
    actual = dict(
        match_counts.join(broadcast(ground_truth), "vec_id", "left_semi").collect()
    )
    per_vector_recall = sum(
        count / expected[vec_id] for vec_id, count in actual.items()
    ) / len(expected)
    return min(sum(actual.values()) / sum(expected.values()), per_vector_recall)
