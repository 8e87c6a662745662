"""Near-duplicate document clustering with b-bit MinHash.

1. Sketch each text once and deduplicate documents with identical shingle sets, keeping the smallest id.
2. Treat documents that share an LSH band as candidates. The smallest id in a band's bucket is its *anchor*.
3. Compare each candidate with its smallest anchor. This costs one comparison per document and connects nearly all
   of a duplicate cluster, regardless of its size.
4. If an anchor's buckets still span multiple components, compare every member outside the largest component with
   all other members. A candidate pair is therefore skipped only if it is already connected.

Comparisons run in tiles of bounded size. Each tile estimates similarities from the signatures, verifies likely
matches against the full shingle sets, and emits only the edges needed to connect them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    offsets_to_segment_ids,
    sorted_distinct,
)
from aerolens.llm.components import connected_components
from aerolens.llm.documents import deduplicate_by_doc_id, select_texts
from aerolens.llm.hot_groups import with_group_aggregates
from aerolens.llm.minhash import MinHasher, estimate_similarity
from aerolens.llm.workers import Columns, map_batches, map_groups
from aerolens.operators.joins import lookup_join
from aerolens.runtime.scratch import materialized, scratch_tables
from aerolens.runtime.sizing import broadcast_if_small, repartition_if_small

# Target number of shingles per tile side. A fixed per-document overhead also bounds the number of documents.
SHINGLES_PER_BLOCK = 2**20
_SHINGLES_PER_DOCUMENT = 2**10

_MATRIX_CELLS = 2**22


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least ``percent``. Texts are
    split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. A text shorter than
    ``shingle_words`` yields a single shingle of all its words. A text that is null or has no words yields no
    shingles, matches nothing and is kept. See :func:`~aerolens.llm.documents.deduplicate_by_doc_id` for id handling.
    Empty input produces an empty result.
    """
    hasher = MinHasher(shingle_words, percent)
    docs = repartition_if_small(deduplicate_by_doc_id(select_texts(docs)))
    with scratch_tables(docs.sparkSession) as materialize:
        schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
        sketches = materialize(
            map_batches(docs, partial(_compute_sketches, hasher), schema, small=True)
        )
        non_empty = sketches.filter("n_shingles > 0")
        duplicates = with_group_aggregates(
            non_empty.select("doc_id", "digest"),
            "digest",
            "doc_id",
            original=(F.min, "doc_id"),
        )
        duplicates = materialize(
            duplicates.filter("doc_id > original").select("doc_id", "original")
        )

        members = materialize(
            _bucket_members(non_empty.join(duplicates, "doc_id", "left_anti"))
        )
        candidates = docs.join(
            broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
        )
        schema = "doc_id bigint, n_shingles bigint, signature binary, shingles binary"
        shingle_sets = materialize(
            map_batches(
                candidates, partial(_build_shingle_sets, hasher), schema, small=True
            )
        )

        edges = materialize(
            _find_component_edges(*_pair_with_min_anchor(members), shingle_sets, hasher)
        )
        components = connected_components(edges)
        unresolved = materialize(
            _find_unresolved_members(
                materialize(_with_component(members, "doc_id", components))
            )
        )
        if not unresolved.isEmpty():
            edges = _find_component_edges(
                unresolved.filter("component != group"),
                unresolved,
                shingle_sets,
                hasher,
            )
            components = connected_components(components.union(edges))

        result = sketches.select("doc_id", "n_shingles").join(
            duplicates, "doc_id", "left"
        )
        result = _with_component(
            result.withColumn("original", F.coalesce("original", "doc_id")),
            "original",
            components,
        )
        is_canonical = (F.col("doc_id") == F.col("component")).alias("kept")
        return materialized(
            result.select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                is_canonical,
            )
        )


def _compute_sketches(hasher: MinHasher, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = hasher.shingle_sets(batch["text"])
    bands, _ = hasher.sketch(shingles, offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ],
        "bands": list_array(bands.ravel(), np.arange(len(offsets)) * bands.shape[1]),
    }


def _build_shingle_sets(hasher: MinHasher, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = hasher.shingle_sets(batch["text"])
    _, signatures = hasher.sketch(shingles, offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "signature": binary_array(
            signatures.ravel(), np.arange(len(offsets)) * signatures.shape[1]
        ),
        "shingles": binary_array(shingles, offsets * shingles.itemsize),
    }


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Pair each ``anchor`` with every ``doc_id`` in its buckets, including itself. Singleton buckets are skipped."""
    buckets = sketches.select("doc_id", F.explode("bands").alias("band"))
    non_anchors = with_group_aggregates(
        buckets, "band", "doc_id", anchor=(F.min, "doc_id")
    ).filter("doc_id > anchor")
    return non_anchors.select(
        "anchor", F.explode(F.array("anchor", "doc_id")).alias("doc_id")
    ).distinct()


def _pair_with_min_anchor(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the left and right inputs for comparing each candidate with its smallest anchor."""
    candidates = (
        members.groupBy("doc_id")
        .agg(F.min("anchor").alias("group"))
        .filter("doc_id > group")
    )
    anchors = candidates.select(F.col("group").alias("doc_id"), "group").distinct()
    return anchors.withColumn("component", F.col("doc_id")), candidates.withColumn(
        "component", F.col("doc_id")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of anchors that span multiple components, with ``group`` set to the largest component."""
    largest_component = F.min_by(
        "component", F.struct(-F.col("count"), "component")
    ).alias("group")
    sizes = members.groupBy("anchor", "component").count()
    anchors = (
        sizes.groupBy("anchor")
        .agg(largest_component, F.count("*").alias("components"))
        .filter("components > 1")
    )
    return (
        lookup_join(members, anchors, ["anchor"])
        .select("group", "doc_id", "component")
        .distinct()
    )


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _find_component_edges(
    left: DataFrame, right: DataFrame, shingle_sets: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Find edges between components by comparing the left and right documents of each ``group`` in tiles."""
    num_blocks = F.ceil(
        F.sum(F.col("n_shingles") + _SHINGLES_PER_DOCUMENT) / SHINGLES_PER_BLOCK
    )
    heights, widths = (
        side.join(shingle_sets.select("doc_id", "n_shingles"), "doc_id")
        .groupBy("group")
        .agg(num_blocks.alias(name))
        for side, name in ((left, "height"), (right, "width"))
    )

    def explode_tile_indices(is_hashed_axis: Column, size_col: str) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("doc_id"), F.col(size_col)))
        return F.explode(
            F.when(is_hashed_axis, hashed_index).otherwise(
                F.sequence(F.lit(0), F.col(size_col) - 1)
            )
        )

    sides = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    tiles = (
        lookup_join(sides, heights.join(widths, "group"), ["group"])
        .join(shingle_sets, "doc_id")
        .withColumn("row", explode_tile_indices(F.col("is_left"), "height"))
        .withColumn("column", explode_tile_indices(~F.col("is_left"), "width"))
    )
    return map_groups(
        tiles,
        ["group", "row", "column"],
        partial(_find_tile_edges, hasher),
        "node bigint, component bigint",
    )


def _find_tile_edges(hasher: MinHasher, tile: pa.RecordBatch) -> Columns:
    is_left = tile["is_left"].to_numpy(zero_copy_only=False)
    left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    component_ids, local_ids = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )

    estimates = estimate_similarity(
        *(flat_bytes(tile["signature"].take(side))[0] for side in (left, right))
    )
    is_candidate = (estimates >= hasher.least_estimate) & (
        local_ids[left, None] != local_ids[right]
    )
    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[rows],
        right[columns],
        is_candidate[rows][:, columns],
    )

    sizes = tile["n_shingles"].to_numpy()
    intersections = _intersection_sizes(
        tile["shingles"].take(left), tile["shingles"].take(right)
    )
    is_similar = 100 * intersections >= hasher.percent * (
        sizes[left, None] + sizes[right] - intersections
    )
    rows, columns = np.nonzero(is_candidate & is_similar)
    roots = component_ids[
        _local_connected_components(
            len(component_ids), local_ids[left[rows]], local_ids[right[columns]]
        )
    ]
    return {
        "node": component_ids[roots != component_ids],
        "component": roots[roots != component_ids],
    }


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Count shingles shared by each left (row) and right (column) set by multiplying incidence matrices."""
    sides = [
        (data.view(np.uint64), offsets // 8)
        for data, offsets in map(flat_bytes, (left, right))
    ]
    common = np.intersect1d(
        *(sorted_distinct(shingles) for shingles, _ in sides), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    step = max(1, _MATRIX_CELLS // max(1, len(left), len(right)))
    for start in range(0, len(common), step):
        left_matrix, right_matrix = (
            _incidence_matrix(shingles, offsets, common[start : start + step])
            for shingles, offsets in sides
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _incidence_matrix(
    shingles: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_range_idx = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
    column_idx = np.searchsorted(columns, shingles[in_range_idx])
    found = columns[column_idx] == shingles[in_range_idx]
    matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    matrix[offsets_to_segment_ids(offsets)[in_range_idx[found]], column_idx[found]] = 1
    return matrix


def _local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute the connected components of nodes ``0 .. num_nodes - 1`` within one tile."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
