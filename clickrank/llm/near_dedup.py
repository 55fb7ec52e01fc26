"""Near-duplicate detection using SuperMinHash LSH banding, verification on full shingle sets and union-find.

Documents with the same band key share a bucket. Every pair in a bucket is either compared or already connected, without
materialising candidate pairs or capping bucket sizes. Instead, documents are shuffled into tiles (comparison groups of
bounded size), and each tile returns a spanning forest:

1. Documents with identical shingle sets are linked immediately and reduced to one representative.
2. Each document joins the candidate cluster (``family``) of the smallest id in its buckets. A cluster is one tile, or
   several if it is large. This resolves most candidates in linear time, even for very large near-duplicate groups.
3. A bucket that still spans multiple tiles and components is unresolved. Members outside its largest component
   (flagged ``outsider``) are compared with all other members.

Boilerplate shared by many dissimilar documents can skew a few buckets. Before those buckets are compared, a single
shingle count prunes every document with too much unique text to reach the similarity threshold with any other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from clickrank.llm.components import EDGES_SCHEMA, connected_components
from clickrank.llm.superminhash import SimilarityConfig
from clickrank.llm.texts import (
    select_id_and_text_bytes,
    to_list_array,
    chunk_text_batches,
)
from clickrank.models.arrays import matrix_to_list_array
from clickrank.operators.bounded import broadcast_if_small, lookup_join
from clickrank.sources.workspace import materialise

BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 1024
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, weight long, digest binary, keys array<long>"
)
_SHINGLE_SETS_SCHEMA = "doc_id long, component_id long, shingles array<long>"


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the document's connected component) and
    ``kept`` (whether the two ids are equal) for every row.

    Full texts are compared, and the similarity threshold is inclusive. Texts that are null or have no words never
    match. Rows with a null id never match either; they are kept, with a null component. Rows that share an id are
    treated as one document with multiple texts. Empty input produces empty output, and other columns are ignored.
    ``block_bytes`` affects only performance.
    """
    sketches, components = _sketch_and_group(docs, likeness, block_bytes)
    labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all columns regardless of their names."""
    _, components = _sketch_and_group(docs, likeness, block_bytes)
    duplicate_ids = broadcast_if_small(components.select("node"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["node"], "left_anti"
    )


def _sketch_and_group(
    docs: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    texts = select_id_and_text_bytes(docs)
    sketches = materialise(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, likeness), _SKETCH_SCHEMA
        )
    )
    exact_edges, distinct_sketches = _deduplicate_shingle_sets(sketches)
    members = _bucket_members(distinct_sketches)

    blocks = _assign_blocks(
        _assign_candidate_clusters(members), col("family"), block_bytes
    )
    candidates = materialise(
        texts.join(
            broadcast_if_small(blocks.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
    )
    components = connected_components(
        exact_edges.union(
            _verified_links(_assign_cluster_tiles(blocks), candidates, likeness)
        )
    )

    unresolved = _unresolved_bucket_members(
        members, _with_component(blocks, components)
    )
    if not unresolved.isEmpty():
        tiles = _assign_unresolved_bucket_tiles(
            _prune_oversized_buckets(unresolved, candidates, likeness, block_bytes),
            block_bytes,
        )
        components = connected_components(
            components.union(_verified_links(tiles, candidates, likeness))
        )
    return sketches, components


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        texts = chunk["text"].to_pylist()
        shingle_sets = [likeness.shingles(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "weight": [len(text) + _ROW_OVERHEAD_BYTES for text in texts],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "keys": matrix_to_list_array(likeness.band_keys(shingle_sets)),
            }
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from duplicates to the smallest id with the same shingle set, and the deduplicated sketches."""
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    joined = eligible.join(
        broadcast_if_small(_min_id_per_duplicate_key(eligible, "digest")),
        "digest",
        "left",
    )
    is_duplicate = coalesce(col("doc_id") > col("first"), lit(False))
    return joined.filter(is_duplicate).select("doc_id", "first").toDF(
        "node", "parent"
    ), joined.filter(~is_duplicate)


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id``, ``weight`` and the smallest id (``first``) for buckets with multiple documents."""
    entries = sketches.select(explode("keys").alias("key"), "doc_id", "weight")
    return materialise(entries.join(_min_id_per_duplicate_key(entries, "key"), "key"))


def _min_id_per_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest id for each duplicated value of ``key``. The result must be materialised so that adaptive
    query execution can split skewed partitions when it is joined back."""
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    return materialise(key_stats.filter(col("rows") > 1).drop("rows"))


def _assign_candidate_clusters(members: DataFrame) -> DataFrame:
    """Assign each document a parent (``home``, the smallest id in its buckets) and a grandparent (``family``)."""
    parents = materialise(
        members.groupBy("doc_id").agg(
            F.min("first").alias("home"), F.max("weight").alias("weight")
        )
    )
    return materialise(
        parents.join(parents.select("doc_id", "home").toDF("home", "family"), "home")
    )


def _assign_blocks(docs: DataFrame, group_key: Column, block_bytes: int) -> DataFrame:
    """Add a ``block`` id per ``group_key``, hash-partitioning groups that are larger than ``block_bytes``."""
    docs = docs.withColumn("crowd", group_key)
    block_counts = docs.groupBy("crowd").agg(
        ceil(F.sum("weight") / block_bytes).alias("parts")
    )
    salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    joined = lookup_join(docs, block_counts.filter(col("parts") > 1), "crowd", "left")
    return materialise(
        joined.withColumn("block", xxhash64("crowd", salt)).drop("crowd", "parts")
    )


def _assign_cluster_tiles(blocks: DataFrame) -> DataFrame:
    """Create one tile per block, including members' parents and grandparents to connect a large cluster's blocks."""
    tiles = blocks.select(
        col("block").alias("tile"),
        explode(array("doc_id", "home", "family")).alias("doc_id"),
    )
    return tiles.distinct().withColumns(
        {"component_id": col("doc_id"), "side": col("doc_id")}
    )


def _unresolved_bucket_members(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return unresolved bucket members, flagging those outside the bucket's largest component as ``outsider``."""
    members = members.select("key", "doc_id").join(blocks.drop("home"), "doc_id")
    component_stats = members.groupBy("key", "component_id").agg(
        count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = component_stats.groupBy("key").agg(
        F.max(struct("size", "component_id"))["component_id"].alias("largest"),
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("open"),
    )
    unresolved = members.join(materialise(buckets.filter("open").drop("open")), "key")
    return materialise(
        unresolved.withColumn("outsider", col("component_id") != col("largest")).drop(
            "largest"
        )
    )


def _prune_oversized_buckets(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Drop members that cannot gain an edge from buckets whose ``outsider`` rows total more than ``block_bytes``."""
    outsider_bytes = (
        members.filter("outsider").groupBy("key").agg(F.sum("weight").alias("weight"))
    )
    hot_keys = materialise(
        outsider_bytes.filter(col("weight") > block_bytes).select("key")
    )
    if hot_keys.isEmpty():
        return members
    hot_keys = broadcast_if_small(hot_keys)
    hot_key_members = members.join(hot_keys, "key", "left_semi")
    docs = materialise(hot_key_members.select("doc_id", "component_id").distinct())
    candidate_ids = _filter_by_overlap_bound(
        texts.join(broadcast_if_small(docs), "doc_id"), likeness
    )
    other_members = members.join(hot_keys, "key", "left_anti")
    return materialise(
        other_members.unionByName(
            hot_key_members.join(candidate_ids, "doc_id", "left_semi")
        )
    )


def _filter_by_overlap_bound(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the ids of documents whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that all shingles shared with other components occur in a single document. Documents whose bound
    is below the threshold cannot match another component in ``docs``.
    """
    shingle_sets = materialise(
        docs.mapInArrow(
            lambda batches: _shingle_sets(batches, likeness), _SHINGLE_SETS_SCHEMA
        )
    )
    entries = shingle_sets.select("*", size("shingles").alias("size")).withColumn(
        "shingle", explode("shingles")
    )
    shingle_flags = entries.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("several")
    )
    shared_shingles = materialise(shingle_flags.filter("several").select("shingle"))
    overlap_counts = (
        entries.join(shared_shingles, "shingle").groupBy("doc_id", "size").count()
    )
    return overlap_counts.filter(
        likeness.reached_by(col("count"), col("size").cast("long"))
    ).select("doc_id")


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        shingle_sets = [
            likeness.shingles(text).view(np.int64) for text in chunk["text"].to_pylist()
        ]
        yield chunk.select(["doc_id", "component_id"]).append_column(
            "shingles", to_list_array(shingle_sets)
        )


def _assign_unresolved_bucket_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles of one or two blocks so that every ``outsider`` shares a tile with each member of its bucket.

    Large components get dedicated blocks, so the few outsiders of a large group are concentrated in few blocks.
    """
    docs = materialise(
        members.drop("key", "outsider")
        .withColumnRenamed("block", "earlier_block")
        .distinct()
    )
    large_components = (
        docs.groupBy("component_id")
        .agg((F.sum("weight") > block_bytes).alias("heavy"))
        .filter("heavy")
    )
    group_key = when(col("heavy"), xxhash64("component_id")).otherwise(col("family"))
    docs = _assign_blocks(
        lookup_join(docs, large_components, "component_id", "left"),
        group_key,
        block_bytes,
    )

    members = members.select("key", "doc_id", "outsider").join(docs, "doc_id")
    # Pair outsiders with every block in their bucket, and other members only with blocks containing an outsider.
    join_flag = explode(
        when(col("outsider"), lit([True, False])).otherwise(lit([True]))
    )
    partner_blocks = (
        members.select("key", join_flag, "block")
        .toDF("key", "outsider", "partner")
        .distinct()
    )
    tile = xxhash64(least("block", "partner"), greatest("block", "partner"))
    side = when(col("block") == col("partner"), col("earlier_block")).otherwise(
        col("block")
    )
    block_pairs = members.join(partner_blocks, ["key", "outsider"])
    return block_pairs.select(
        tile.alias("tile"), "doc_id", "component_id", side.alias("side")
    ).distinct()


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    joined = docs.join(
        components.select("node", "parent").toDF("doc_id", "component_id"),
        "doc_id",
        "left",
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _verified_links(
    seats: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges between components that have near-duplicate documents in the same tile.

    ``seats`` holds the document-to-tile assignments. Documents with the same ``side`` are not compared.
    """
    tiles = seats.join(texts, "doc_id").groupBy("tile")
    return tiles.applyInArrow(lambda tile: _link_tile(tile, likeness), EDGES_SCHEMA)


def _link_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Run union-find over the document pairs in a tile that share a band key and meet the similarity threshold.

    Pairs that are already connected are skipped, as are documents with too little overlap with the rest of the tile.
    """
    shingle_sets = [likeness.shingles(text) for text in tile["text"].to_pylist()]
    band_keys = likeness.band_keys(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    doc_shingle_ids = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    sides = tile["side"].to_numpy()
    components = tile["component_id"].to_numpy()
    roots = components.copy()
    in_left_doc = np.zeros(len(vocabulary), bool)

    is_shared = np.bincount(shingle_ids) > 1
    max_overlap = np.array(
        [np.count_nonzero(is_shared[ids]) for ids in doc_shingle_ids]
    )
    eligible = np.flatnonzero((sizes > 0) & likeness.reached_by(max_overlap, sizes))
    sorted_by_size = eligible[np.argsort(sizes[eligible])]
    for position, left in enumerate(sorted_by_size[:-1]):
        candidates = sorted_by_size[position + 1 :]
        candidates = candidates[likeness.reached_by(sizes[left], sizes[candidates])]
        candidates = candidates[
            (roots[candidates] != roots[left]) & (sides[candidates] != sides[left])
        ]
        in_left_doc[doc_shingle_ids[left]] = True
        for right in candidates[(band_keys[candidates] == band_keys[left]).any(axis=1)]:
            if roots[right] != roots[left]:
                overlap = np.count_nonzero(in_left_doc[doc_shingle_ids[right]])
                if likeness.reached_by(overlap, sizes[left] + sizes[right] - overlap):
                    min_root, max_root = sorted((roots[left], roots[right]))
                    roots[roots == max_root] = min_root
        in_left_doc[doc_shingle_ids[left]] = False
    return pa.table(
        {"node": components[roots < components], "parent": roots[roots < components]}
    )
