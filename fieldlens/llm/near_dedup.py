"""Near-duplicate document clustering with MinHash LSH, verifying every edge against the full shingle sets.

Buckets are never expanded into all pairs or truncated:

1. Documents with identical sets are linked to the one with the smallest id, which represents them in later steps.
2. Each document is compared with the smallest id across its buckets. This resolves most groups in linear time.
3. Buckets that still span multiple components are resolved exactly: each document outside the bucket's largest
   component is compared with all bucket members. In oversized buckets, such as those produced by templated pages, a
   lossless filter first prunes documents with too many shingles that occur in no other component.

Both comparison steps run in tiles of bounded size and emit only edges that connect different components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldlens.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    map_column,
    map_texts,
)
from fieldlens.llm.columns import threshold_to_fraction, named
from fieldlens.llm.components import connected_components
from fieldlens.llm.minhash import BAND_ROWS, MinHasher, compute_fingerprints
from fieldlens.llm.scratch import (
    Materializer,
    broadcast_ids_if_small,
    scratch,
    materialize,
)
from fieldlens.llm.shingles import RaggedArray
from fieldlens.runtime import get_shuffle_partition_count

# A tile compares two blocks of documents, each holding about this many shingles and signature values.
BLOCK_VALUES = 400_000


def find_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its distinct shingles; a
    text shorter than a shingle yields one. Documents are linked if the Jaccard similarity of their sets meets
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    A null or blank text has an empty set and is never linked. Rows with a null id are never linked either, and are
    kept with a null component. Rows with the same id are treated as one document with the union of their edges. Other
    columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    with scratch(docs.sparkSession) as stash:
        sketches, components = _find_components(
            docs,
            MinHasher(shingle_words, threshold_to_fraction(threshold)),
            block_values,
            stash,
        )
        labelled = sketches.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        component_id = coalesce("component", "doc_id").alias("component_id")
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                component_id,
                col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` keeps, unchanged: the first document of each group.

    ``versions`` may provide alternative ``(doc_id, text)`` rows for these documents, which are also used for matching.
    """
    texts = (
        docs
        if versions is None
        else docs.select("doc_id", "text").union(versions.select("doc_id", "text"))
    )
    with scratch(docs.sparkSession) as stash:
        _, components = _find_components(
            texts,
            MinHasher(shingle_words, threshold_to_fraction(threshold)),
            BLOCK_VALUES,
            stash,
        )
        duplicate_ids = materialize(components.select(col("node").alias("doc_id")))
    return docs.join(
        broadcast_ids_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(*map(named, docs.columns))


def _find_components(
    docs: DataFrame, hasher: MinHasher, block_values: int, stash: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows, and ``(node, component)`` for every document except the first of each group."""
    docs = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stash(_compute_sketches(docs, hasher))
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    agg_exprs = [
        F.min("doc_id").alias("first"),
        count("*").alias("n"),
        first("buckets").alias("buckets"),
    ]
    distinct_sets = stash(eligible.groupBy("fingerprint", "n_shingles").agg(*agg_exprs))
    exact_edges = eligible.join(distinct_sets.filter("n > 1"), "fingerprint").select(
        "doc_id", "first"
    )

    weight = (col("n_shingles") + hasher.n_bands * BAND_ROWS).alias("weight")
    postings = distinct_sets.select(
        explode("buckets").alias("bucket"), col("first").alias("doc_id"), weight
    )
    id_ranges = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    members = stash(
        postings.join(stash(id_ranges.filter("leader < last").drop("last")), "bucket")
    )
    candidates = stash(
        members.groupBy("doc_id").agg(
            F.min("leader").alias("group"), F.max("weight").alias("weight")
        )
    )
    full_sets = stash(
        _compute_shingle_sets(
            docs.join(broadcast_ids_if_small(candidates), "doc_id", "left_semi"), hasher
        )
    )

    def find_edges(groups: DataFrame) -> DataFrame:
        return _check_in_tiles(groups, full_sets, hasher, block_values, stash)

    initial_components = connected_components(
        find_edges(stash(_group_by_bucket_leader(candidates))), stash
    )
    unresolved = stash(_find_unresolved_buckets(members, initial_components, stash))
    remaining_edges = find_edges(
        _prune_large_groups(
            unresolved, full_sets, hasher.threshold, block_values, stash
        )
    )
    return sketches, connected_components(
        exact_edges.union(initial_components).union(remaining_edges), stash
    )


def _compute_sketches(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = hasher.sets(texts)
        row_offsets = np.arange(len(texts) + 1)
        buckets = list_array(
            hasher.buckets(hasher.signatures(sets)).ravel(),
            hasher.n_bands * row_offsets,
        )
        return [
            pa.array(sets.sizes),
            binary_array(compute_fingerprints(sets), 2 * row_offsets),
            buckets,
        ]

    return map_texts(
        docs,
        compute,
        "n_shingles bigint, fingerprint binary, buckets array<bigint>",
        ["doc_id"],
    )


def _compute_shingle_sets(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Recompute shingle sets and signatures for the few candidates, since they are larger to store than the texts."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = hasher.sets(texts)
        signatures = hasher.signatures(sets)
        return [
            binary_array(*sets),
            binary_array(signatures, signatures.shape[1] * np.arange(len(texts) + 1)),
        ]

    return map_texts(docs, compute, "shingles binary, signature binary", ["doc_id"])


def _group_by_bucket_leader(candidates: DataFrame) -> DataFrame:
    """Group documents by leader, the smallest id across their buckets. The leader is the group's only probe."""
    followers = candidates.filter(col("doc_id") != col("group"))
    leader_ids = followers.select(col("group").alias("doc_id")).distinct()
    leaders = candidates.join(leader_ids, "doc_id", "left_semi").withColumn(
        "group", col("doc_id")
    )
    is_leader = col("doc_id") == col("group")
    role_cols = {"label": col("doc_id"), "is_probe": is_leader, "is_target": ~is_leader}
    return followers.unionByName(leaders).withColumns(role_cols)


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, stash: Materializer
) -> DataFrame:
    """Group buckets that span multiple components by their largest component, marking members outside it as probes."""
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = stash(
        labelled.select(
            "bucket", "doc_id", "weight", coalesce("component", "doc_id").alias("label")
        )
    )
    label_counts = labelled.groupBy("bucket", "label").agg(count("*").alias("n"))
    largest_component = F.min(struct(-col("n"), "label")).label.alias("group")
    unresolved = stash(
        label_counts.groupBy("bucket")
        .agg(largest_component, count("*").alias("n_labels"))
        .filter("n_labels > 1")
    )
    groups = (
        labelled.join(unresolved, "bucket")
        .groupBy("group", "doc_id", "label")
        .agg(F.max("weight").alias("weight"))
    )
    return groups.withColumns(
        {"is_probe": col("label") != col("group"), "is_target": lit(True)}
    )


def _prune_large_groups(
    groups: DataFrame,
    full_sets: DataFrame,
    min_jaccard: Fraction,
    block_values: int,
    stash: Materializer,
) -> DataFrame:
    """Remove members of oversized groups that cannot match a document with a different label.

    Only shingles that also occur under another label can contribute to the overlap. For a match, they must make up at
    least ``min_jaccard`` of each set and ``2 * min_jaccard / (1 + min_jaccard)`` of the smaller one. Documents that
    meet the second bound are therefore sufficient as probes.
    """
    probe_weights = (
        groups.filter("is_probe").groupBy("group").agg(F.sum("weight").alias("load"))
    )
    oversized = stash(probe_weights.filter(col("load") > block_values))
    if oversized.isEmpty():
        return groups

    def unpack(packed: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(packed)
        return [list_array(data.view(np.int64), offsets // 8)]

    def meets_shared_ratio(min_ratio: Fraction) -> Column:
        return bool_or(
            col("count") * min_ratio.denominator
            >= col("size").cast("bigint") * min_ratio.numerator
        )

    members = groups.join(oversized, "group", "left_semi")
    sets = full_sets.join(members.select("doc_id", "label").distinct(), "doc_id")
    unpacked = map_column(
        sets, col("shingles"), unpack, "listed array<bigint>", ["doc_id", "label"]
    )
    shingles = (
        unpacked.withColumn("size", size("listed"))
        .withColumn("shingle", explode("listed"))
        .drop("listed")
    )
    shared_shingles = stash(
        shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("common"))
        .filter("common")
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id", "size")
        .count()
    )
    eligibility = shared_counts.groupBy("doc_id").agg(
        meets_shared_ratio(min_jaccard).alias("may"),
        meets_shared_ratio(2 * min_jaccard / (1 + min_jaccard)).alias("leads"),
    )
    eligible = stash(members.join(eligibility.filter("may"), "doc_id"))

    swap_flags = eligible.groupBy("group").agg(
        (count_if("leads") < count_if("is_probe")).alias("swap")
    )
    reassigned = eligible.join(swap_flags, "group").withColumn(
        "is_probe", expr("if(swap, leads, is_probe)")
    )
    return stash(
        groups.join(oversized, "group", "left_anti").unionByName(
            reassigned.select(groups.columns)
        )
    )


def _check_in_tiles(
    groups: DataFrame,
    full_sets: DataFrame,
    hasher: MinHasher,
    block_values: int,
    stash: Materializer,
) -> DataFrame:
    """Return edges between the labels of similar probes and targets in each group, splitting large ones into tiles."""

    def count_blocks(role: str) -> Column:
        return ceil(F.sum(when(col(f"is_{role}"), col("weight"))) / block_values).alias(
            f"{role}_blocks"
        )

    def assign_tiles(role: str, other_role: str) -> Column:
        """Return the tiles that pair a document's block in ``role`` with every block in ``other_role``."""
        own_block = pmod(xxhash64("doc_id"), col(f"{role}_blocks"))

        def build_assignment(other_block: Column) -> Column:
            row, column = (
                (own_block, other_block)
                if role == "probe"
                else (other_block, own_block)
            )
            tile_id = row * col("target_blocks") + column
            return struct(tile_id.alias("tile"), lit(role == "probe").alias("probes"))

        other_blocks = sequence(lit(0), col(f"{other_role}_blocks") - 1)
        return when(
            col(f"is_{role}"), transform(other_blocks, build_assignment)
        ).otherwise(array())

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles, offsets = flatten_bytes(tile["shingles"])
        sets = RaggedArray(shingles.view(np.uint64), offsets // 8)
        signatures = (
            flatten_bytes(tile["signature"])[0].view(np.uint32).reshape(len(tile), -1)
        )
        labels = tile["label"].to_numpy()
        is_probe = tile["probes"].to_numpy()
        edges = hasher.links(
            sets,
            signatures,
            labels,
            np.flatnonzero(is_probe),
            np.flatnonzero(~is_probe),
        )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    block_counts = stash(
        groups.groupBy("group")
        .agg(count_blocks("probe"), count_blocks("target"))
        .dropna()
    )
    tile_assignments = inline(
        concat(assign_tiles("probe", "target"), assign_tiles("target", "probe"))
    )
    members = groups.join(block_counts, "group").join(full_sets, "doc_id")
    tiles = members.select("group", tile_assignments, "label", "shingles", "signature")
    partitioned = tiles.repartition(
        get_shuffle_partition_count(groups.sparkSession), "group", "tile"
    )
    return partitioned.groupBy("group", "tile").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )
