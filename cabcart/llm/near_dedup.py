"""Near-duplicate detection using banded MinHash, Bayesian pruning and exact verification.

Candidate pairs are never materialised as rows. Documents are first deduplicated by shingle set.
Those that share an LSH bucket join a *candidate group* keyed by the bucket's lowest id (``hub``).
Each group is compared in one task, which prunes and verifies only pairs that are not yet connected,
and returns a spanning forest of the verified edges.

A group too large for one task is split into slices, each of which is first compared with the hub.
This connects a large cluster of near duplicates in linear time. Members that only share a passage
are then filtered out, also in linear time, because too many of their shingles are unique to them.
Members still outside the group's largest component are compared with every slice, so no edge is
missed.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cabcart.functions.numbers import hash_bucket
from cabcart.llm import packets
from cabcart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from cabcart.llm.bloom import bloom_prefilter
from cabcart.llm.components import connected_components
from cabcart.llm.documents import distinct_texts, join_subset
from cabcart.llm.minhash import MinHash
from cabcart.llm.tasks import Columns, map_groups, map_texts, working_tables
from cabcart.operators.joins import lookup_join
from cabcart.workspace import ScratchDir, materialize

# A document with more shingles than this takes several slots, bounding memory per comparison block.
_SHINGLES_PER_SLOT = 2000
_SHINGLES_PER_COUNT = 1 << 20
_REPARTITION_BYTES = 1 << 22


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), slice_seats: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the lowest id in the connected component, and that document is the one kept.
    Every edge is verified on the full shingle sets. A null, empty or blank text has no shingles and
    matches nothing. Ids are deduplicated as in ``deduplicate_by_key``. Long texts are not
    truncated, other columns are ignored, and an empty corpus returns no rows.
    """
    texts = distinct_texts(documents)
    with working_tables(documents.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.save(_compute_sketches(texts, minhash))
        unique_sketches = scratch.save(_deduplicate_by_digest(sketches))
        candidate_groups = scratch.save(
            _build_candidate_groups(unique_sketches, minhash, scratch)
        )
        candidates = unique_sketches.join(candidate_groups, "doc_id", "semi").drop(
            "digest"
        )
        candidates = scratch.save(join_subset(texts, scratch.save(candidates)))
        planner = _ComparisonPlanner(candidates, minhash, slice_seats)
        components = planner.connect(candidate_groups, scratch).toDF(
            "doc_id", "component"
        )

        component_id = F.coalesce("component", "doc_id")
        digest_components = unique_sketches.join(components, "doc_id", "left")
        groups = lookup_join(
            sketches.select("doc_id", "n_shingles", "digest"),
            digest_components.select("digest", component_id.alias("component")),
            "digest",
            "left",
        ).select("doc_id", "n_shingles", component_id.alias("component_id"))
        result = materialize(groups, "near-duplicate-groups")
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = minhash.shingle_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxh3_128_digest(shingles[begin:end]) for begin, end in pairwise(offsets)
            ],
            "signature": [
                row.tobytes() for row in minhash.signatures(shingles, offsets)
            ],
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    return map_texts(texts, sketch_batch, schema)


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    agg_exprs = [F.any_value(name).alias(name) for name in ("n_shingles", "signature")]
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    return non_empty.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *agg_exprs)


def _build_candidate_groups(
    sketches: DataFrame, minhash: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``n_shingles`` per candidate group member, including hubs."""
    band_bytes = 2 * minhash.band_rows
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(minhash.bands)
    ]
    banded = sketches.select(
        "doc_id", "n_shingles", F.explode(F.array(*buckets)).alias("bucket")
    )
    hubs = scratch.save(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    prefiltered = banded.filter(bloom_prefilter(hubs, "bucket"))
    return lookup_join(prefiltered, hubs, "bucket").drop("bucket").distinct()


def _find_isolated_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members that share too few shingles with all others combined to match any of them."""
    (total_shingles,) = members.agg(F.sum("n_shingles")).first()
    n_partitions = total_shingles // _SHINGLES_PER_COUNT + 1
    routing = packets.Routing(n_partitions)

    def route_shingles(batch: pa.RecordBatch) -> Columns:
        all_shingles, offsets = minhash.shingle_sets(batch["text"])
        shingles, first_idx, doc_counts = np.unique(
            all_shingles.view(np.int64), return_index=True, return_counts=True
        )
        first_doc_ids = batch["doc_id"].to_numpy()[segment_ids(offsets)[first_idx]]
        return routing.send(
            shingles % n_partitions, [shingles, first_doc_ids, doc_counts]
        )

    def count_exclusive_shingles(
        _partition: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        _, shingles, first_doc_ids, doc_counts = np.hstack(
            list(packets.iter_record_batches(batches))
        )
        _, first_idx, batch_counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        doc_ids, n_exclusive = np.unique_counts(
            first_doc_ids[first_idx[batch_counts * doc_counts[first_idx] == 1]]
        )
        yield {"doc_id": doc_ids, "own": n_exclusive}

    routed = map_texts(
        members.select("doc_id", "text"),
        route_shingles,
        packets.PACKET_SCHEMA,
        _REPARTITION_BYTES,
    )
    partial_counts = map_groups(
        routing.deliver(routed),
        "route",
        count_exclusive_shingles,
        "doc_id bigint, own bigint",
    )
    max_overlap = F.col("n_shingles") - F.col("own")
    return (
        partial_counts.groupBy("doc_id")
        .agg(F.sum("own").alias("own"))
        .join(members, "doc_id")
        .filter(~minhash.is_similar(max_overlap, F.col("n_shingles"), max_overlap))
    )


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Keep groups with multiple components, and flag members of the largest as ``is_core``."""
    largest = F.max(F.struct("count", "component"))["component"]
    largest_components = (
        members.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(largest.alias("core"), F.count("*").alias("components"))
        .filter(F.col("components") > 1)
    )
    is_core = F.col("component") == F.col("core")
    return lookup_join(members, largest_components, "hub").select(
        *members.columns, is_core.alias("is_core")
    )


class _ComparisonPlanner:
    """Partitions candidate groups into comparison blocks, with their texts and signatures."""

    def __init__(self, candidates: DataFrame, minhash: MinHash, slice_seats: int):
        self._suspects, self._scheme = candidates, minhash
        self._slice_shingles = slice_seats * _SHINGLES_PER_SLOT

    def connect(self, groups: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return the connected components of all verified edges within candidate groups."""
        initial_columns = {
            "component": F.col("doc_id"),
            "is_core": F.col("doc_id") != F.col("hub"),
        }
        components = connected_components(
            self._links(groups.withColumns(initial_columns)), scratch
        )
        slice_counts = groups.groupBy("hub").agg(
            self._slices(F.lit(True)).alias("slices")
        )
        large_groups = scratch.save(
            lookup_join(groups, slice_counts.filter(F.col("slices") > 1), "hub", "semi")
        )
        if large_groups.isEmpty():
            return components

        isolated = _find_isolated_members(
            self._suspects.join(large_groups, "doc_id", "semi"), self._scheme
        )
        members = scratch.save(
            large_groups.join(isolated, "doc_id", "anti")
            .join(components.toDF("doc_id", "component"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id"))
        )
        unresolved = scratch.save(_with_largest_component(members))
        if (
            unresolved.isEmpty()
            or (new_edges := scratch.save(self._links(unresolved))).isEmpty()
        ):
            return components
        return connected_components(components.union(new_edges), scratch)

    def _links(self, members: DataFrame) -> DataFrame:
        """Compare all slice pairs in each group, except pairs of core slices (negative ids)."""
        is_core = F.col("is_core")
        slice_id = F.col("slice")
        partner_id = F.col("partner")
        n_core = F.col("core_slices")
        n_other = F.col("other_slices")
        slice_counts = members.groupBy("hub").agg(
            self._slices(is_core).alias("core_slices"),
            self._slices(~is_core).alias("other_slices"),
        )
        core_slice = -1 - hash_bucket(n_core, "doc_id")
        other_slice = hash_bucket(n_other, "doc_id")
        partner_ids = F.sequence(F.when(is_core, 0).otherwise(-n_core), n_other - 1)
        block_key = F.xxhash64(
            "hub", F.least(slice_id, partner_id), F.greatest(slice_id, partner_id)
        )
        assignments = (
            lookup_join(members, slice_counts, "hub")
            .withColumn("slice", F.when(is_core, core_slice).otherwise(other_slice))
            .withColumn("partner", F.explode(partner_ids))
            .filter(slice_id != partner_id)
            .select(block_key.alias("meeting"), "doc_id", "component")
        )
        minhash = self._scheme

        def compare_block(
            _block_key: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[Columns]:
            return _ComparisonBlock(
                pa.concat_batches(list(batches)), minhash
            ).spanning_links()

        block_members = assignments.join(self._suspects, "doc_id")
        return map_groups(
            block_members, "meeting", compare_block, "one bigint, other bigint"
        )

    def _slices(self, condition: Column) -> Column:
        weight = F.when(
            condition, F.greatest("n_shingles", F.lit(_SHINGLES_PER_SLOT))
        ).otherwise(0)
        return F.ceil(F.sum(weight) / self._slice_shingles)


class _ComparisonBlock:
    """Up to two slices of a candidate group. Texts are shingled only if a pair passes pruning."""

    def __init__(self, members: pa.RecordBatch, minhash: MinHash):
        self._members, self._scheme = members, minhash

    def spanning_links(self) -> Iterator[Columns]:
        """Yield a spanning forest of verified edges connecting the block's near duplicates."""
        members, minhash = self._members, self._scheme
        ids = members["doc_id"].to_numpy()
        sizes = members["n_shingles"].to_numpy()
        components = members["component"].to_numpy().copy()
        signatures = np.frombuffer(b"".join(members["signature"].to_pylist()), "<u2")
        signatures = signatures.reshape(len(ids), -1)
        band_keys = minhash.band_keys(signatures)
        for i in range(len(ids) - 1):
            candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
            max_overlap = np.minimum(sizes[i], sizes[candidates])
            candidates = candidates[
                minhash.is_similar(max_overlap, sizes[i], sizes[candidates])
            ]
            candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
            candidates = minhash.survivors(signatures, i, candidates)
            if len(candidates):
                overlap = self._shared_shingles(i, candidates)
                candidates = candidates[
                    minhash.is_similar(overlap, sizes[i], sizes[candidates])
                ]
            if len(candidates):
                matched_components, first_idx = np.unique(
                    components[candidates], return_index=True
                )
                components[np.isin(components, matched_components)] = components[i]
                yield {
                    "one": np.full(len(first_idx), ids[i]),
                    "other": ids[candidates[first_idx]],
                }

    def _shared_shingles(self, one: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids, offsets = self._numbered_sets
        in_query = np.zeros(len(shingle_ids), bool)
        in_query[shingle_ids[offsets[one] : offsets[one + 1]]] = True
        sizes = np.diff(offsets)[candidates]
        return segment_sums(
            in_query[shingle_ids[concat_ranges(offsets[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )

    @cached_property
    def _numbered_sets(self) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = self._scheme.shingle_sets(self._members["text"])
        return pa.array(shingles).dictionary_encode().indices.to_numpy(), offsets
