"""Link 64-bit fingerprints within a small Hamming distance using the anchor points algorithm (Afrati et al., 2014).

The anchors are the codewords of the Hamming code of length 31, a perfect covering code of radius 1: every 31-bit value
is within one bit of exactly one anchor, its *home* anchor. Each fingerprint is replicated as a *probe* to every anchor
within the covering radius plus the threshold, which by the triangle inequality includes the home anchor of each of its
neighbors. At each anchor, the home fingerprints are then compared with the probes.

A code on all 64 bits would need thousands of probes per fingerprint, so each half is covered separately. Fingerprints
within 4 bits are within 2 on the low half or within 1 on the high half, so about 172 probes among 2^27 anchors
guarantee no false negatives.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from mainbank.llm.exchange import bucket_count
from mainbank.llm.vectors import factorize, iter_batch_slices, expand_ranges
from mainbank.operators.combine import create_literal_df
from mainbank.workspace import materialize_to_parquet

CODE_LENGTH = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7

_VISITS_PER_BUCKET = 400_000
_PAIRS_PER_BATCH = 1 << 20


def link_near_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile: int = 4096
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect ``fingerprint`` values within ``max_distance`` bits.

    The connected components match those of the graph of all near pairs, but the pairs are never fully materialized:
    each task merges them with union-find and returns a forest. Skewed anchors are split into tiles of about ``tile``
    home fingerprints by ``tile`` probes; the tile size does not affect the components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    masks = anchor_flip_masks(max_distance)
    # Safe to broadcast: at most 73,000 rows, regardless of input size.
    masks_df = broadcast(
        create_literal_df(
            spark, masks, {"coset": "int", "flips": "bigint", "home": "boolean"}
        )
    )
    num_buckets = bucket_count(
        spark, fingerprints.count() * len(masks) / (CODE_LENGTH + 1), _VISITS_PER_BUCKET
    )

    distinct = fingerprints.select("fingerprint").distinct()
    skewed_anchors = materialize_to_parquet(
        _find_skewed_anchors(_split_fingerprints(distinct), masks_df, tile),
        "crowded_anchors",
    )
    assignments = _assign_anchors(
        _split_fingerprints(
            distinct.repartition(-(-num_buckets // 4), xxhash64("fingerprint"))
        ),
        masks_df,
    )
    members = _assign_tiles(
        assignments.join(skewed_anchors, "anchor", "left").fillna(
            1, ["home_slices", "visitor_slices"]
        )
    )
    return members.groupBy(pmod(F.hash("tile"), lit(num_buckets))).applyInArrow(
        lambda bucket: _spanning_edges(bucket, max_distance), "one bigint, other bigint"
    )


def contract_edges(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Contract each task's edges into star graphs rooted at their minimum node, preserving connectivity.

    Many anchors find the same near-duplicates, so this saves most iterations of the connected components algorithm.
    """
    num_buckets = links.count() // links_per_task + 1
    return links.groupBy(pmod(xxhash64("other"), lit(num_buckets))).applyInArrow(
        _contract_to_stars, links.schema
    )


def anchor_flip_masks(max_distance: int) -> list[tuple[int, int, bool]]:
    """Return ``(coset, flips, home)`` tuples, where ``flips`` is the XOR mask from a point to an anchor.

    ``coset`` is 32 times the half index plus the syndrome, and ``home`` flags the home anchor. The home anchor is
    listed twice because a fingerprint also probes it.
    """
    masks = []
    for half, threshold in enumerate((max_distance // 2, (max_distance - 1) // 2)):
        for weight in range(COVERING_RADIUS + threshold + 1 if threshold >= 0 else 0):
            for bits in combinations(range(CODE_LENGTH), weight):
                entry = (
                    32 * half + reduce(xor, (bit + 1 for bit in bits), 0),
                    sum(1 << bit for bit in bits),
                )
                masks += (
                    [(*entry, False), (*entry, True)]
                    if weight <= COVERING_RADIUS
                    else [(*entry, False)]
                )
    return masks


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Emit one row per fingerprint half. ``point`` holds 31 bits of the half, with the half index in the next bit."""
    points = [
        shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(2**CODE_LENGTH - 1)
        + (half << CODE_LENGTH)
        for half in range(2)
    ]
    return fingerprints.select("fingerprint", explode(array(*points)).alias("point"))


def _coset(point: Column) -> Column:
    """Combine a point's half index and Hamming syndrome (the XOR of the 1-based positions of its set bits)."""
    coset = shiftright(point, CODE_LENGTH).cast("int") * 32
    for parity_bit in range(5):
        parity_mask = sum(
            1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> parity_bit & 1
        )
        coset += bit_count(point.bitwiseAND(parity_mask)) % 2 * 2**parity_bit
    return coset


def _assign_anchors(points: DataFrame, masks_df: DataFrame) -> DataFrame:
    points_with_masks = points.withColumn("coset", _coset(col("point"))).join(
        masks_df, "coset"
    )
    return points_with_masks.withColumn("anchor", col("point").bitwiseXOR(col("flips")))


def _find_skewed_anchors(
    points: DataFrame, masks_df: DataFrame, tile: int
) -> DataFrame:
    """Return the anchors that need multiple tiles, with their home and probe slice counts.

    Low-frequency points are ignored: the number of points near an anchor is bounded, so the load they add is too.
    """
    frequent_points = points.groupBy("point").count().filter(col("count") > tile // 64)
    slice_counts = [
        greatest(ceil(F.sum(when(side, col("count"))) / tile), lit(1)).alias(name)
        for name, side in (
            ("home_slices", col("home")),
            ("visitor_slices", ~col("home")),
        )
    ]
    return (
        _assign_anchors(frequent_points, masks_df)
        .groupBy("anchor")
        .agg(*slice_counts)
        .filter("visitor_slices > 1")
    )


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Hash each fingerprint to one slice of its side (home or probe) and replicate it across the other's slices."""
    is_home = col("home")
    num_rows = col("home_slices")
    num_cols = col("visitor_slices")
    own_slice = pmod(
        xxhash64("fingerprint"), when(is_home, num_rows).otherwise(num_cols)
    )
    other_slice = col("other")
    replicated = assignments.withColumn(
        "other",
        explode(sequence(lit(0), when(is_home, num_cols).otherwise(num_rows) - 1)),
    )
    tile_index = when(is_home, own_slice * num_cols + other_slice).otherwise(
        other_slice * num_cols + own_slice
    )
    return replicated.select(
        (shiftleft(tile_index, 32) + col("anchor")).alias("tile"), "fingerprint", "home"
    )


def _spanning_edges(members: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints within each tile of a bucket and link each one to the root of its connected component."""
    tiles = members["tile"].to_numpy()
    is_home = members["home"].to_numpy()
    nodes, fingerprints = factorize(members["fingerprint"].combine_chunks())
    bits = fingerprints.to_numpy().view(np.uint64)
    probe_order = np.flatnonzero(~is_home)[np.argsort(tiles[~is_home])]
    home_nodes = nodes[is_home]
    probe_nodes = nodes[probe_order]
    starts, ends = (
        np.searchsorted(tiles[probe_order], tiles[is_home], side)
        for side in ("left", "right")
    )

    roots = np.arange(len(bits))
    for batch in iter_batch_slices(ends - starts, _PAIRS_PER_BATCH):
        home_indices, probe_indices = expand_ranges(
            starts[batch], ends[batch] - starts[batch]
        )
        left = home_nodes[batch][home_indices]
        right = probe_nodes[probe_indices]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        _union_pairs(roots, left[is_match], right[is_match])
    return _edges_to_roots(roots, fingerprints)


def _contract_to_stars(links: pa.Table) -> pa.Table:
    values, endpoints = np.unique(
        [links["one"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(values))
    _union_pairs(roots, *endpoints.reshape(2, -1))
    return _edges_to_roots(roots, pa.array(values))


def _edges_to_roots(roots: np.ndarray, fingerprints: pa.Array) -> pa.Table:
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "one": fingerprints.take(non_roots),
            "other": fingerprints.take(roots[non_roots]),
        }
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge node pairs in place with vectorized union-find. ``roots`` is fully path-compressed on entry and exit."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
