"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within the radius only if they share a *variant*: a value within half the
radius of both. Candidates are found by enumerating each fingerprint's variants and grouping by
variant.

At radius 4 each fingerprint has 2,081 variants, far too many to shuffle individually. The shuffle
key is therefore a subset of a variant's bits, its *shard*. All of a fingerprint's variants in one
shard are shuffled as a single row holding the fingerprint and its remaining bit flips, which the
receiving task expands. The key length grows with the number of fingerprints, and shards skewed by
near-duplicates are split on additional bits, so the number of variants per task is bounded for any
data distribution.

Flipping every pair of key bits would make the row count quadratic in the key length. However, two
fingerprints within 4 bits differ by at most 2 in one of their 32-bit halves, so they share a
variant for which each flips at most one bit of that half. Rows are therefore generated with each
half as the *leading* half, where the key starts and fewer flips are allowed, so each additional
key bit adds only two rows. The same approach applies to other radii.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.operators.components import compute_component_labels
from flatbed.operators.skew import lookup_join

BITS = 64
MAX_RADIUS = 6
MAX_SHARD_VARIANTS = 1 << 21

_HALF_BITS = BITS // 2
_SEGMENT_STARTS = (_HALF_BITS, 3 * BITS // 4)
_SPLIT_BITS = 8
_HEADROOM = 4


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_shard_variants: int = MAX_SHARD_VARIANTS
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connectivity as all pairs within ``radius`` bits.

    The ``fingerprint`` column must contain distinct, non-null bigints. Each shard returns a
    spanning forest of its verified pairs, so the edge count is never quadratic in group size.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS}")

    def build_edges(shard: pa.Table) -> pa.Table:
        return _link_shard(shard, radius)

    shards = _shard_variants(fingerprints, radius, max_shard_variants)
    return shards.groupBy("key_mask", "shard").applyInArrow(
        build_edges, "a bigint, b bigint"
    )


def _shard_variants(
    fingerprints: DataFrame, radius: int, max_variants: int
) -> DataFrame:
    """Return one row per fingerprint for each shard that contains any of its variants.

    A variant belongs to a shard if its bits under ``key_mask`` equal ``shard``.
    """
    flips, leading_flips = _flip_limits(radius)
    num_variants = fingerprints.count() * len(_flip_masks(0, BITS, radius)[flips])
    key_bits = min(ceil(log2(max(_HEADROOM * num_variants / max_variants, 2))), BITS)
    key_offsets = [0, _HALF_BITS] if leading_flips < flips else [0]
    unsharded_df = fingerprints.selectExpr(
        "fingerprint", "0L AS shard", f"{flips} AS flips"
    )
    unsharded_df = unsharded_df.withColumn("start", F.explode(F.lit(key_offsets)))
    pending_df = _extend_shard_keys(unsharded_df, 0, key_bits, radius)
    completed_dfs = []
    while key_bits < BITS:
        sizes = F.lit([len(masks) for masks in _flip_masks(key_bits, BITS, radius)])
        loads = pending_df.groupBy("key_mask", "shard").agg(
            F.sum(sizes[F.col("flips")]).alias("load")
        )
        skewed_shards = storage.stage(
            loads.filter(F.col("load") > max_variants), "crowded-shards"
        )
        if skewed_shards.isEmpty():
            break
        joined_df = lookup_join(
            pending_df, skewed_shards, ["key_mask", "shard"], F.col("fingerprint")
        )
        completed_dfs.append(joined_df.filter("load IS NULL").drop("load"))
        skewed_df = storage.stage(
            joined_df.filter("load IS NOT NULL"), "crowded-variants"
        )
        new_key_bits = min(key_bits + _SPLIT_BITS, BITS)
        pending_df, key_bits = (
            _extend_shard_keys(skewed_df, key_bits, new_key_bits, radius),
            new_key_bits,
        )
    sharded_df = reduce(DataFrame.unionByName, completed_dfs, pending_df)
    # Keep columns with repeated values adjacent to improve shuffle compression.
    return sharded_df.select("key_mask", "shard", "flips", "fingerprint")


def _extend_shard_keys(
    df: DataFrame, key_bits: int, new_key_bits: int, radius: int
) -> DataFrame:
    """Extend shard keys to ``new_key_bits`` bits, emitting one row per allowed flip mask."""
    masks = F.array(
        *[F.lit(m.view(np.int64)) for m in _flip_masks(key_bits, new_key_bits, radius)]
    )
    extension_mask = _align_mask_sql(
        f"{np.uint64((1 << new_key_bits) - (1 << key_bits)).view(np.int64)}L"
    )
    key_mask = _align_mask_sql(f"{np.uint64((1 << new_key_bits) - 1).view(np.int64)}L")
    return df.withColumn("mask", F.explode(masks[F.col("flips")])).selectExpr(
        "fingerprint",
        "start",
        f"shard | ((fingerprint & {extension_mask}) ^ {_align_mask_sql('mask')}) AS shard",
        "flips - bit_count(mask) AS flips",
        f"{key_mask} AS key_mask",
    )


def _align_mask_sql(mask: str) -> str:
    """Return SQL that swaps the halves of ``mask`` for rows whose key starts in the upper half."""
    return f"(shiftleft({mask}, start) | shiftrightunsigned({mask}, start))"


def _link_shard(shard: pa.Table, radius: int) -> pa.Table:
    fingerprints = shard["fingerprint"].to_numpy()
    flips = shard["flips"].to_numpy()
    key_mask = shard["key_mask"][0].as_py()
    unsigned = fingerprints.view(np.uint64)
    aligned = (
        unsigned if key_mask & 1 else unsigned << _HALF_BITS | unsigned >> _HALF_BITS
    )
    members, hubs = _find_collisions(
        aligned, flips, (key_mask % 2**BITS).bit_count(), radius
    )
    members, hubs = np.divmod(np.unique(members * len(shard) + hubs), len(shard))
    distances = np.bitwise_count(
        (fingerprints[members] ^ fingerprints[hubs]).view(np.uint64)
    )
    in_radius = distances <= radius
    roots = fingerprints[
        compute_component_labels(len(shard), members[in_radius], hubs[in_radius])
    ]
    is_non_root = roots != fingerprints
    return pa.table({"a": fingerprints[is_non_root], "b": roots[is_non_root]})


def _find_collisions(
    fingerprints: np.ndarray, flips: np.ndarray, key_bits: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant.

    Any two fingerprints within the radius share a variant whose nearest fingerprint is within the
    radius of both, so the resulting star graphs preserve all-pairs connectivity.

    Variants are expanded one bit segment at a time. A variant whose prefix is unique so far cannot
    collide and is pruned.
    """
    variants = fingerprints >> key_bits << key_bits
    row_ids = np.arange(len(fingerprints))
    bounds = [key_bits, *(start for start in _SEGMENT_STARTS if start > key_bits), BITS]
    for low, high in pairwise(bounds):
        variants, row_ids, flips = _apply_flip_masks(
            variants, row_ids, flips, _flip_masks(low, high, radius)
        )
        collisions = _find_low_bit_collisions(variants, high)
        variants = variants[collisions]
        row_ids = row_ids[collisions]
        flips = flips[collisions]

    order = np.lexsort((flips, variants))
    variants = variants[order]
    row_ids = row_ids[order]
    return row_ids, row_ids[np.searchsorted(variants, variants, "right") - 1]


def _apply_flip_masks(
    variants: np.ndarray,
    row_ids: np.ndarray,
    flips: np.ndarray,
    masks_by_flips: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply every allowed mask and return the new variants, source row ids and remaining flips."""
    flipped = []
    source_row_ids = []
    remaining_flips = []
    for budget, masks in enumerate(masks_by_flips):
        indices = np.flatnonzero(flips == budget)
        flipped.append((variants[indices, None] ^ masks).ravel())
        source_row_ids.append(np.repeat(row_ids[indices], len(masks)))
        remaining_flips.append(np.tile(budget - np.bitwise_count(masks), len(indices)))
    return (
        np.concatenate(flipped),
        np.concatenate(source_row_ids),
        np.concatenate(remaining_flips),
    )


def _find_low_bit_collisions(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the indices of values whose lowest ``num_bits`` bits are not unique."""
    mask = (1 << num_bits) - 1
    order = np.argsort(values & mask)
    equals_next = np.diff(values[order] & mask) == 0
    has_collision = np.zeros(len(values), bool)
    has_collision[1:] |= equals_next
    has_collision[:-1] |= equals_next
    return order[has_collision]


def _flip_limits(radius: int) -> tuple[int, int]:
    """Return the maximum bit flips per variant, in total and within the leading half."""
    return ceil(radius / 2), ceil((radius // 2) / 2)


def _flip_masks(low: int, high: int, radius: int) -> list[np.ndarray]:
    """Return the allowed XOR masks for bits ``[low, high)``, indexed by remaining flip count.

    Bit positions are relative to the start of the leading half.
    """
    flips, leading_flips = _flip_limits(radius)
    masks = _hamming_ball(high - low, flips) << low
    bit_counts = np.bitwise_count(masks)
    leading_counts = np.bitwise_count(masks & (2**_HALF_BITS - 1))
    return [
        masks[
            (bit_counts <= budget)
            & (leading_counts <= max(leading_flips - (flips - budget), 0))
        ]
        for budget in range(flips + 1)
    ]


def _hamming_ball(num_bits: int, flips: int) -> np.ndarray:
    """Return all ``num_bits``-bit values with at most ``flips`` bits set, ordered by popcount."""
    bit_masks = np.uint64(1) << np.arange(num_bits, dtype=np.uint64)
    layers = [np.zeros(1, np.uint64)]
    for _ in range(flips):
        prev_layer = layers[-1][:, None]
        layers.append((prev_layer | bit_masks)[bit_masks > prev_layer])
    return np.concatenate(layers)
