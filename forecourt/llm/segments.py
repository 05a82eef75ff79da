"""Partition sets of word shingles into the segments indexed by the Jaccard join.

Two sets with a similarity of at least t differ in at most (1 - t) / t times the size of either.
Hashing the shingles into more segments than that guarantees that the sets match on at least one
segment. Sets of similar size form a *band* and are partitioned the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.batches import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
)
from forecourt.llm.columns import WHITE_SPACE

# Approximate size ratio between the largest and smallest set in a band.
BAND_RATIO = Fraction(3, 2)

# A band gets one spare segment per this many required ones, so that hot segments can be skipped.
REQUIRED_STEPS_PER_SPARE = 4

# Bitmap sizing: approximate bits per allowed difference, and maximum length in 64-bit words.
BITS_PER_DIFFERENCE = 16
MAX_BITMAP_WORDS = 64

# The constants of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

PROFILE_TYPE = (
    "struct<size: bigint, screens: array<struct<doubt: bigint, keys: array<bigint>>>>"
)
ENTRIES_TYPE = (
    "array<struct<band: int, spare_steps: int, "
    "entries: array<struct<segment: int, key: bigint, is_deletion: boolean>>>>"
)
BITMAPS_TYPE = "array<struct<band: int, bitmap: array<bigint>>>"
OVERLAP_TYPE = "struct<shared: bigint, total: bigint>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over ``width``-word shingles. Texts match if they reach ``threshold``.

    The methods take Arrow arrays of texts and return arrays of the types defined above.
    """

    width: int
    threshold: Fraction

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return each set's size and, per band, the keys of its first non-empty segments.

        The keys act as a prefix filter. A similar set lacks at most ``limit`` of the non-empty
        segments, so the first ``spare`` they have in common are among the first ``limit + spare``
        of both. A set that shares fewer than ``doubt`` keys with other sets has no match in that
        band.
        """
        segments = _Segments(self, texts)
        non_empty = np.flatnonzero(
            np.bincount(segments.member_segment, minlength=len(segments.keys))
        )
        non_empty_counts = np.bincount(
            segments.segment_owner[non_empty], minlength=len(segments.bands)
        )
        prefix_lengths = np.minimum(non_empty_counts, segments.limits + segments.spares)
        keys = segments.keys[
            non_empty[
                concat_ranges(counts_to_offsets(non_empty_counts)[:-1], prefix_lengths)
            ]
        ].view(np.int64)
        prefix_filters = to_struct_array(
            doubt=prefix_lengths - segments.limits,
            keys=to_list_array(prefix_lengths, keys),
        )
        return to_struct_array(
            size=segments.sizes,
            screens=to_list_array(segments.band_counts, prefix_filters),
        )

    def entries(self, texts: pa.Array) -> pa.Array:
        """Return index entries per band: each segment's exact key and one-shingle deletion keys.

        Each segment provides two probe steps, and ``limit + 1`` steps find all matches. The rest
        are counted in ``spare_steps``.
        """
        segments = _Segments(self, texts)
        entry_segment = np.concatenate(
            [np.arange(len(segments.keys)), segments.member_segment]
        )
        keys = np.concatenate(
            [segments.keys, segments.keys[segments.member_segment] - segments.members]
        )
        entry_owner = segments.segment_owner[entry_segment]
        order = np.argsort(entry_owner, kind="stable")
        entries = to_struct_array(
            segment=segments.segment_number[entry_segment[order]].astype(np.int32),
            key=keys[order].view(np.int64),
            is_deletion=order >= len(segments.keys),
        )
        per_band = to_struct_array(
            band=segments.bands.astype(np.int32),
            spare_steps=(2 * segments.segment_counts - segments.limits - 1).astype(
                np.int32
            ),
            entries=to_list_array(
                np.bincount(entry_owner, minlength=len(segments.bands)), entries
            ),
        )
        return to_list_array(segments.band_counts, per_band)

    def bitmaps(self, texts: pa.Array) -> pa.Array:
        """Return a bitmap per band, in which every shingle flips one bit (Sandes et al., 2020).

        The Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
        """
        segments = _Segments(self, texts)
        word_counts = np.minimum(
            1 + segments.segment_counts * BITS_PER_DIFFERENCE // 64, MAX_BITMAP_WORDS
        )
        word_indices = _assign_buckets(
            segments.members, segments.member_owner, word_counts
        )
        bitmap_words = np.zeros(word_counts.sum(), np.uint64)
        np.bitwise_xor.at(
            bitmap_words,
            word_indices,
            np.uint64(1) << (segments.members & np.uint64(63)),
        )
        bitmaps = to_list_array(word_counts, bitmap_words.view(np.int64))
        return to_list_array(
            segments.band_counts,
            to_struct_array(band=segments.bands.astype(np.int32), bitmap=bitmaps),
        )

    def plausible_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the pairs of a ``node`` (``a``) and a candidate (``b``) that pass the bitmap filter.

        Rows have a ``size`` and a ``bitmap`` and must be grouped by ``tile`` and ``band``: first the
        tile's own nodes in sorted order, then the nodes that have ``candidates`` among them.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        rows = (row for batch in batches for row in batch.to_pandas().itertuples())
        runs = groupby(rows, lambda row: (row.tile, row.band, row.candidates is None))
        for (_, _, is_build_side), run in runs:
            if is_build_side:
                build_rows = [(row.node, row.size, row.bitmap) for row in run]
                nodes, sizes, bitmaps = map(np.array, zip(*build_rows))
                continue
            for row in run:
                indices = np.searchsorted(nodes, row.candidates)
                hamming_distances = np.bitwise_count(
                    (bitmaps[indices] ^ row.bitmap).view(np.uint64)
                ).sum(axis=1)
                min_differences = np.maximum(
                    hamming_distances.astype(np.int64),
                    np.abs(sizes[indices] - row.size),
                )
                max_allowed = (
                    (sizes[indices] + row.size)
                    * (denominator - numerator)
                    // (denominator + numerator)
                )
                passed = indices[min_differences <= max_allowed]
                if len(passed):
                    yield pa.record_batch(
                        {"a": np.full(len(passed), row.node), "b": nodes[passed]}
                    )

    def overlaps(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return each pair's exact intersection and union sizes, comparing words, not hashes."""
        num_pairs = len(left)
        _, shingles, counts = self._shingles(pa.concat_arrays([left, right]))
        shingle_bytes = pa.Array.from_buffers(
            pa.binary(4 * self.width),
            len(shingles),
            [None, pa.py_buffer(shingles.tobytes())],
        )
        shingle_ids = (
            shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        side, pair_indices = np.divmod(parent_indices(counts), num_pairs)
        packed_keys = np.sort(pair_indices << 33 | shingle_ids << 1 | side)
        is_new = np.diff(packed_keys >> 1, prepend=-1) != 0
        is_shared = ~is_new & (np.diff(packed_keys, prepend=-1) != 0)
        return to_struct_array(
            shared=np.bincount(packed_keys[is_shared] >> 33, minlength=num_pairs),
            total=np.bincount(packed_keys[is_new] >> 33, minlength=num_pairs),
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and their count per text."""
        tokens, shingles, counts = self._shingles(texts)
        vocabulary = [*tokens.vocabulary.to_numpy(zero_copy_only=False), b""]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        hashes = np.zeros(len(shingles), np.uint64)
        for word_ids in shingles.T:
            hashes = hashes * GOLDEN + word_hashes[word_ids]
        hashes = _mix_hash_bits(hashes)
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return hashes[is_new[:-1]], np.diff(counts_to_offsets(is_new[:-1])[offsets])

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        ratio = max(BAND_RATIO, 1 / self.threshold)
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(int((upper_bounds[-1] + 1) * ratio))
        return np.array(upper_bounds)

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Build a row of word ids per shingle. A text with too few words is padded to one shingle."""
        tokens = TokenizedTexts.of(texts, WHITE_SPACE.encode())
        word_ids, starts = tokens.spaced(self.width, filler=len(tokens.vocabulary))
        counts = np.maximum(tokens.counts - self.width + 1, tokens.counts > 0)
        return (
            tokens,
            sliding_window_view(word_ids, self.width)[concat_ranges(starts, counts)],
            counts,
        )


class _Segments:
    """The segments of a batch of sets. A pair is compared in the band of its smaller set.

    Each set is therefore partitioned for its own band and, if it could have a match there, for the
    band below. Each (set, band) pair is the *owner* of its segments and their *members*, the hashed
    shingles. A segment's key is a sum, so deleting a member is a subtraction.
    """

    def __init__(self, similarity: JaccardSimilarity, texts: pa.Array):
        hashes, self.sizes = similarity.hashed_sets(texts)
        upper_bounds = similarity.band_tops()
        numerator, denominator = similarity.threshold.as_integer_ratio()
        min_bands = np.searchsorted(
            upper_bounds, (self.sizes * numerator + denominator - 1) // denominator
        )
        self.band_counts = (
            np.searchsorted(upper_bounds, self.sizes) - min_bands + 1
        ) * (self.sizes > 0)

        text_indices = parent_indices(self.band_counts)
        self.bands = concat_ranges(min_bands, self.band_counts)
        band_limits = similarity.most_differences(upper_bounds[self.bands])
        self.limits = np.minimum(
            band_limits, similarity.most_differences(self.sizes[text_indices])
        )
        self.spares = 1 + (band_limits + 2) // REQUIRED_STEPS_PER_SPARE
        self.segment_counts = band_limits + self.spares

        self.members = hashes[
            concat_ranges(
                counts_to_offsets(self.sizes)[text_indices], self.sizes[text_indices]
            )
        ]
        self.member_owner = parent_indices(self.sizes[text_indices])
        self.member_segment = _assign_buckets(
            self.members, self.member_owner, self.segment_counts
        )
        self.segment_owner = parent_indices(self.segment_counts)
        self.segment_number = concat_ranges(0, self.segment_counts)
        key_seeds = self.bands[self.segment_owner] << 32 | self.segment_number
        self.keys = _mix_hash_bits(key_seeds.astype(np.uint64))
        np.add.at(self.keys, self.member_segment, self.members)


def _assign_buckets(
    hashes: np.ndarray, owners: np.ndarray, bucket_counts: np.ndarray
) -> np.ndarray:
    """Assign each hash to one of its owner's buckets and return the global bucket indices."""
    return counts_to_offsets(bucket_counts)[owners] + (
        (hashes >> np.uint64(33)).view(np.int64) * bucket_counts[owners] >> 31
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * MIX_1
    values = (values ^ values >> np.uint64(27)) * MIX_2
    return values ^ values >> np.uint64(31)
