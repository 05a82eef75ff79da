"""NumPy helpers for processing Arrow text batches in size-limited sub-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Intermediate arrays use tens of times as much memory as the sub-batch's text.
SUB_BATCH_BYTES = 2 << 20


def text_udf(
    func: Callable[..., pa.Array], return_type: str, piece_bytes: int = SUB_BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to text sub-batches of about ``piece_bytes``.

    Nulls are passed as empty strings, and a text is never split, even if it exceeds the limit.
    Sets a small Arrow batch size limit on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def apply_in_sub_batches(*columns: pa.Array) -> pa.Array:
        columns = [texts.fill_null("") for texts in columns]
        row_sizes = sum(
            pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
        )
        split_indices = (
            np.flatnonzero(np.diff(counts_to_offsets(row_sizes)[:-1] // piece_bytes))
            + 1
        )
        bounds = pairwise([0, *split_indices.tolist(), len(row_sizes)])
        return pa.concat_arrays(
            [func(*(texts[start:end] for texts in columns)) for start, end in bounds]
        )

    return arrow_udf(apply_in_sub_batches, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given consecutive run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets (see :func:`counts_to_offsets`)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as flat token ``ids`` into a ``vocabulary``, with per-text ``counts``."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> TokenizedTexts:
        """Lowercase ASCII letters and split on runs of the ASCII characters in ``separators``."""
        data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
        token_byte_table = bytes(byte not in separators for byte in range(256))
        in_token = np.frombuffer(data.tobytes().translate(token_byte_table), bool)
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:])

        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(ends - starts + 1)),
            pa.py_buffer(data[in_token]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(encoded.indices.to_numpy(), counts, encoded.dictionary)

    def spaced(self, pad_length: int, filler: int) -> tuple[np.ndarray, np.ndarray]:
        """Append ``pad_length`` filler ids to each text; return the ids and start offsets."""
        offsets = counts_to_offsets(self.counts + pad_length)
        padded_ids = np.full(offsets[-1], filler, np.int32)
        padded_ids[concat_ranges(offsets[:-1], self.counts)] = self.ids
        return padded_ids, offsets[:-1]
