"""Splitting of whole columns of text into words, on their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The words of several texts, one after the other.

    `starts` are their places in the joined bytes of the texts; the words of text i are those
    from `bounds[i]` up to `bounds[i + 1]`.
    """

    words: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of texts, null being empty, and where each text starts and the last ends."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int32, count=len(texts) + 1, offset=4 * texts.offset)
    joined = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return joined[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Words are the runs of bytes that `inside` marks; none goes on from one text to the next."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    lengths = np.add.reduceat(inside.view(np.uint8), starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    return Words(words, starts, np.searchsorted(starts, offsets))


def by_bytes(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about `most` bytes together, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:], strict=False) if b > a)
