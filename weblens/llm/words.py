"""Words of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about SLICE_BYTES of ``column``, nulls made empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(sizes):
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` (without nulls), and where each text begins, with the end."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return every[starts[0] : starts[-1]], (starts - starts[0]).astype(np.int64)


class Words(NamedTuple):
    hashes: np.ndarray  #: of each word
    first: np.ndarray  #: the number of each text's first word, and at the end the number of words
    starts: np.ndarray  #: where words begin and end, in bytes of all texts
    ends: np.ndarray


def _is_word() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ((b"0", b"9"), (b"A", b"Z"), (b"a", b"z"), (b"\x80", b"\xff")):
        table[low[0] : high[0] + 1] = True
    return table


_WORD = _is_word()


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes [start, end)."""
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(data), dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    longest = int((ends - starts).max())
    power = np.cumprod(np.full(longest, _ODD))
    # the weight of a byte depends on its place in its run; bytes between runs don't matter
    run = np.repeat(starts, np.diff(starts, append=len(data))).astype(np.uint64)
    inside = np.minimum(place[int(starts[0]) :] - run, np.uint64(longest - 1))
    np.cumsum((data[int(starts[0]) :].astype(np.uint64) + np.uint64(1)) * power[inside.astype(np.int64)], out=sums[int(starts[0]) + 1 :])
    return mix(sums[ends] - sums[starts])


def words_of(texts: pa.Array) -> Words:
    """The words of ``texts``: runs of letters and digits, without regard to case."""
    data, begins = text_bytes(pc.utf8_lower(texts))
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = _WORD[data]
    edge = np.diff(word)
    cut = begins[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[(word[cut] == 1) & (word[cut + 1] == 1)]  # a text that begins where the last one's word ends
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
    return Words(hash_runs(data, starts, ends), np.searchsorted(starts, begins), starts, ends)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` successive values; those that cross texts are for the caller to leave out."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * _ODD + hashes[i : len(hashes) - n + 1 + i]
    return mix(total)


def shingles(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct ``n``-word runs in ascending order, and where each text's begin.

    A text of fewer words has one shingle of all of them; without any word it has none.
    """
    grams = ngrams(words.hashes, n)
    size = np.diff(words.first)
    text = np.repeat(np.arange(len(size)), size)
    last = np.repeat(words.first[1:], size) - n
    whole = np.flatnonzero(np.arange(len(text)) <= last)
    short = np.flatnonzero((size > 0) & (size < n))
    joined = np.array([ngrams(words.hashes[words.first[t] : words.first[t + 1]], size[t])[0] for t in short], np.uint64)
    values, owner = np.concatenate([grams[whole], joined]), np.concatenate([text[whole], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(size) + 1))
