"""Byte strings that repeat across documents, found by merging positional Burrows-Wheeler transforms.

Strings of LENGTH bytes are filed under the least hash of the PIECE-byte
pieces in them. Equal strings thus meet under one mark and with that piece at
the same place, so their surroundings can be written as rows of one table,
aligned at the piece. Each shard of documents contributes its distinct rows.
The rows of all shards are merged column by column, from the last to the
first: a step orders them by the byte in its column and keeps the order of the
step before among equals, which interleaves the shards by ever longer
strings. Common prefixes follow from those of the step before. Rows that are
neighbours with at least LENGTH bytes in common form a repeated interval.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.words import mix, text_bytes, text_slices

#: Bytes of the strings whose repetition counts, and of the pieces by which they are filed.
LENGTH, PIECE = 50, 24
#: Places that the piece can have in a string, and columns of a row (filled up to whole words).
PLACES = LENGTH - PIECE + 1
COLUMNS = -(-(LENGTH + PLACES - 1) // 8) * 8
#: Bytes of text of a shard.
SHARD_BYTES = 8 << 20
#: A mark in more documents than this is too common for one task: its strings are filed one by one.
COMMON = 200_000
#: Rows merged at once, if their marks allow.
MERGED_ROWS = 1 << 17

_ODD = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(28)


def windows(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share a piece: its mark, its place, first and last start.

    Of equal hashes in a string the leftmost piece counts. Strings don't cross
    the ends of texts (``begins`` has all starts and the end).
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    hashes, power, size = {1: data.astype(np.uint64) + np.uint64(1)}, _ODD, 1
    while size < 16:
        last = hashes[size]
        hashes[2 * size] = last[:-size] * np.uint64(power) + last[size:]
        power, size = power * power % 2**64, 2 * size
    n = len(data) - PIECE + 1
    marks = mix(hashes[16][:n] * np.uint64(pow(_ODD, 8, 2**64)) + hashes[8][16 : 16 + n])
    least, size = (marks >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64), 1
    while 2 * size <= PLACES:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = PLACES - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    new = np.ones(len(least) + 1, dtype=bool)
    new[1:-1] = least[1:] != least[:-1]
    new[begins[begins < len(new)]] = True
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    last = np.minimum(last, begins[np.searchsorted(begins, first, side="right")] - LENGTH)
    first, last = first[last >= first], last[last >= first]
    place = (least[first] & np.uint64((1 << 28) - 1)).astype(np.int64)
    return marks[place], place, first, last


def _prints(marks: np.ndarray, parts: int) -> np.ndarray:
    """Part and 32 further bits of marks, enough to tell whether one is shared."""
    return (marks % np.uint64(parts) << np.uint64(32)) | (marks >> np.uint64(32))


def _cut(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in sorted ``keys``, and the end."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)


def _shared_prints(texts: DataFrame, parts: int, common: int) -> DataFrame:
    """Prints of marks that are in two documents or more, by shard: shard, common, prints."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in text_slices(batches):
            data, begins = text_bytes(piece.column("text"))
            marks, _, first, _ = windows(data, begins)
            text = np.searchsorted(begins, first, side="right") - 1
            order = np.lexsort((marks, text))
            marks, text = marks[order], text[order]
            once = np.ones(len(marks), dtype=bool)
            once[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
            held.append((_prints(marks[once], parts), piece.column("shard").to_numpy()[text[once]].astype(np.uint32)))
            size += once.sum()
            if size > 1 << 22:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    def pack(held: list) -> pa.RecordBatch:
        prints, shards = map(np.concatenate, zip(*held))
        order = np.lexsort((shards, prints))
        prints, shards = prints[order], shards[order]
        cuts = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (shards[1:] != shards[:-1]), [True]]))
        times = np.minimum(np.diff(cuts), 255).astype(np.uint8)
        prints, shards = prints[cuts[:-1]], shards[cuts[:-1]]
        part = (prints >> np.uint64(32)).astype(np.int32)
        cuts = _cut(part)
        cells = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(part[cuts[:-1]]), cells(prints.astype(np.uint32)), cells(shards.astype(kind)), cells(times)],
            names=["part", "prints", "shards", "times"])

    def find(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.concatenate([np.frombuffer(c.as_py(), kind) for c in table.column(name)])
        prints, shards, times = join("prints", np.uint32), join("shards", kind), join("times", np.uint8)
        order = np.argsort(prints, kind="stable")
        cuts = _cut(prints[order])
        count = np.repeat(np.add.reduceat(times[order].astype(np.int64), cuts[:-1]), np.diff(cuts))
        order, count = order[count > 1], count[count > 1]
        full = (np.uint64(table.column("part")[0].as_py()) << np.uint64(32)) | prints[order].astype(np.uint64)
        group = shards[order].astype(np.int64) * 2 + (count > common)
        order = np.argsort(group, kind="stable")
        full, group = full[order], group[order]
        cuts = _cut(group)
        return pa.table({
            "shard": pa.array((group[cuts[:-1]] // 2).astype(np.int32)), "common": pa.array(group[cuts[:-1]] % 2 == 1),
            "prints": pa.array([full[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    kind = np.min_scalar_type(parts)
    return (
        texts.select("shard", "text").mapInArrow(note, "part int, prints binary, shards binary, times binary")
        .groupBy("part").applyInArrow(find, "shard int, common boolean, prints binary")
    )


#: What a shard sends to a part, and what comes back: columns of packed numbers.
_ROWS = "part int, shard int, rows binary, low binary, high binary, docs binary, names binary, places binary"
_SPANS = "shard int, names binary, starts binary, ends binary"


def _aligned(data: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A row for each run of strings: its bytes with the piece from column PLACES - 1 on, and 0 beside them."""
    at = place[:, None] + np.arange(1 - PLACES, COLUMNS + 1 - PLACES)
    inside = (at >= first[:, None]) & (at < last[:, None] + LENGTH)
    return np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint8)


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows), np.uint64)
    for word in np.ascontiguousarray(rows).view(np.uint64).T:
        total = mix(total * np.uint64(_ODD) + word)
    return total


def _shard_rows(parts: int):
    """Makes a shard's rows out of its texts and shared prints; see ``_ROWS``.

    Equal rows of a shard are sent once, with the smallest document. The other
    documents' strings are repetitions for sure; they travel as rows without bytes.
    """

    def make(texts: pa.Table, shared: pa.Table) -> pa.Table:
        prints = {c: np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(p.as_py(), np.uint64) for p, x in zip(shared.column("prints"), shared.column("common")) if x.as_py() == c)])) for c in (False, True)}
        found = []
        for piece in text_slices(iter(texts.combine_chunks().to_batches())):
            data, begins = text_bytes(piece.column("text"))
            marks, place, first, last = windows(data, begins)
            own = _prints(marks, parts)
            some, single = np.isin(own, prints[False]), np.isin(own, prints[True])
            times = last[single] - first[single] + 1
            each = np.repeat(first[single] - np.cumsum(times) + times, times) + np.arange(times.sum())
            place = np.concatenate([place[some], np.repeat(place[single], times)])
            first, last = np.concatenate([first[some], each]), np.concatenate([last[some], each])
            rows = _aligned(data, place, first, last)
            goal = np.concatenate([marks[some], _row_hashes(rows[some.sum() :])]) % np.uint64(parts)
            text = np.searchsorted(begins, first, side="right") - 1
            ids, names = (piece.column(c).to_numpy()[text] for c in ("doc_id", "name"))
            found.append((rows, goal.astype(np.int32), place - last, place - first, ids, names, place - begins[text]))
        if not found:
            return pa.table([], schema=_arrow(_ROWS))
        rows, goal, low, high, ids, names, place = map(np.concatenate, zip(*found))
        hashes = _row_hashes(rows)
        order = np.lexsort((ids, hashes, goal))
        ordered = rows[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (goal[order][1:] != goal[order][:-1]) | (ordered[1:] != ordered[:-1]).any(axis=1)
        least = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else ids
        shard = texts.column("shard")[0].as_py()
        repeats = order[~new & (ids[order] > least)]
        # a document that repeats itself has no smaller one here, but its strings may have one elsewhere
        sent = order[new | (ids[order] == least)]
        out = {n: [] for n in _arrow(_ROWS).names}

        def put(part: int, some: np.ndarray, with_rows: bool) -> None:
            cells = (part, shard, pa.compress(rows[some].tobytes(), codec="zstd", asbytes=True) if with_rows else None,
                     low[some].astype(np.uint8).tobytes(), high[some].astype(np.uint8).tobytes(), ids[some].astype(np.int64).tobytes(),
                     names[some].tobytes(), place[some].astype(np.int64).tobytes())
            for name, cell in zip(out, cells):
                out[name].append(cell)

        if len(repeats):
            put(shard % parts, repeats, False)
        cuts = _cut(goal[sent])
        for a, b in zip(cuts[:-1], cuts[1:]):
            put(int(goal[sent[a]]), sent[a:b], True)
        return pa.table(out, schema=_arrow(_ROWS))

    return make


def _arrow(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in columns.split(", "))])


def merge_rows(rows: np.ndarray, low: np.ndarray, high: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the string that begins ``i`` bytes before a row's piece, for i up to PLACES - 1.

    ``low`` and ``high`` bound the ``i`` for which a row has a whole string.
    """
    found = np.zeros((len(rows), PLACES), dtype=bool)
    order = np.arange(len(rows))
    common = np.zeros(len(rows), dtype=np.int16)  # bytes that a row shares with the one before it
    columns = np.ascontiguousarray(rows[:, : LENGTH + PLACES - 1].T)
    for column in range(LENGTH + PLACES - 2, -1, -1):
        symbols = columns[column][order]
        step = np.argsort(symbols, kind="stable")
        same = np.zeros(len(order), dtype=bool)
        same[1:] = symbols[step][1:] == symbols[step][:-1]
        # between two rows that become neighbours, the least common prefix on the way counts
        ends = step[same]
        spans = np.stack([step[np.flatnonzero(same) - 1] + 1, ends + 1], axis=1).ravel()
        shared = np.zeros(len(order), dtype=np.int16)
        if len(spans):
            shared[same] = np.minimum.reduceat(np.append(common, 0), spans)[::2] + 1
        order, common = order[step], shared
        if column < PLACES:
            back = PLACES - 1 - column
            valid = (low[order] <= back) & (back <= high[order])
            ids = np.where(valid, docs[order], np.iinfo(np.int64).max)
            starts = np.flatnonzero(common < LENGTH)
            least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(starts, append=len(order)))
            found[order, back] = valid & (least < docs[order])
    return found


def _resolve(table: pa.Table) -> pa.Table:
    """The strings to remove among the rows that all shards sent to a part; see ``_SPANS``."""
    rows, spans = [], []
    for row in table.to_pylist():
        low, high = (np.frombuffer(row[c], np.uint8).astype(np.int64) for c in ("low", "high"))
        docs, names, places = (np.frombuffer(row[c], np.int64) for c in ("docs", "names", "places"))
        shard = np.full(len(low), row["shard"])
        if row["rows"] is None:
            spans.append((shard, names, places - high, places - low + LENGTH))
        else:
            cells = pa.decompress(row["rows"], decompressed_size=len(low) * COLUMNS, codec="zstd", asbytes=True)
            rows.append((np.frombuffer(cells, np.uint8).reshape(-1, COLUMNS), low, high, docs, names, places, shard))
    if rows:
        cells, low, high, docs, names, places, shard = map(np.concatenate, zip(*rows))
        pieces = np.ascontiguousarray(cells[:, PLACES - 1 : PLACES - 1 + PIECE]).view(np.uint64)
        keys = mix(pieces[:, 0] + mix(pieces[:, 1] + mix(pieces[:, 2])))
        order = np.argsort(keys, kind="stable")
        cuts = _cut(keys[order])
        start = 0
        while start < len(order):
            end = int(cuts[max(np.searchsorted(cuts, start + MERGED_ROWS, side="right") - 1, np.searchsorted(cuts, start) + 1)])
            some = order[start:end]
            found = merge_rows(cells[some], low[some], high[some], docs[some])
            edge = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            row, near = np.nonzero(edge == 1)
            far = np.nonzero(edge == -1)[1] - 1
            some = some[row]
            spans.append((shard[some], names[some], places[some] - far, places[some] - near + LENGTH))
            start = end
    if not spans:
        return pa.table([], schema=_arrow(_SPANS))
    shard, names, starts, ends = map(np.concatenate, zip(*spans))
    order = np.argsort(shard, kind="stable")
    cuts = _cut(shard[order])
    cells = lambda values: [values[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table([pa.array(shard[order][cuts[:-1]], pa.int32()), *(pa.array(cells(v), pa.binary()) for v in (names, starts, ends))], schema=_arrow(_SPANS))


def _apply(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """doc_id, kept (the bytes that stay) and removed (merged spans) of a shard's texts."""
    join = lambda c: np.concatenate([np.empty(0, np.int64), *(np.frombuffer(x.as_py(), np.int64) for x in spans.column(c))])
    names, starts, ends = join("names"), join("starts"), join("ends")
    order = np.argsort(names, kind="stable")
    names, starts, ends = names[order], starts[order], ends[order]
    out = []
    for piece in text_slices(iter(texts.combine_chunks().to_batches())):
        data, begins = text_bytes(piece.column("text"))
        own = piece.column("name").to_numpy()
        a, b = np.searchsorted(names, own), np.searchsorted(names, own, side="right")
        text = np.repeat(np.arange(len(own)), b - a)
        some = np.repeat(a - np.cumsum(b - a) + (b - a), b - a) + np.arange(len(text))
        size = len(data) + 1
        cover = np.bincount(begins[text] + starts[some], minlength=size) - np.bincount(begins[text] + ends[some], minlength=size)
        gone = np.cumsum(cover)[:-1] > 0
        kept = data[~gone]
        offsets = (begins - np.concatenate([[0], np.cumsum(gone)])[begins]).astype(np.int64)
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        edge[begins[:-1][begins[:-1] < len(gone)]] |= gone[begins[:-1][begins[:-1] < len(gone)]]
        first = np.flatnonzero(edge)
        stop = gone.copy()
        stop[:-1] &= ~gone[1:]
        last = begins[1:][begins[1:] > 0] - 1
        stop[last] |= gone[last]
        owner = np.searchsorted(begins, first, side="right") - 1
        pairs = pa.StructArray.from_arrays([pa.array(first - begins[owner]), pa.array(np.flatnonzero(stop) + 1 - begins[owner])], names=["start", "end"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(own) + 1)).astype(np.int32)), pairs)
        binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
        out.append(pa.table({"doc_id": piece.column("doc_id").cast(pa.int64()), "kept": binary.cast(pa.binary()), "removed": lists}))
    return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "kept": pa.array([], pa.binary()), "removed": pa.array([], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES, common: int = COMMON) -> DataFrame:
    """Remove from each text every byte in a LENGTH-byte string that a smaller doc_id has too.

    ``docs`` has doc_id (a whole number) and text; other columns are ignored.
    Returns doc_id, kept (bytes that stay, joined) and removed (maximal spans,
    start and end in bytes of the text). Strings are compared as they are in
    the input, so where a copy was itself removed doesn't matter. A null text
    is empty and keeps nothing. Rows with the same doc_id don't count as
    smaller than one another. All rows are returned.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / shard_bytes))
    texts = texts.withColumn("name", F.xxhash64("doc_id", "text")).withColumn("shard", F.pmod("name", F.lit(shards)).cast("int"))
    by_shard = texts.groupBy("shard")
    shared = _shared_prints(texts, shards, common)
    rows = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(_shard_rows(shards), _ROWS)
    spans = rows.groupBy("part").applyInArrow(_resolve, _SPANS)
    return by_shard.cogroup(spans.groupBy("shard")).applyInArrow(
        _apply, "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of the ``documents`` of ``folder`` once strings that smaller documents have are gone."""
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", (F.length("kept") + gone).cast("bigint").alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
