"""Packing documents into as few sequences of a given length as possible.

Only how many pieces there are of each length decides the plan. So it is made
on these counts, whose number doesn't grow with the documents, and says for
whole runs of equal pieces which sequences they go to. Then each piece looks up
its own place.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from weblens.llm.numbering import number_rows
from weblens.llm.token_counts import fast_encoding
from weblens.sources.tables import fresh_folder

#: Tokens of a sequence, and the token that ends each document.
CAPACITY, END = 2048, 0
#: A piece's number among those of its length takes so many bits of a search key.
RANK_BITS = 48
#: Into how many groups of equally many pieces the large ones are rounded, and up to which part of a
#: sequence pieces are small and fill the gaps that the large ones leave. The best of these plans is taken.
SCHEMES = ((1024, 3), (2048, 3), (2048, 8))


class Run(NamedTuple):
    """Pieces number ``rank`` to ``rank + count`` of a length; each goes to ``offset`` in the next sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """How many of each of ``sizes`` (descending) fill a sequence best, the largest one that is left among them.

    ``left`` says how many there are. Bit n of ``sums[i]`` tells whether some of the
    sizes from i on add up to n.
    """
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    mask, sums = (1 << (room + 1)) - 1, [1]
    for i in range(len(sizes) - 1, first - 1, -1):
        reached = sums[-1]
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            more = (reached | reached << sizes[i]) & mask
            if more == reached:
                break
            reached = more
        sums.append(reached)
    sums.reverse()
    total, chosen = sums[0].bit_length() - 1, {first: 1}
    for i, rest in enumerate(sums[1:], first):  # large sizes first, since small ones fit elsewhere too
        most = min(left[i] - (i == first), total // sizes[i])
        n = next(n for n in range(most, -1, -1) if rest >> (total - n * sizes[i]) & 1)
        if n:
            total -= n * sizes[i]
            chosen[i] = chosen.get(i, 0) + n
    return chosen


class _Plan:
    """Runs of sequences by what they have left, and the runs of pieces that were put there."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.gaps = defaultdict(list)  # tokens left: runs of sequences (first, count)

    def open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, rank: int, count: int, sequence: int, gap: int) -> None:
        self.runs.append(Run(length, rank, count, sequence, self.capacity - gap))


def _place_large(plan: _Plan, pieces: list[tuple[int, int]], groups: int) -> None:
    """Linear grouping: sizes are rounded up to the largest of their group, and sequences planned for the rounded ones."""
    total = sum(n for _, n in pieces)
    share = -(-total // groups)
    sizes, queues, room = [], [], 0
    for length, n in pieces:
        rank = 0
        while rank < n:
            if not room:
                sizes.append(length)
                queues.append([])
                room = share
            taken = min(room, n - rank)
            queues[-1].append((length, rank, taken))
            rank, room = rank + taken, room - taken
    left = [sum(n for *_, n in queue) for queue in queues]
    while any(left):
        chosen = best_configuration(sizes, left, plan.capacity)
        times = min(left[i] // n for i, n in chosen.items())
        open_runs = [(*plan.open(times), plan.capacity)]
        for i in (i for i, n in chosen.items() for _ in range(n)):
            left[i] -= times
            filled = []
            for first, count, gap in open_runs:  # actual pieces take the place of the rounded ones
                while count:
                    length, rank, n = queues[i].pop()
                    taken = min(n, count)
                    if taken < n:
                        queues[i].append((length, rank + taken, n - taken))
                    plan.put(length, rank, taken, first, gap)
                    filled.append((first, taken, gap - length))
                    first, count = first + taken, count - taken
            open_runs = filled
        for first, count, gap in open_runs:
            plan.gaps[gap].append((first, count))


def _place_small(plan: _Plan, pieces: list[tuple[int, int]]) -> None:
    """Best fit, the longest first: each piece goes where it leaves the smallest gap."""
    for length, n in pieces:
        rank, gap = 0, length
        while rank < n:
            while gap <= plan.capacity and not plan.gaps.get(gap):
                gap += 1
            if gap > plan.capacity:
                plan.gaps[plan.capacity].append(plan.open(-(-(n - rank) // (plan.capacity // length))))
                gap = length
                continue
            first, count = plan.gaps[gap].pop()
            taken = min(count, n - rank)
            if taken < count:
                plan.gaps[gap].append((first + taken, count - taken))
            plan.put(length, rank, taken, first, gap)
            plan.gaps[gap - length].append((first, taken))
            rank += taken
            if gap - length >= length:
                gap = length


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Where pieces go, given how many there are of each length, and the number of sequences."""
    order, best = sorted(counts.items(), reverse=True), None
    fewest = -(-sum(length * n for length, n in order) // capacity)
    for groups, part in SCHEMES:
        plan = _Plan(capacity)
        _place_large(plan, [p for p in order if p[0] * part > capacity], groups)
        _place_small(plan, [p for p in order if p[0] * part <= capacity])
        if best is None or plan.sequences < best.sequences:
            best = plan
        if best.sequences == fewest:
            break
    return best.runs, best.sequences


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents: doc_id, piece, start, length, ids_crc32.

    A document is its tokens and one END. Longer ones than a sequence are cut so
    that all pieces but the first are full.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = fast_encoding(tokenizer_path)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(pc.fill_null(batch.column("text"), "")):
                ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), END).astype("<u4")
                starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append(row)
                    pieces.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            piece, *longs = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)), *map(pa.array, longs)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``start`` is where the piece begins in its document and ``offset`` where it
    lies in its sequence, in tokens; ids_crc32 is over the piece's tokens as
    unsigned little-endian 32-bit numbers. No sequence has gaps or more than
    ``capacity`` tokens. A null or empty text is one END. Repeated rows are
    separate documents; an empty table gives no pieces; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "packing")
    cut_documents(docs, tokenizer_path, capacity).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length at most
    runs = np.array(sorted(plan_sequences(counts, capacity)[0]), np.int64).reshape(-1, len(Run._fields))
    numbered = number_rows(pieces, f"{folder}/numbered", "length", ["doc_id", "piece"]).select(*pieces.columns, "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = runs[:, 0] << RANK_BITS | runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(first, length << RANK_BITS | rank, side="right") - 1]
            places = [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + places, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def documents_packed(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` of ``folder`` packed; the vocabulary lies in $TOKENIZER_DIR by default."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
