"""Packed sequences: every token once, no gaps, and few sequences; made-up texts and lengths."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from weblens.llm import packing


def _fill(places: list[tuple[int, int, int]], capacity: int) -> int:
    """The number of sequences of (sequence, offset, length), each without gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("lengths, fewest", [
    ([], 0), ([5], 1), ([100] * 7, 7), ([51] * 40, 40), ([34] * 300 + [33] * 300, 225), ([1] * 1000, 10), (list(range(1, 101)) * 3, 153),
    ([60, 41, 40] * 50, 75), ([min(100, int(random.Random(i).expovariate(1 / 30)) + 1) for i in range(3000)], None)])
def test_plans(lengths, fewest):
    runs, count = packing.plan_sequences(Counter(lengths), capacity=100)
    assert Counter(r.length for r in runs for _ in range(r.count)) == Counter(lengths)
    for length in set(lengths):  # each piece has one place
        ranks = sorted(r.rank + i for r in runs if r.length == length for i in range(r.count))
        assert ranks == list(range(lengths.count(length)))
    assert _fill([(r.sequence + i, r.offset, r.length) for r in runs for i in range(r.count)], 100) == count
    assert count <= (-(-sum(lengths) // 100) if fewest is None else fewest) * 1.002 + 1


def test_plans_do_not_grow_with_the_documents():
    rng = random.Random(0)
    counts = Counter(rng.randint(1, 2048) for _ in range(5000))
    small, _ = packing.plan_sequences(counts)
    large, _ = packing.plan_sequences({length: n * 10**6 for length, n in counts.items()})
    assert len(large) < 2 * len(small)


def test_documents(spark):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    rng = random.Random(4)
    texts = [None, "", " ", "one", "one", "<|endoftext|> x", "é" * 3000, "y" * 200_000]
    texts += [" ".join(rng.choices(["the", "quick", "fox's", "über", "1234", "\n"], k=rng.randint(1, 120))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, rank int, length string")
    pieces = defaultdict(list)
    rows = packing.pack_documents(docs, vocabulary, capacity=64).collect()
    for r in rows:
        pieces[r.doc_id].append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        at = 0
        for number, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and (number == 0 or r.length == 64)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert _fill([(r.sequence_id, r.offset, r.length) for r in rows], 64) <= -(-total // 64) + 2
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
    twice = packing.pack_documents(docs.where("doc_id = 3").union(docs.where("doc_id = 3")), vocabulary).collect()
    assert [(r.length, r.ids_crc32) for r in twice][0] == [(r.length, r.ids_crc32) for r in twice][1] and len({(r.sequence_id, r.offset) for r in twice}) == 2
