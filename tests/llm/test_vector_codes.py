"""Vector codes against direct distances, on made-up vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from weblens.llm import vector_codes

COLUMNS = "vec_id bigint, embedding array<float>, label int, code int"


def _expected(rows: list[tuple]) -> dict:
    rows = sorted((r for r in rows if r[1] is not None and len(r[1]) == 32 and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = {r[0]: [tuple(math.floor(256 * x) for x in r[1][i : i + 2]) for i in range(0, 32, 2)] for r in rows}
    books = [[vector[p] for vector in list(parts.values())[:64]] for p in range(16)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(part, value):
        return min(range(len(books[part])), key=lambda e: (distance(books[part][e], value), e))

    for _ in range(2):
        members = defaultdict(list)
        for vector in parts.values():
            for p, value in enumerate(vector):
                members[p, nearest(p, value)].append(value)
        for (p, e), values in members.items():
            books[p][e] = tuple(sum(column) // len(values) for column in zip(*values))
    codes = {i: [nearest(p, value) for p, value in enumerate(vector)] for i, vector in parts.items()}
    errors = {i: sum(distance(books[p][e], parts[i][p]) for p, e in enumerate(code)) for i, code in codes.items()}
    labels = defaultdict(int)
    for i, _, label, _ in rows:
        labels[label] += errors[i]
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {r[0]: (r[0], bytes(codes[r[0]]).hex(), errors[r[0]], labels[r[2]], digest) for r in rows}


@pytest.mark.parametrize("count", [3, 300])
def test_codes(spark, count):
    rng = random.Random(count)
    rows = [(i * 5 - 30, [rng.choice([-1.5, 0.0, 0.25, rng.gauss(0, 0.2)]) for _ in range(32)], rng.choice([None, 1, 1, 2]), 7) for i in range(count)]
    rows[1] = (rows[1][0], rows[0][1], None, None)  # the same vector again
    odd = [None, [None] * 32, [float("nan")] + [0.0] * 31, [0.0] * 31 + [float("-inf")], [], [0.5] * 16]
    rows += [(9000 + i, vector, 1, 7) for i, vector in enumerate(odd)]
    # float values as they are stored
    table = spark.createDataFrame(rows, COLUMNS)
    stored = [tuple(r) for r in table.collect()]
    found = {r.vec_id: tuple(r) for r in vector_codes.compress(table).collect()}
    assert found == _expected(stored)


def test_no_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([(1, None, None, 1)], COLUMNS)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 17, 1, 1)], COLUMNS))
