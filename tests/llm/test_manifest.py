"""Merkle proofs against a tree built in plain Python, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from weblens.llm import manifest, numbering
from weblens.sources.tables import fresh_folder

COLUMNS = "doc_id bigint, source string, lang string, n_chars int, text string, tree string, received_n_chars int"


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields) -> str:
    return _h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(leaves: list[str]) -> list[list[list[str]]]:
    """Each level's runs of two, from the leaves up; the last level is the root alone."""
    levels = []
    while len(leaves) > 1:
        levels.append([leaves[i : i + 2] for i in range(0, len(leaves), 2)])
        leaves = [_h(*run) for run in levels[-1]]
    return [*levels, [leaves]]


def _expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    by_id = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:5]))) for g in order}
    trees = [_tree([_leaf(*r[:5]) for r in by_id[g]]) for g in order]
    top, result = _tree([t[-1][0][0] for t in trees]), []
    for place, (g, tree) in enumerate(zip(order, trees)):
        for rank, row in enumerate(by_id[g]):
            now, siblings = _leaf(*row[:3], row[6], row[4]), []
            for levels, at in ((tree, rank), (top, place)):
                for level in levels[:-1]:
                    run = list(level[at // 2])
                    run[at % 2] = now
                    siblings += [d for i, d in enumerate(run) if i != at % 2]
                    now, at = _h(*run), at // 2
            root = top[-1][0][0]
            result.append((row[0], _leaf(*row[:5]), tree[-1][0][0], root, _h(*siblings), now, now == root))
    return result


def _rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    rows = []
    for i in range(count):
        lang = rng.choice(["en", "en", "en", "en", None, "", "ö", "zz"])
        chars = rng.choice([None, i])
        rows.append((i * 3 - 40, rng.choice([None, "", "s"]), lang, chars, rng.choice([None, "", "é\n", "word " * i]), "clash", chars if chars is None or i % 7 else chars + 1))
    return [*rows, rows[0], rows[0], (None, None, "en", None, None, None, None), (5, "s", "only", 1, "a", None, 1)]


@pytest.mark.parametrize("count, levels", [(0, 1), (130, 1), (130, 2), (130, 8)])
def test_proofs(spark, count, levels):
    rows = _rows(count) if count else [(5, "s", "only", 1, "a", None, 1)]
    found = manifest.prove_rows(spark.createDataFrame(rows, COLUMNS), levels).collect()
    assert Counter(map(tuple, found)) == Counter(_expected(rows))


def test_no_rows_have_no_proofs(spark):
    assert manifest.prove_rows(spark.createDataFrame([], COLUMNS)).count() == 0


def test_ranks_within_groups(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("id"), F.when(F.col("id") % 3 > 0, "hot").alias("group"))
    found = numbering.number_rows(rows, fresh_folder(spark, "numbers"), "group", ["id"]).collect()
    for group in (None, "hot"):
        held = sorted((r.rank, r.id) for r in found if r.group == group)
        assert [rank for rank, _ in held] == list(range(len(held)))
        assert [i for _, i in held] == sorted(i for _, i in held)
        assert {r.group_rows for r in found if r.group == group} == {len(held)}
