"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblens.llm import (
    components,
    decontamination,
    exact_dedup,
    html_extraction,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_bytes,
    token_counts,
    url_filter,
)

SYLLABLES = "ka lo mi ten ru vas ing er pol dro é ñu".split()


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def _odd_texts() -> list[str | None]:
    base = _text(1, 80)
    edited = base.split()
    edited[40] = "changed"
    return [
        base, base.replace(" ", " \t\n "), " ".join(edited), None, "", "  ", "one", "one", "a b c", _text(2, 60) + base[:200],
        "ha " * 400, "ha " * 300, _text(3, 5000), _text(4, 30) + "\n" + _text(1, 80), "éé" * 60, "x" + "éé" * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(_odd_texts())]
    columns = "doc_id bigint, text string, source string, root string, bucket int"
    return spark.createDataFrame(rows, columns)


def _rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def _bytes(text: str | None) -> bytes:
    return (text or "").encode()


def test_exact_copies(docs):
    import re

    plain = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t in enumerate(_odd_texts())}
    found = _rows(exact_dedup.exact_duplicates(docs, bucket_rows=2))
    assert len(found) == len(plain)
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), same[0] == i)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_overfull_buckets_are_split(spark):
    entries = spark.range(4000).select(F.xxhash64("id").alias("key"))
    slots, bits = exact_dedup.directory(entries, bucket_rows=300)
    placed = entries.withColumn("slot", exact_dedup._slot(bits)).join(slots, "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in placed) == 4000 and max(r["count"] for r in placed) <= 300


def test_texts_are_found_in_the_bucket_of_their_key(docs, tmp_path):
    index = exact_dedup.build_index(docs, str(tmp_path), bucket_rows=2)
    sizes = {r["bucket"]: r["count"] for r in index.entries.groupBy("bucket").count().collect()}
    assert len(sizes) > 4 and max(sizes.values()) <= 2
    elsewhere = index._replace(slots=index.slots.withColumn("bucket", F.col("bucket") + 1000))
    assert exact_dedup.look_up(docs, index).count() == docs.count() and exact_dedup.look_up(docs, elsewhere).count() == 0


def test_repeated_bytes(docs):
    first: dict[bytes, int] = {}
    texts = {i: _bytes(t) for i, t in enumerate(_odd_texts())}
    for i, data in texts.items():
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    for common in (repeated_bytes.COMMON, 2):  # with 2, strings of common marks are filed one by one
        found = _rows(repeated_bytes.remove_repeats(docs, shard_bytes=8000, common=common))
        assert len(found) == len(texts)
        for i, data in texts.items():
            gone = np.zeros(len(data) + 2, bool)
            for at in range(len(data) - 49):
                if first[data[at : at + 50]] < i:
                    gone[at + 1 : at + 51] = True
            edges = np.flatnonzero(np.diff(gone.astype(int)))
            assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone[1:]) if not g), i
            assert [(s.start, s.end) for s in found[i].removed] == list(zip(edges[::2], edges[1::2])), i
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0


def _runs(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(docs):
    sets = {i: _runs(t) for i, t in enumerate(_odd_texts())}
    found = _rows(near_duplicates.near_duplicates(docs))
    assert len(found) == len(sets)
    for i, own in sets.items():
        linked = [j for j, other in sets.items() if j != i and own and len(own & other) >= 0.8 * len(own | other)]
        assert found[i].n_links == len(linked), i
        assert found[i].class_id == min([i, *linked]), i  # these groups have no links through others
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = _text(70, 120).split()
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(0, 120, 2)] + [_text(i, 50) for i in range(80, 90)]
    sets = [_runs(t) for t in texts]
    found = _rows(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    for i, own in enumerate(sets):
        linked = sum(len(own & other) >= 0.8 * len(own | other) for other in sets) - 1
        assert (found[i].n_links, found[i].class_id) == (linked, 0 if i < 60 else i)


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.bands_for(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = components.components(spark.createDataFrame(chain, "a int, b int"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_benchmark_leaks(spark):
    item, other = _text(50, 30), _text(51, 30)
    edited = item.split()
    edited[7], edited[15], edited[23] = "x", "y", "z z"
    texts = [_text(60, 200) + " " + item + " " + _text(61, 50), _text(62, 20) + " " + " ".join(edited), _text(63, 300), None, "", item.upper(), " ".join(item.split()[:6])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (None, "a b")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1), (5, 1)}
    assert found[0, 1] == found[5, 1] == 1 and 0.6 < found[1, 1] < 1
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_edited_copies_are_found_like_by_aligning_everything(spark):
    rng = random.Random(7)
    items = [_text(700 + i, rng.randint(12, 40)) for i in range(12)]
    texts = []
    for n in range(150):  # items with words changed, left out and added, next to whole copies and other text
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, len(words) // 4)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([["changed"], [], [words[at], "added"]])
        texts.append(f"{_text(n, 30)} {' '.join(words)} {_text(n + 1, 30)}")
    every_fourth = [w if i % 4 < 3 else "other" for i, w in enumerate(items[0].split())]
    texts += [" ".join(every_fourth), *[items[0]] * 5]
    hashes = lambda text: np.array([hash(w) for w in text.split()])
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if decontamination.align(hashes(item), hashes(text)) >= decontamination.THRESHOLD}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and (150, 0) in expected


def test_alignment_equals_the_textbook_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(30):
        a, b = rng.integers(0, 4, 12), rng.integers(0, 4, 15)
        table = np.zeros((13, 16))
        for i in range(12):
            for j in range(15):
                table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontamination.align(a, b) == table.max() / 12


def test_licenses(spark):
    texts = ["Some text.\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and so on. "
             "The above copyright notice and this permission notice shall be included in all copies.", "Your licence has expired.", None, ""]
    found = _rows(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [found[i].licenses for i in range(5)] == [["Apache-2.0", "all-rights-reserved"], ["MIT"], [], [], []]
    assert [found[i].n_unknown for i in range(5)] == [0, 0, 1, 0, 0]


#: The usual notices of the known licences.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC0-1.0": "CC0 1.0 Universal",
    "all-rights-reserved": "Copyright (c) 2020 Example Inc. All rights reserved.",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """

3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

NOTICES |= {
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
}


def test_tags_and_headings(spark):
    texts = {f"// SPDX-License-Identifier: {tag}\ncode": [tag] for tag in licenses.TAGGED} | {
        "SPDX-License-Identifier: MIT OR Apache-2.0": [],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation": ["GPL-3.0-only"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n": ["GPL-2.0-only"],
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n": ["Apache-2.0"]}
    found = _rows(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert {text: found[i].licenses for i, text in enumerate(texts)} == texts


def test_usual_notices_however_wrapped(spark):
    def wrapped(text: str, width: int, prefix: str) -> str:
        return "\n".join(prefix + line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""])

    ways = [lambda t: t, lambda t: t.replace("\n\n", " "), *(partial(wrapped, width=w, prefix=p) for w in (20, 47, 72, 79) for p in ("", " * "))]
    texts = [(name, f"Some title\n{way(text)}\nMore text") for name, text in NOTICES.items() for way in ways]
    found = _rows(licenses.scan_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string")))
    assert [(found[i].licenses, t) for i, (_, t) in enumerate(texts)] == [([name], t) for name, t in texts]
    joined = licenses.scan_licenses(spark.createDataFrame([(0, "Licence: MIT License\nCopyright 2020 A\n" + NOTICES["CC-BY-4.0"])], "doc_id int, text string"))
    assert joined.first().licenses == ["MIT", "CC-BY-4.0"]


def test_url_rules_and_scores(spark):
    urls = ["http://EXAMPLE.com/en/1?x", "https://www.example.com/en/2#a", "http://a.net/es/", "http://a.net/de/", "b.com/x", None, "http://com", "ftp://x.com/://y.net/fr/"]
    urls += [f"http://site{i}.com/good/{i}" for i in range(60)] + [f"http://s{i}.net/fr/bad{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, score string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(8)] == [
        ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"), ("a.net", "/es/", "net/es/"),
        ("a.net", "/de/", None), ("", "", None), ("", "", None), ("com", "", None), ("x.com", "/://y.net/fr/", "com/")]
    assert [rows[i].verdict for i in (0, 1, 2, 7)] == ["block", "allow", "block", "allow"]
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_against_plain_counting(spark):
    rng = random.Random(8)
    draw = lambda n, letters: ["".join(rng.choices(letters, k=url_filter.ORDER + 1)) for _ in range(n)]
    seen = {g: (rng.randint(0, 3), rng.randint(0, 3)) for g in draw(200, "abcdé")}
    wanted = sorted({*draw(60, "abcdéx"), *list(seen)[:20]})

    def chance(gram: str, side: int) -> float:
        found = 1 / 256
        for size in range(url_filter.ORDER + 1):
            after = Counter()
            for other, times in seen.items():
                if other[-size - 1 : -1] == gram[-size - 1 : -1]:
                    after[other[-1]] += times[side]
            kinds = sum(n > 0 for n in after.values())
            if after.total():
                found = (after[gram[-1]] + kinds * found) / (after.total() + kinds)
        return found

    table = spark.createDataFrame([(g, *times) for g, times in seen.items()], "gram string, allow bigint, block bigint")
    scores = url_filter.gram_scores(table, spark.createDataFrame([(g,) for g in wanted], "gram string")).collect()
    assert sorted(r.gram for r in scores) == wanted
    for r in scores:
        assert r.ratio == pytest.approx(np.log(chance(r.gram, 0) / chance(r.gram, 1)), abs=1e-9)


def test_token_counts_equal_the_librarys(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = token_counts._tokenizer(path)
    found = _rows(token_counts.count_tokens(docs, path))
    for i, text in enumerate(_odd_texts()):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len(_bytes(text)), n > 512)
    rng = random.Random(3)
    parts = ["'re", "  ", "\n\n", "word", "123", "日本", "<|endoftext|>", "<|end", "'", "a" * 90, " " * 90]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=rng.randint(0, 300)))
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_long(whole, text, chunk=rng.choice([100, 300]), overlap=rng.choice([5, 50])) == n


def test_mix_keeps_weights_and_every_document(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else ("small" if i % 20 else None)) for i in range(2000)] + [(5000, None, "big"), (5001, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.mix_sources(docs).collect()
    assert {r.doc_id for r in plan} == {r[0] for r in rows}
    total = sum(r.n_tokens for r in plan)
    read, weight = defaultdict(int), {}
    for r in plan:
        read[r.source] += r.n_tokens
        weight[r.source] = r.weight
    assert abs(sum(weight.values()) - 1) < 1e-9
    assert all(abs(read[s] / total - weight[s]) < 0.01 for s in weight)
    passes = Counter((r.doc_id, r["pass"]) for r in plan)
    assert max(passes.values()) == 1 and max(r["pass"] for r in plan) <= 4
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_word_vectors_do_not_depend_on_the_number_of_tasks(docs):
    assert np.array_equal(quality.word_vectors(docs.coalesce(1)), quality.word_vectors(docs.repartition(70)))


def test_quality_on_held_out_texts(spark):
    texts = [_text(i, 40) if i % 3 else " ".join(w + "###" for w in _text(i, 40).split()) for i in range(600)] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(9999, None)], "doc_id bigint, quality int")
    scored = quality.score(docs, quality.fit(docs, labels)).withColumn("held", quality.in_held_out_fold(F.col("doc_id"))).collect()
    assert len(scored) == len(texts) and all(0 <= r.quality_score <= 1 for r in scored)
    held = [r for r in scored if r.held and r.doc_id < 600]
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in held]) > 0.97
    assert quality.score(docs, quality.fit(docs.limit(0), labels)).count() == len(texts)


# Made-up pages: one with a marked article, and some without, which share a menu.
ARTICLE = """<!DOCTYPE html><head><title>t</title></head><script>var a = "</p>";</script><nav>menu</nav><article><h1>A &amp; B</h1>
<p>one<br>two &lt;x&gt;</p><div class="ad">buy</div><section class="comments"><p>nice</p></section></article><footer>f</footer>"""


def test_main_text(spark):
    menu = "<div>Home News Sport Weather About Contact</div>"
    plain = [f"<body>{menu}<p>{_text(i, 12)}</p></body>" for i in range(3)]
    pages = [(0, "http://h.org/", ARTICLE), (1, None, None), (2, None, "")] + [(3 + i, "http://h.org/x", p) for i, p in enumerate(plain)]
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found == {0: "A & B\none two <x>", 1: "", 2: "", **{3 + i: _text(i, 12) for i in range(3)}}


@pytest.mark.parametrize("html, blocks", [
    ('<p class="notice">x<p>a</p><p>b</p>', ["a", "b"]),
    ('<p class="notice">x <span>y<div>a</div>b', ["a", "b"]),
    ('<p class="notice">x<hr>a', ["a"]),
    ('<p class="notice">x <button>x</button> <b>x</b> x</p>a', ["a"]),
    ('<div><p class="notice">x</div>a', ["a"]),
    ('<ul><li class="ad">x<ul><li>y<li>z</ul>x<li>a<li>b</ul>c', ["a", "b", "c"]),
    ('<ul><li>a<li class="ad"><p>x</ul>b', ["a", "b"]),
    ('<dl><dt class="ad">x<dd>a<dd class="ad">x<dt>b</dl>', ["a", "b"]),
    ('<table><tr><td class="ad">x<table><tr><td>y</table>x<td>a<tr class="ad"><td>x<td>y<tr><td>b</table>c', ["a", "b", "c"]),
    ('<p>a <span class="ad">x <span>y</span> x</span> b <span class="ad">x</p><p>c', ["a", "b", "c"]),
    ('<div class="ad">x<div>y</div></p></li>x</div>a', ["a"]),
    ('<section><aside>x<p>y</section>a', ["a"]),
])
def test_skipped_elements_without_end_tags(html, blocks):
    assert html_extraction.read_page(f"<body><article>{html}</article><p>outside</body>") == (blocks, True)


@pytest.mark.parametrize("html, blocks", [
    ("<head><title>t</title><meta charset=u><body><p>a", ["a"]),
    ("<head><title>t</title><script>if (a<b) x</script><p>a", ["a"]),
    ("<head><title>t</title></head><header>x</header><p>a", ["a"]),
    ("<title>t</title><p>a", ["a"]),
    ('a <svg width="1>2"/> b <svg><title>x</title></svg> c', ["a b c"]),
    ('<p class="share-price">a<section id="related-work"><p>b</section><div class="no-ads">c</div>', ["a", "b", "c"]),
    ('<div class="x related-posts">x</div><div id=adSlot1>x</div><div class="site-header">x</div><div role="navigation">x</div>a', ["a"]),
])
def test_ordinary_pages(html, blocks):
    assert html_extraction.read_page(html) == (blocks, False)


def test_sentences_are_not_cut(spark):
    said = "we will never raise this tax again"
    pages = [(1, "http://h/1", f"<p>The minister said {said} today.<div>Home News Sport Weather About Contact</div>"),
             (2, "http://h/2", f"<p>He repeated that {said}, then left.<div>Home News Sport Weather About Contact</div>")]
    found = html_extraction.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.text for r in found} == {f"The minister said {said} today.", f"He repeated that {said}, then left."}


def test_large_hosts_lose_the_same_words(spark, monkeypatch):
    rng = random.Random(5)
    passages = [_text(100 + i, 9) for i in range(30)]
    pages = [(i, f"http://{'ab'[i % 7 == 0]}.org/{i}", f"<p>{_text(200 + i, i % 12)}</p><div>{passages[i % 30]}</div>{_text(i, 3)}<p>{rng.choice(passages)}") for i in range(60)]
    pages += [(60 + i, *p[1:]) for i, p in enumerate(pages[:5])]
    pages += [(70, "http://a.org/", "<p>" + "one two " * 20), (71, "http://a.org/", "few words")]
    pages_by_id = {number: html for number, _, html in pages}
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    whole = sorted(html_extraction.extract_main_text(table).collect())
    monkeypatch.setattr(html_extraction, "GROUP_PAGES", 3)
    assert sorted(html_extraction.extract_main_text(table).collect()) == whole
    for number, url, text in whole:
        for passage in passages:
            holders = {html for _, other, html in pages if passage in html and other[7] == url[7]}
            assert (passage in text) == (holders == {pages_by_id[number]})
