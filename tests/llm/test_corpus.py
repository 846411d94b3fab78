"""The corpus operators on small invented tables, against plain versions of each job.

All names, numbers, addresses, markup and insults below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, exact_dedup, licences, maxent, packing, page_text, personal_data, queries
from ledgerline.llm import shards, shingle_join, toxicity
from ledgerline.llm.common import ship_package
from ledgerline.llm.components import connected_components

DOCS = "doc_id long, text string, kept string, component long"
WORDS = "alder birch cedar dogwood elm fir gum hazel ivy juniper larch maple oak pine quince rowan spruce".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i // 5) % len(WORDS)] + str((seed * i) % 11) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, copies, near copies, a very long text, odd rows, and columns with clashing names."""
    ship_package(spark)
    base = [prose(k, 60 + 9 * k) for k in range(12)]
    near = base[3].split()
    rows = [
        *enumerate(base),
        (20, base[3] + "  \n"), (21, base[3]), (22, " ".join([*near[:40], "changed", *near[41:]])),
        (23, " ".join([*near, "one", "more"])), (24, None), (25, ""), (26, " \t\n"), (27, "Short text"), (28, "short TEXT"),
        (29, prose(40, 6000)), (30, base[5]), (30, base[5]), (None, "no id"), (31, "x" * 3000),
        (32, "é É ß 　 wide　space"),
    ]
    return spark.createDataFrame([(i, t, "other", 7) for i, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def test_exact_copies(docs, empty):
    got = exact_dedup.mark_copies(docs).collect()
    groups = {}
    for i, t in rows_of(docs):
        groups.setdefault(squeeze(t), []).append((-len(t or ""), i is None, i or 0, i))
    assert len(got) == docs.count()
    for r in got:
        body = next(b for b, g in groups.items() if hashlib.sha256(b.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (min(groups[body])[3], len(groups[body]))
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(squeeze(t) for _, t in rows_of(left)) == sorted(groups)
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_exact_copies_match_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    want = sorted(db.sql(queries.EXACT_COPIES_SQL).fetchall())
    assert sorted(tuple(r) for r in queries.exact_copies(spark, root).collect()) == want


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_windows(spark, docs, empty):
    texts = dict(rows_of(docs.filter("doc_id is not null")))
    passages = [" ".join(texts[4].split()[5:25]), "SHORT, text!", "", None, texts[4], "never seen before"]
    items = spark.createDataFrame([(100 + k, t) for k, t in enumerate(passages)], "item_id long, text string")
    got = decontaminate.mark_contaminated(docs, items).filter("doc_id is not null").collect()
    for r in got:
        words, hit, found = plain_words(texts[r.doc_id]), set(), set()
        for item, passage in enumerate(passages):
            p = plain_words(passage)
            for w in {tuple(p[i : i + 10]) for i in range(max(1, len(p) - 9))} if p else ():
                for i in range(len(words) - len(w) + 1):
                    if tuple(words[i : i + len(w)]) == w:
                        hit.update(range(i, i + len(w)))
                        found.add(str(100 + item))
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == (len(words), len(hit), sorted(found), bool(hit))
    clean = decontaminate.drop_contaminated(docs, items)
    assert {4, 27, 28}.isdisjoint(i for i, _ in rows_of(clean)) and clean.columns == docs.columns
    in_blocks = [tuple(r) for r in decontaminate.contaminated_texts(docs, items, block_bytes=4_000).collect()]
    in_one = [tuple(r) for r in decontaminate.contaminated_texts(docs, items).collect()]
    assert len(decontaminate.window_blocks(decontaminate.item_windows(items, 10), 4_000)) > 1
    assert {(k, n, frozenset(i)) for k, n, i in in_blocks} == {(k, n, frozenset(i)) for k, n, i in in_one}
    assert decontaminate.mark_contaminated(empty, items).count() == 0
    assert not decontaminate.mark_contaminated(docs, items.limit(0)).filter("contaminated").count()


def test_personal_data_spans(spark, empty):
    texts = [
        "Write to a.b@mail.example.org_c@d.example.net or x@y, a@b.c-d@e.f", "at 10.0.0.1.5 or 300.1.1.1 and 010.001.1.255",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 1" + " 2" * 4000, "call +1 (017) 555-0142. or +12 345, +49 30 1234567",
        None, "", "é😀 a@b.example 4111111111111111", "a" * 20000 + " " + "1.2." * 3000,
    ]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        d = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            return 14 <= len(d) <= 19 and sum(sum(divmod(c * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
        return kind == "email" or 10 <= len(d) <= 15

    assert len(got) == len(texts)
    for r in got:
        want = sorted(
            (m.start(), k, m.end())
            for k, (kind, p) in enumerate(patterns.items())
            for m in re.finditer(p, texts[r.doc_id] or "")
            if valid(kind, m[0])
        )
        assert [(s.start, list(patterns).index(s.kind), s.end) for s in r.base_spans] == want
        assert all(s in r.spans for s in r.base_spans)
    assert personal_data.find_personal_data(empty).count() == 0


def test_span_scorer_learns_from_every_candidate(spark):
    """True spans are found among the candidates whatever their hash."""
    hashed = spark.range(30_000).selectExpr("id AS _key", "0 AS start", "1 AS end", "'email' AS kind")
    label = (F.xxhash64("_key", "start", "end", "kind") > 6 * 10**18).cast("double")
    features = {c: F.lit(0.0) for c in personal_data._feature_columns()}
    candidates = hashed.withColumns(features | {"label": label, "n_at": label})
    model, threshold = personal_data.fit_span_scorer(candidates)
    assert model is not None and 0.5 <= threshold < 1


def test_personal_data_in_other_forms(spark):
    def card(k):
        body = f"4{k * 7919 % 10**14:014d}"
        total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(body))
        return body + str(-total % 10)

    plain = [
        f"{prose(k, 6)} write to u{k}.x@mill{k % 9}.example or call +49 30 {5550000 + k * 37} now, server 10.{k % 250}.3.{k % 99} "
        f"took card {card(k)} for order {k * 7907 + 10**9} and {k}.{k + 300}.7.400 items" for k in range(400)
    ]
    other = {
        "email": ["name (at) host.example", "some.name [at] host [dot] example"], "ip": ["10[.]0[.]0[.]1", "10 . 20 . 3 . 44"],
        "card": ["4111.1111.1111.1111", "4111_1111_1111_1111"], "phone": ["0049 30 5551234", "49 30 5551234"],
    }
    lead = {"email": "write to", "ip": "server", "card": "took card", "phone": "or call"}
    # Many of them: what a corpus holds often must not be refused for it.
    asked = [(kind, form) for kind, forms in other.items() for form in forms] * 40
    texts = plain + [f"{prose(k, 5)} {lead[kind]} {form} now. More {k}" for k, (kind, form) in enumerate(asked)]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, s.match) for s in r.spans] for r in got}
    assert [case for k, case in enumerate(asked) if case not in found[len(plain) + k]] == []
    assert all(len(found[k]) == 4 for k in range(len(plain)))


def test_licence_sentences(spark, empty):
    texts = [
        "Some text without an end\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, Version 2.0.",
        "Permission is licence enough.", None, "SPDX-License-Identifier: MPL-2.0",
        "This is free and unencumbered software\nreleased into the public domain.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()}
    assert got == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: ["MPL-2.0"], 5: ["Unlicense"]}
    assert licences.scan_licences(empty).count() == 0


def test_standard_licence_headers(spark):
    gnu = """
    This {0} is free software{1} you can redistribute it and/or modify
    it under the terms of the GNU {2}General Public License as published by
    the Free Software Foundation{3} either version {4} of the License, or
    (at your option) any later version.

    This {0} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {2}General Public License for more details.
    """
    apache = """/*
 * Copyright 2020 The Alder Authors
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 */"""
    bsd = """Copyright (c) 2020, Alder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
"""
    cases = [
        (apache, "Apache-2.0"), (apache.replace("Licensed under the Apache License, Version 2.0", "See the terms"), "Apache-2.0"),
        (gnu.format("program", ";", "", ";", "2"), "GPL-2.0-or-later"), (gnu.format("program", ":", "", ",", "3"), "GPL-3.0-or-later"),
        (gnu.format("library", ";", "Lesser ", ";", "2.1"), "LGPL-2.1-or-later"),
        (gnu.format("program", ":", "Affero ", ",", "3"), "AGPL-3.0-or-later"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", "MPL-2.0"),
        (bsd, "BSD-2-Clause"), (mit, "MIT"), ("Released under the MIT License, see COPYING", "MIT"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("SPDX-License-Identifier: MIT-0", None),
        ("A heading\nRELEASED UNDER THE MIT LICENSE\nMore", "MIT"), ("MIT License", None), ("All rights reserved.", "proprietary"),
    ]
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    assert [got[k].licences for k in range(len(cases))] == [[name] if name else [] for _, name in cases]
    assert got[8].sentences == ["mit-grant", "mit-notice", "as-is"]


def test_shards_are_even_and_keep_copies_together(spark, empty):
    rows = [(k, prose(k % 150, 20 + k % 37)) for k in range(400)] + [(1000 + k, "the same") for k in range(90)] + [(5, None)]
    got = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert len(got) == len(rows)
    sizes, places, homes = Counter(), {}, {}
    for r in got:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
        homes.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 4
    assert shards.shard_documents(empty).count() == 0


@pytest.mark.parametrize("hot", [0, 2000])
def test_no_group_that_fits_in_a_shard_is_split(spark, hot):
    texts = [prose(k, 12 + k % 30) + str(k) for k in range(400) for _ in range(9)] + ["one text " * 12] * hot
    texts += [prose(k, 15) + f" single {k}" for k in range(400)]
    got = shards.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    sizes, homes = Counter(), {}
    for r in got:
        sizes[r.shard] += r.size
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    capacity = sum(sizes.values()) / 8
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * capacity
    for text, found in homes.items():
        size = (len(text) + 1) * (hot if text.startswith("one text") else 9)
        assert len(found) <= math.ceil(size / capacity)


def test_packing(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = dict(rows_of(docs.filter("doc_id is not null")))
    got = packing.pack_documents(docs, folder, 512).collect()
    ends = {}
    for r in got:
        if r.doc_id is not None:
            ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
            part = ids[r.start : r.start + r.length]
            assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) == r.ids_crc32
            assert r.length == 512 or r.piece == 0
        ends.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 512 and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
    assert len(ends) <= math.ceil(sum(r.length for r in got) / 512) + 2
    assert packing.pack_documents(empty, folder).count() == 0


@pytest.mark.parametrize("text", ["", "a  b", " x ", "a \n b", "it's\n\n ok", "<|endoftext|> hi", "a\t b  　c", "\x1c x"])
def test_word_ids_equal_the_tokenizer(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.WordIds(folder).encode(text) == b"".join(i.to_bytes(4, "little") for i in want)


def test_toxicity_on_held_out_texts(spark, docs, empty):
    insults = ["blorgface", "blorghead", "snurfwit", "snurfbrain", "grubkin", "grubling"]
    made = [(prose(k, 80), 0) if k % 3 else (f"{prose(k, 40)} {insults[k % 6]} {insults[(k + 2) % 6]} {prose(k + 1, 40)}", 1) for k in range(600)]
    detector = toxicity.fit_detector(made[:450])
    rows = spark.createDataFrame([(k, t, "x") for k, (t, _) in enumerate(made[450:])], "doc_id long, text string, toxicity_x string")
    got = toxicity.score_texts(rows, detector).collect()
    assert sum((r.toxicity >= 0.5) == bool(made[450 + r.doc_id][1]) for r in got) >= 0.95 * len(got)
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_texts(docs, detector).collect())
    assert toxicity.score_texts(empty, toxicity.fit_detector([])).count() == 0


def test_page_text(spark):
    def page(k):
        return (
            f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav>Home</nav><div>Site motto</div>"
            f"<h1>Title {k}</h1><p>Body &amp; text  {k}<br>goes\non<p>Second &lt;{k}&gt;<div class='ad-box'>Buy</div>"
            f"<section id=comments><p>First!</p></section><footer>End</footer></body></html>"
        )

    rows = [(k, "https://a.example/x", page(k)) for k in range(8)] + [(8, None, None), (9, "b.example", "a < b <p>c"), (9, "b.example", "")]
    got = sorted((r.page_id, r.text) for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert got == sorted([(k, f"Title {k}\nBody & text {k} goes on\nSecond <{k}>") for k in range(8)] + [(8, ""), (9, "a < b\nc"), (9, "")])
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_recurring_words_of_an_article_stay(spark):
    def page(k, tag):
        return (
            f"<body><div>Site motto</div><{tag}><h1>Title {k}</h1><p>It gives <code>None</code> at {k}, <b>Note</b> that.</p>"
            f"</{tag}></body>"
        )

    rows = [(k, f"https://{tag}.example/{k}", page(k, tag)) for tag in ("article", "div") for k in range(8)]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 16 and all(r.text == f"Title {r.page_id}\nIt gives None at {r.page_id}, Note that." for r in got)
    marked = page(1, "article").replace("</article>", "<p>See also</p></article>")
    assert page_text.main_text(marked, frozenset(page_text.subtrees("<p>See also</p>")[1])).endswith("See also")


def test_text_after_a_self_closed_icon_stays():
    assert page_text.main_text("<svg class='i'/><article><h1>A</h1><p>b <svg/>c<svg><text>x</text></svg> d</article>") == "A\nb c d"


def test_near_copies_match_all_pairs(docs, empty):
    rows = [(i, t) for i, t in rows_of(docs) if i is not None]
    sets = {}
    for i, t in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    home = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                home[a] = home[b] = min(home[a], home[b])
    got = shingle_join.near_copy_components(docs).filter("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), home[i]) for i in sets}
    assert shingle_join.near_copy_components(empty).count() == 0


def test_the_shingle_screen_stays_packed(spark, monkeypatch):
    """Finding marked shingles takes little more memory than the table itself."""
    monkeypatch.setattr(shingle_join, "summed_arrays", lambda df, make, column, add: make(iter([pa.array([5, -9, 1 << 60])])))
    signed = spark.createDataFrame([(1, 2, [5, 7])], "group long, n long, prefix array<long>")
    picked = []
    monkeypatch.setattr(type(signed), "mapInArrow", lambda df, pick, schema: picked.append(pick))
    shingle_join._shared_entries(signed)
    prefixes = pa.array([[5, 7], [8, 1 << 60, -9]], pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([2, 3]), prefixes], ["group", "n", "prefix"])
    tracemalloc.start()
    found = [row for part in picked[0](iter([batch])) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(r["token"], r["group"], r["place"], r["before"]) for r in found] == [(5, 1, 0, 0), (1 << 60, 2, 1, 0), (-9, 2, 2, 1 << 60)]
    assert peak < shingle_join.SCREEN_BITS // 8 + (16 << 20)


def test_near_copies_with_repeated_and_null_ids(spark):
    ship_package(spark)
    a, b, c = (prose(k, 80) for k in (1, 2, 3))
    rows = [(1, a), (2, a + " more"), (2, b), (None, c), (None, c + " more"), (None, ""), (3, None)]
    left = shingle_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [tuple(r) for r in left.collect()]
    assert left.columns == ["doc_id", "text"] and len(got) == 5
    assert {(1, a), (2, b), (None, ""), (3, None)} < set(got) and sum((t or "").startswith(c) for _, t in got) == 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (100, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {99: 99, 100: 99}


def test_language_scores(spark, data_dir, empty):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    got = maxent.score_documents(table, queries.fold("doc_id", 7) == 2).collect()
    texts = {i: maxent.tokens(t) for i, t in rows_of(table)}
    counts = Counter(w for i, ws in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    mass = sum(counts.values()) + len(counts) + 1
    for r in got:
        assert r.n_known == sum(w in counts for w in texts[r.doc_id]) and r.n_tokens == len(texts[r.doc_id])
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / mass) for w in texts[r.doc_id]))
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert maxent.score_documents(empty, queries.fold("doc_id", 7) == 2).count() == 0
