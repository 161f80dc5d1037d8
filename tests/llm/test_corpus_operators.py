"""Operators that compare documents with each other, against brute force on small made-up corpora."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import decontamination, fingerprint_dedup, license_scan, packing
from basketlens.llm.components import connected_components


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1040)] + [(5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    wanted = smallest_reachable({n for e in edges for n in e}, edges)
    assert all(found.get(n, n) == root for n, root in wanted.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "ONE", "É one"]
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(60, 400))]
        texts.append(" ".join(words))
        for _ in range(5):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    found = fingerprint_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = {i: fingerprint_by_hand(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints, links)


def test_segments_cover_every_small_distance():
    for bits in range(9):
        parts = fingerprint_dedup.segments(bits)
        assert sum(w for _, w, _ in parts) == 64 and sum(r + 1 for _, _, r in parts) == bits + 1


def contamination_by_hand(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_equals_a_plain_search(spark):
    rng = random.Random(3)
    words = lambda n: [rng.choice(["Ab", "b", "cé", "d1", "e", "f"]) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([30, 20, 13, 14, 6, 7, 40])] + [(50, None), (51, "!?"), (52, "rare"), (0, "ab b ab b ab b ab b")]
    texts = [None, "", "...", "RARE", "x " * 500]
    for _ in range(60):
        text = words(rng.randint(0, 80))
        for _ in range(rng.randint(0, 2)):
            item = (rng.choice(items)[1] or "").split()
            at, cut = rng.randint(0, len(text)), rng.randint(0, 3)
            text[at:at] = item[cut : cut + rng.randint(5, 40)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(text))
    texts += texts[5:9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.find_contamination(docs, bench).collect():
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == contamination_by_hand(texts[row.doc_id], items)
    assert decontamination.find_contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_contamination(docs.limit(0), bench).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited_lines(rng, n):
    """Pairs of a made-up line of 5 to 40 words and a copy with changed words that is still similar."""
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(3000)]
    while n:
        line = rng.choices(vocabulary, k=rng.randint(5, 40))
        copy = line[:]
        for _ in range(rng.randint(1, max(1, len(line) // 8))):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        a, b = " ".join(line), " ".join(copy)
        if a != b and edits(a, b) <= 0.2 * max(len(a), len(b)):
            n -= 1
            yield a, b


@pytest.mark.parametrize("capacities", [(100,), (50, 100, 400)])
def test_packing_holds_everything_once(spark, capacities):
    rng = random.Random(4)
    lengths = [None, 0, 1, 100, 400, 401, 5000] + [rng.randint(1, 300) for _ in range(600)]
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)] + [(3, 100), (None, 7)], "doc_id long, n long")
    rows = packing.pack_documents(docs, length=F.col("n"), capacities=capacities, pieces_per_group=200).collect()
    assert sum(r.length for r in rows) == sum(n or 0 for n in lengths) + 107
    assert {r.doc_id for r in rows} == {*range(len(lengths)), None}
    bins = {}
    for r in rows:
        bins.setdefault((r.bin, r.capacity), []).append((r.offset, r.length))
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), pieces in bins.items():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity == min(c for c in capacities if c >= ends[-1])
    assert sum(c for _, c in bins) <= 1.1 * sum(r.length for r in rows) + 4 * max(capacities)
    assert packing.pack_documents(docs.limit(0), length=F.col("n")).count() == 0


def least_cost(lengths, capacities):
    """Cost of the best packing, by trying every way to group the lengths."""
    price = lambda total: min(c for c in capacities if c >= total) + packing.SEQUENCE_COST

    def best(rest, sums):
        if not rest:
            return sum(map(price, sums))
        first, *others = rest
        joined = (best(others, [*sums[:i], s + first, *sums[i + 1 :]]) for i, s in enumerate(sums) if s + first <= max(capacities))
        return min([*joined, best(others, [*sums, first])])

    return best(lengths, [])


def test_packing_costs_little_more_than_the_best():
    rng = random.Random(5)
    capacities, spent, least = (256, 512, 1024), 0, 0
    for _ in range(60):
        lengths = [rng.choice([rng.randint(1, 1024), rng.randint(1, 200)]) for _ in range(7)]
        number, _, capacity = packing.pack(lengths, capacities)
        cost = sum(c + packing.SEQUENCE_COST for c in dict(zip(number.tolist(), capacity.tolist(), strict=True)).values())
        wanted = least_cost(lengths, capacities)
        assert wanted <= cost <= 1.5 * wanted
        spent, least = spent + cost, least + wanted
    assert spent <= 1.1 * least


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_texts_are_packed_by_their_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    rng = random.Random(6)
    parts = ["word ", "it's", "  ", "\n", "é", "12", "!", "語", "😀", "𒀀", "　", "<|endoftext|>"]
    texts = [None, "", " ", "short", "short", "𒀀" * 200, " " * 300_000, "^" * 300_000, "語" * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = packing.pack_texts(docs, ranks, capacities=(32, 64, 128), pieces_per_group=500).orderBy("doc_id", "piece").collect()
    bins, found = {}, {}
    for r in rows:
        bins.setdefault((r.bin, r.capacity), []).append(r.length)
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    assert all(sum(lengths) <= capacity for (_, capacity), lengths in bins.items()) and len({b for b, _ in bins}) == len(bins)
    for i, text in enumerate(texts):
        offsets = library.encode(text or "", add_special_tokens=False).offsets
        starts = [start for _, start, _ in found[i]]
        assert [p for p, _, _ in found[i]] == list(range(len(starts)))
        assert [*starts[1:], len(offsets)] == [start + n for _, start, n in found[i]]
        # Tokens of the same character have the same offsets, so none is parted.
        assert all(offsets[s - 1][1] <= offsets[s][0] for s in starts[1:])
    assert packing.pack_texts(docs.limit(0), ranks).count() == 0


def test_licences_are_found_and_inherited(spark):
    files = [
        ("repo/LICENSE", "Released under the MIT License."), ("repo/src/a.py", "code"), ("repo/src/b.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        ("repo/src/lib/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("repo/src/lib/deep/er/c.py", ""),
        ("repo2/d.py", "driving licence for the bicycle of my neighbour"), ("repo2/e.py", None), (None, "text"), ("repo/src/a.py", "code"),
    ]
    rows = spark.createDataFrame([(p, t, 1) for p, t in files], "path string, text string, license int")
    found = {r.path: (r.own_license, r.license, r.inherited_from) for r in license_scan.scan_licenses(rows).collect()}
    assert found["repo/LICENSE"] == ("MIT", "MIT", None)
    assert found["repo/src/a.py"] == (None, "MIT", "repo")
    assert found["repo/src/b.py"] == ("Apache-2.0", "Apache-2.0", None)
    assert found["repo/src/lib/deep/er/c.py"] == (None, "GPL-3.0", "repo/src/lib")
    assert found["repo2/d.py"] == found["repo2/e.py"] == found[None] == (None, None, None)
    assert license_scan.scan_licenses(rows).count() == len(files)
    assert license_scan.scan_licenses(rows.limit(0)).count() == 0


GPL_HEADER = [
    "Frobnicator, a made-up program for this test. Copyright (C) 2019 Somebody",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public License for more details.",
    "You should have received a copy of the GNU General Public License along with this program; if not, write to the Free Software "
    "Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
MIT_TEXT = [
    "Copyright (c) 2020 Somebody",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
    "the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
]
BSD_TEXT = [
    "Copyright 2021 Somebody",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.",
]
APACHE_HEADER = [
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
    "obtain a copy of the License at",
    "    http://www.apache.org/licenses/LICENSE-2.0",
]
GPL_TITLE = "                    GNU GENERAL PUBLIC LICENSE\n                       Version {}\n\n Copyright (C) Free Software Foundation, Inc.\n"
GPL_TITLE += " Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.\n"


def wrapped(paragraphs, sign="", start="", end=""):
    lines = [line for p in paragraphs for line in [*textwrap.wrap(p, 70), ""]]
    return "\n".join([*[start] * bool(start), *(f"{sign}{line}" for line in lines), *[end] * bool(end)])


def test_wrapped_headers_and_licence_files(spark):
    gpl = lambda version: [p.format(version) for p in GPL_HEADER]
    files = {
        "a/COPYING": (GPL_TITLE.format("3, 29 June 2007"), "GPL-3.0"), "b/COPYING": (GPL_TITLE.format("2, June 1991"), "GPL-2.0"),
        "c/LICENSE": (wrapped(MIT_TEXT), "MIT"), "d/LICENSE.txt": (wrapped(BSD_TEXT), "BSD-3-Clause"), "e/LICENSE": (wrapped(BSD_TEXT[:-1]), "BSD-2-Clause"),
        "f/a.c": (wrapped(gpl(2), " * ", "/*", " */") + "\nint main() {}", "GPL-2.0"), "f/b.py": (wrapped(gpl(3), "# ") + "\nimport os", "GPL-3.0"),
        "f/c.js": (wrapped(APACHE_HEADER, "// ") + "\nlet x", "Apache-2.0"), "f/d.c": (wrapped(gpl(2), "", "/*", "*/"), "GPL-2.0"),
        "f/e.rs": (wrapped(BSD_TEXT, "// ") + "\nfn main() {}", "BSD-3-Clause"), "f/f.lisp": (wrapped(MIT_TEXT, ";; "), "MIT"),
        "f/long.txt": ("no notice here, but a license is named\n" * 50_000, None),
        **{f"{folder}/deep/er/code": ("code", None) for folder in "abcdef"},
    }
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    found = {r.path: r for r in license_scan.scan_licenses(rows).collect()}
    assert {path: r.own_license for path, r in found.items()} == {path: name for path, (_, name) in files.items()}
    inherited = [found[f"{folder}/deep/er/code"].license for folder in "abcdef"]
    assert inherited == ["GPL-3.0", "GPL-2.0", "MIT", "BSD-3-Clause", "BSD-2-Clause", None]


def test_closest_template_equals_dense_vectors():
    templates = [("A", "one two two three"), ("B", "two 2.0 four"), ("C", "five")]
    matcher = license_scan.LicenseMatcher(templates)
    rng = random.Random(11)
    for _ in range(50):
        notice = " ".join(rng.choices(["one", "Two", "three", "2.0", "four", "five", "six"], k=rng.randint(1, 9)))
        terms = sorted(set(notice.lower().split()) | {t for _, text in templates for t in text.split()})
        rarity = np.array([np.log(4 / (sum(t in text.split() for _, text in templates) + 1)) + 1 for t in terms])
        vector = lambda text, terms=terms, rarity=rarity: np.array([text.lower().split().count(t) for t in terms]) * rarity
        unit = lambda v: v / np.linalg.norm(v)
        cosines = {name: unit(vector(notice)) @ unit(vector(text)) for name, text in templates}
        cosine, name = matcher.closest(notice)
        assert -cosine == pytest.approx(max(cosines.values())) and cosines[name] == pytest.approx(max(cosines.values()))
