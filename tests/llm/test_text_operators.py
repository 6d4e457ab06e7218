"""The text operators against brute force on small made-up documents, odd rows included."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from listingscope.llm import (decontaminate, exact_dedup, language_id, license_scan, main_text, masked_lm, mixing,
                              near_dedup, sharding, substring_dedup)
from listingscope.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, band string, n string"
ROLLS = random.Random(5)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "Mi", "é", "tu") for b in ("ra", "ne", "so", "du", "x7", "bi", "go")]


def prose(n: int) -> str:
    return " ".join(ROLLS.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, edited copies, shared passages, short, blank, NULL and long texts."""
    base, passage = [prose(80) for _ in range(12)], prose(70)
    found = {i: t for i, t in enumerate([None, "", " \t\n", "one", "One", "two words", "!!! 123", *base, *base[:4], base[0]])}
    for t in base[:6]:
        words = t.split()
        for _ in range(4):
            words[ROLLS.randrange(len(words))] = "edited"
            found[len(found)] = " ".join(words)
    for _ in range(4):
        found[len(found)] = f"{prose(20)} {passage}\n{prose(15)}"
    found[len(found)] = prose(20_000)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    old, new = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    for history, incoming in ((old, new), (docs.limit(0), docs), (docs, docs.limit(0))):
        found = by_id(exact_dedup.drop_repeats(history, incoming))
        assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == \
            {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert found[0]["text_sha256"] == hashlib.sha256(b"").hexdigest()


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        k = min(5, len(w))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = by_id(near_dedup.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(docs, texts):
    first, expected = {}, {}
    for i, t in sorted(texts.items()):
        words = (t or "").split()
        covered = set()
        for j in range(len(words) - 49):
            if first.setdefault(tuple(words[j:j + 50]), i) < i:
                covered |= set(range(j, j + 50))
        expected[i] = (len(words), len(covered), hashlib.sha256(
            " ".join(w for j, w in enumerate(words) if j not in covered).encode()).hexdigest())
    found = by_id(substring_dedup.cut_repeats(docs))
    assert {i: (r["n_words"], r["n_removed"], r["kept_sha256"]) for i, r in found.items()} == expected
    assert substring_dedup.cut_repeats(docs.limit(0)).count() == 0


def test_benchmark_passages(spark, docs, texts):
    passage = texts[7].split()
    items = [("a", " ".join(passage[5:25])), ("b", "TWO, words!"), ("c", None), ("d", prose(15))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(decontaminate.find_leaks(docs, benchmark))
    assert (found[7]["n_hit"], found[7]["items"]) == (20, ["a"])
    assert (found[5]["n_hit"], found[5]["items"]) == (2, ["b"])
    clean = set(by_id(decontaminate.drop_leaks(docs, benchmark)))
    assert clean == set(texts) - set(found)
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("long_text", [1000, 1 << 20])
def test_benchmark_passages_against_every_window(spark, texts, monkeypatch, long_text):
    """Passages at the ends and across the stretches of a long text, short items, repeated words and separators."""
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    monkeypatch.setattr(decontaminate, "LONG_TEXT", long_text)
    long = [f"w{i % 1700}" for i in range(3000)]
    texts = texts | {900: "--" + ", ".join(long) + "!", 901: " ".join(long[:500]), 902: "x " * 1200, 903: "..."}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [("a", " ".join(long[490:515])), ("b", "X-x"), ("c", " ".join(long[-12:])), ("d", "w999"), ("e", "!"), ("f", prose(300)),
             ("g", texts[8]), ("g", "one"), ("h", " ".join(long[:10]))]
    expected = {}
    for i, t in texts.items():
        words, hit, found = split(t), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            known = {tuple(p[j:j + n]) for j in range(len(p) - n + 1)} if p else set()
            for j in range(len(words) - n + 1):
                if tuple(words[j:j + n]) in known:
                    hit |= set(range(j, j + n))
                    found.add(item)
        if hit:
            expected[i] = (len(hit), sorted(found))
    found = decontaminate.find_leaks(rows, spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()} == expected
    counts = {r["doc_id"]: r["n"] for r in rows.select("doc_id", decontaminate.count_words().alias("n")).collect()}
    assert counts == {i: len(split(t)) for i, t in texts.items()}


def test_mix_reaches_its_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and sum(r["size"] for r in rows) == sum(len((t or "").split()) for t in texts.values())
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        s = source[r["doc_id"]]
        taken[s] += r["taken"]
        target[s], largest[s] = r["target"], max(largest[s], r["size"])
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in target)
    assert mixing.share_out({"a": 10, "b": 10, None: 100}, [1, 2, 3], 3) == {"a": 22.5, "b": 30.0, None: 67.5}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = sharding.shard_documents(docs.unionByName(docs.where("doc_id = 3")), shards=5).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
    assert len(rows) == len(texts) + 1
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    same = docs.withColumn("text", F.lit("all the same"))
    counts = [r["count"] for r in sharding.shard_documents(same, shards=5).groupBy("shard").count().collect()]
    assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_pairs_stay_together_beside_a_frequent_text(spark):
    """A third of all rows hold one text, a third are pairs."""
    text = F.when(F.col("id") < 4000, "frequent").when(F.col("id") < 8000, F.concat(F.lit("pair "), F.floor(F.col("id") / 2))) \
        .otherwise(F.concat(F.lit("single "), "id"))
    rows = spark.range(12000).select(F.col("id").alias("doc_id"), text.alias("text"))
    homes = sharding.shard_documents(rows, keep=["text"]).where("text like 'pair%'").groupBy("text").agg(F.countDistinct("shard").alias("n"))
    assert homes.where("n > 1").count() == 0


def test_languages_of_unseen_documents(spark):
    """Two invented languages that differ in their syllables."""
    sounds = {"aa": ["kara", "toma", "lano"], "bb": ["üsch", "kreit", "ölung"]}
    make = lambda lang: " ".join("".join(ROLLS.choices(sounds[lang], k=2)) for _ in range(30))
    rows = [(i, make(lang), lang) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 34 !", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    found = by_id(language_id.predict(docs, language_id.learned(docs)).withColumn("held_out", language_id.held_out()))
    unseen = [r for r in found.values() if r["held_out"] and r["doc_id"] < 900]
    assert unseen and all(r["lang"] == r["lang_pred"] for r in unseen)
    assert all(found[i]["lang_pred"] == "und" and not found[i]["accepted"] for i in (900, 901, 902))
    nothing = language_id.predict(docs, language_id.learned(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_language_model_prefers_natural_order(spark):
    """Sentences follow a fixed word cycle; shuffled ones don't."""
    cycle = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join((cycle * 12)[i % 12:i % 12 + 100])) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string").repartition(2)
    net = masked_lm.train_network(docs)
    mixed = spark.createDataFrame([(i, " ".join(ROLLS.sample(t.split(), 100))) for i, t in rows[:50]], "doc_id long, text string")
    mean = lambda df: masked_lm.score(df, net).agg(F.avg("mean_log_likelihood")).first()[0]
    assert mean(docs) > mean(mixed) + 0.2
    empty = masked_lm.score(docs.where("doc_id = 900"), net).first()
    assert (empty["n_words"], empty["log_likelihood"], empty["mean_log_likelihood"]) == (0, 0.0, None)


def test_language_model_tells_words_with_one_symbol_apart(spark):
    """"common" fills the corpus; the other word shares its symbol but occurs once."""
    symbol = lambda word: int(word_hashes([word.encode()])[0]) % masked_lm.SYMBOLS
    rare = next(w for w in (f"junk{i}" for i in range(10**6)) if symbol(w) == symbol("common"))
    rows = [*((i, "so common a word") for i in range(2000)), (5000, f"so {rare} a word"), (5001, "so common a word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(masked_lm.score(docs, masked_lm.train_network(docs)))
    assert found[5001]["log_likelihood"] > found[5000]["log_likelihood"] + 5


def test_language_model_does_not_depend_on_the_file_layout(docs):
    scores = [by_id(masked_lm.score(docs, masked_lm.train_network(docs.repartition(n), part_words=3000))) for n in (1, 6)]
    assert all(r["log_likelihood"] == pytest.approx(scores[1][i]["log_likelihood"], rel=1e-4) for i, r in scores[0].items())


def test_licences(spark):
    mit = f"Copyright me.\n\n{license_scan.SENTENCES['mit-grant']}:\n\n{license_scan.SENTENCES['mit-condition']}."
    rows = [(1, mit), (2, "Some text.\nLicensed under the Apache License, Version 2.0."), (3, None), (4, "I like the MIT license."),
            (5, f"{license_scan.SENTENCES['mit-condition']}. {license_scan.SENTENCES['mit-grant']}.")]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["licenses"] for i, r in found.items()} == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: []}


NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.

You should have received a copy of the CC0 Public Domain Dedication along
with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>."""}
GNU = """This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2}General Public License as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {2}General Public License for more details."""
NOTICES |= {name: GNU.format(*parts) for name, parts in {
    "GPL-2.0": ("program", ";", "", ";", "2"), "GPL-3.0": ("program", ":", "", ",", "3"),
    "LGPL-2.1": ("library", ";", "Lesser ", ";", "2.1"), "LGPL-3.0": ("library", ":", "Lesser ", ",", "3"),
    "AGPL-3.0": ("program", ":", "Affero ", ",", "3")}.items()}


def test_licence_notices_plain_and_in_comments(spark):
    rows = [(f"{name}{mark}", "\n".join((mark + line).rstrip() for line in f"Copyright me\n\n{text}".split("\n")), name)
            for name, text in NOTICES.items() for mark in ("", "# ", " * ", "// ")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, name string")
    found = by_id(license_scan.scan_licenses(docs))
    assert {i: found[i]["licenses"] for i, _, _ in rows} == {i: [name] for i, _, name in rows}


def test_main_text():
    page = """<html><head><title>x</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>A &amp;  title</h1></header><p>First <b>bold
      </b>part.<p>Second.</p><form>Your mail</form><div class="ad">Buy</div><script>var t="</p>";</script></article>
      <section id="comments"><p>A reader's very long comment that goes on and on for many words</p></section><footer>end</footer></body>"""
    assert main_text.main_text(page) == "A & title\n\nFirst bold part.\n\nSecond."
    assert [main_text.main_text(h) for h in (None, "", "<p>", "plain  text")] == ["", "", "", "plain text"]


LONG = "A sentence of the article that is long enough to count as its content, whatever stands around it."


def test_main_text_keeps_all_parts_of_an_article():
    parts = [f"{i} {LONG}" for i in range(12)]
    body = "".join(f"<p>{p}</p>" for p in parts[:-1])
    divs = f"<body><div class=page><div class=body>{body}</div><div class=end><p>{parts[-1]}</p></div></div></body>"
    assert main_text.main_text(divs) == "\n\n".join(parts)
    articles = "".join(f"<article><p>{p}</p></article>" for p in parts)
    assert main_text.main_text(f"<body><div>{articles}</div></body>") == "\n\n".join(parts)


def test_main_text_on_common_markup():
    """The unknown section is deliberately broken markup made up for this test."""
    for page in (f"<html><head><title>x</title><body><p>{LONG}</p></body>", f"<head><meta charset=utf-8><p>{LONG}</p>",
                 f"<body><div class='content with-sidebar'><article><p>{LONG}</p></article></div></body>",
                 f"<body><div class='has-comments'><p>{LONG}</p></div><div class=comments><p>{LONG} {LONG}</p></div></body>",
                 f"<body><div class='sidebar-wrap'><p>{LONG}</p></div></body>", f"<body><![foo[ x ]]><p>{LONG}</p></body>"):
        assert main_text.main_text(page) == LONG, page
    assert main_text.main_text(f"<p>{LONG}</p><![foo[").startswith(LONG)


def test_main_text_inside_forms_and_beside_part_names():
    """Some frameworks put the whole page into a form."""
    form = "<form><label>Your mail</label><input name=mail></form>"
    for page in (f"<body><form action=/page><div><p>{LONG}</p></div></form></body>", f"<form><article><p>{LONG}</p>{form}</article></form>",
                 f"<article><div class='search-methods'><p>{LONG}</p></div><div class='cookie-notice'>{LONG}</div></article>",
                 f"<article><p>{LONG}</p><form><p>{LONG} {LONG}</p></form></article>", f"<div class=cookieBanner>ok</div><p>{LONG}</p>"):
        assert main_text.main_text(page) == LONG, page


def test_main_text_regions_follow_the_text_ratio(monkeypatch):
    """Cards that lead to other articles are articles by their tags, but hold little text."""
    card = "<article><a href=/x><img src=x><b>Other</b></a><a href=/y><i>More</i></a></article>"
    page = f"<body><article>{f'<p>{LONG}</p>' * 4}</article>{card * 6}</body>"
    menu = "<div><a href=/x><b>Menu</b></a></div>" * 6 + f"<div>{f'<p>{LONG}</p>' * 4}</div>"
    assert main_text.main_text(page) == main_text.main_text(menu) == "\n\n".join([LONG] * 4)
    monkeypatch.setattr(main_text, "_content_lines", lambda lines: [True] * len(lines))
    assert "Other" in main_text.main_text(page) and "Menu" in main_text.main_text(menu)


def test_main_text_of_deeply_nested_tags():
    assert main_text.main_text("<div>a " * 100_000).count("a") == 100_000


def test_main_text_of_a_table(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (1, "u", f"<p>{LONG}</p>", "x"), (2, None, None, None), (None, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract_main_text(pages)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", LONG, len(LONG))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


BSD = """Copyright (c) 2020, Some One
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_longest_licence_counts_and_copyright_lines_do_no_harm(spark):
    grant, condition = (license_scan.SENTENCES[f"mit-{part}"] for part in ("grant", "condition"))
    isc = license_scan.SENTENCES["isc-grant"].replace("with or", "\nwith or")
    rows = [("two", BSD), ("three", BSD + BSD_NAMES), ("both", BSD + BSD_NAMES + "\n" + BSD), ("isc", f"Copyright 2020 Me\nCopyright © You\n{isc}."),
            ("mit", f"# Copyright (c) 2020 Me\n# {grant}:\n#\n# {condition}."), ("long", "word " * 300_000 + "\n\n" + BSD), ("two", "Nothing.")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("licenses", F.lit("clash"))
    found = {i: r["licenses"] for i, r in by_id(license_scan.scan_licenses(docs)).items()}
    assert found == {"two": ["BSD-2-Clause"], "three": ["BSD-3-Clause"], "both": ["BSD-2-Clause", "BSD-3-Clause"], "isc": ["ISC"],
                     "mit": ["MIT"], "long": ["BSD-2-Clause"]}
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0
