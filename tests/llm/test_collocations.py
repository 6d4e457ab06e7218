"""Collocations against a plain count over made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from listingscope.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, n string, rank string, phrase string"


def pieces(text: str | None) -> list[list[str]]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", low)]


def expected(rows, min_count: int, top: int) -> list[tuple]:
    f, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for words in pieces(text):
            total[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, counts in f.items():
        kept = []
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for p, a in candidates.items():
            for part in {p[:2], p[1:]} if len(p) == 3 else ():
                longest[part] = max(longest[part], a)
        for p, a in candidates.items():
            score, _, l, r = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                 for k in range(1, len(p)))
            if not (len(p) == 2 and longest[p] and 100 * longest[p] >= 50 * a):
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rolls = random.Random(11)
    words = ["New", "york", "É", "é", "city", "of", "the", "a\x00b", " x", "no-one", "in", "Big"]
    def text():
        return "".join(rolls.choice([rolls.choice(words), "new york city", "of the"]) + rolls.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"])
                       for _ in range(rolls.randrange(120)))
    found = [(text(), rolls.choice(["en", "en", None, "und", "fr"])) for _ in range(120)]
    return found + [found[0]] * 20 + [(None, "en"), ("", "xx"), ("?!", None), ("alone", "de"), (" ".join(text() for _ in range(400)), "fr")]


def test_equals_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(i, t, lang, "clash", "clash", "clash") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(7)
    assert sorted(map(tuple, C.collocations(docs).collect())) == expected(rows, 10, 2000)
    assert sorted(map(tuple, C.collocations(docs, min_count=3, top=5).collect())) == expected(rows, 3, 5)
    assert C.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    big = spark.createDataFrame([(3 * 10**15 + 1, 7 * 10**15, 4 * 10**15 + 3)], "a long, l long, r long")
    a, left, right = big.first()
    assert big.select(C._score(big["a"], big["l"], big["r"])).first()[0] == 1_000_000 * a * a // (left * right)


def test_parts_of_a_long_text_lose_no_phrase(monkeypatch):
    text = "one two three, four five six seven. Eight nine\tten eleven twelve" * 9
    def counted():
        found = Counter()
        for words, seen in C.word_parts(text):
            hashes = C.word_hashes(words)
            for size in (1, 2, 3):
                good = C.phrase_hashes(hashes, size, seen, C._salt("en"))[1]
                found.update(b" ".join(words[s:s + size]) for s in range(len(good)) if good[s])
        return found
    whole = counted()
    for size in (1, 7, 40):
        monkeypatch.setattr(C, "PART_BYTES", size)
        assert counted() == whole
