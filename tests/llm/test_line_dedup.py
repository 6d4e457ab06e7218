"""Common lines against a plain count, through additions and deletions of made-up documents."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from listingscope.llm import line_dedup
from listingscope.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, docs string, last string"
SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts: dict[int, str | None]) -> dict:
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        found[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return found


def made_up(seed: int, ids: range) -> dict[int, str | None]:
    rolls = random.Random(seed)
    lines = [f"{'É' if n % 3 else 'Shared'} line number {n:06d}"[:17 + n % 9] for n in range(40)]
    dressed = lambda line: rolls.choice([line, line.upper().replace("É", "É"), f" \t{line}\r", f"\x0b{line}\x0c "])
    texts = {i: "\n".join([dressed(rolls.choice(lines)) for _ in range(rolls.randrange(1, 9))] + [f"a line of document {i} alone"])
             for i in ids}
    same = "the same line in every document"
    texts |= {i: f"{same}\n{t}\n{same}\n" for i, t in texts.items() if i % 3}
    return texts | {ids[0]: None, ids[1]: "", ids[2]: "\n\n", ids[3]: "\n".join(lines * 2000)}


def test_lines_go_and_come_back(spark, monkeypatch):
    first, second = made_up(1, range(0, 60)), made_up(2, range(-40, 0))

    def table(texts):
        return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], SCHEMA).repartition(3)

    def found(index, texts):
        return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in line_dedup.clean(index, table(texts)).collect()}

    one = line_dedup.add(line_dedup.empty_index(spark, 4), table(first))
    assert found(one, first) == expected(first)
    both = line_dedup.add(one, table(second))
    assert found(both, first | second) == expected(first | second)
    back = line_dedup.remove(both, table(second))
    assert found(back, first) == expected(first)
    gone = {i: t for i, t in first.items() if i > 45}  # the largest doc_ids, which kept their lines
    rest = {i: t for i, t in first.items() if i not in gone}
    fewer = line_dedup.remove(back, table(gone))
    assert found(fewer, rest) == expected(rest)
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BYTES", 0)  # too large to send: exact counts alone
    monkeypatch.setattr(line_dedup, "HOT_SHARE", 1.0)
    assert found(fewer, rest) == expected(rest)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert line_dedup.clean(line_dedup.add(line_dedup.empty_index(spark), docs), docs).count() == 0


def test_cuckoo_filter_forgets_only_what_it_is_told():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 6000, dtype=np.uint64)
    known = CuckooFilter()
    known.add(keys[:4000])
    known = CuckooFilter(known.stored())
    assert known.holds(keys[:4000]).all() and known.holds(keys[4000:]).mean() < 0.01 and len(known.layers) > 2
    known.remove(keys[:2000])
    assert known.holds(keys[2000:4000]).all() and known.holds(keys[:2000]).mean() < 0.01
    known.remove(keys[2000:4000])
    assert not any(layer.any() for layer in known.layers)
