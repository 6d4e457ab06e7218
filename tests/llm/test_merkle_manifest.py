"""The Merkle manifest against a plain recursive tree, over small made-up documents."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from listingscope.llm.merkle_manifest import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, root string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: dict) -> str:
    return h("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the nodes and, for each, what stands before and after its path on every level."""
    paths, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for i in holders[at]:
                    paths[i].append(("".join(nodes[run[0]:at]), "".join(nodes[at + 1:run[-1] + 1])))
        holders = [[i for at in run for i in holders[at]] for run in runs]
        nodes = [h("".join(nodes[at] for at in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[dict], shown: dict[int, str | None]) -> dict:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        members = sorted((r for r in rows if r["source"] == source), key=lambda r: r["doc_id"])
        trees[source] = members, *grown([leaf(r) for r in members])
    root, above = grown([trees[s][1] for s in sources])
    found = {}
    for source, upper in zip(sources, above):
        members, subroot, paths = trees[source]
        for row, path in zip(members, paths):
            steps, folded = path + upper, leaf(row | {"text": shown[row["doc_id"]]})
            for before, after in steps:
                folded = h(before + folded + after)
            found[row["doc_id"]] = (leaf(row), subroot, root, h("".join(b + a for b, a in steps)), folded)
    return found


@pytest.mark.parametrize("sizes", [
    {None: 1}, {"a": 16, "b": 17}, {None: 3, "": 1, "é": 300, "z": 256, "Z": 257}, {f"s{i}": 1 for i in range(20)}])
def test_equals_a_plain_tree(spark, sizes):
    texts = [None, "", "Some Text", "plain", "Émile\nand É", "x" * 50_000]
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7919 % 10_007 - 50
            rows.append(dict(zip(COLUMNS, (i, source, None if i % 3 else "en", None if i % 4 else i, texts[i % 6]))))
    docs = spark.createDataFrame([(*r.values(), "clash", "clash") for r in rows], SCHEMA).repartition(3)
    low = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    shown = {r["doc_id"]: r["text"].lower() if r["text"] and r["doc_id"] % 2 == 0 else r["text"] for r in rows}
    found = {r["doc_id"]: tuple(r)[1:] for r in manifest(docs, low).collect()}
    assert found == expected(rows, shown)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "en", 3, "abc", "", "")] * 3, SCHEMA)
    found = manifest(docs).collect()
    assert len(found) == 3 and {r["root"] for r in found} == {r["folded_root"] for r in found} == {h(found[0]["leaf"] * 3)}
    assert manifest(docs.limit(0)).count() == 0
