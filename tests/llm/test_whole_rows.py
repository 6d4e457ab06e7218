"""Steps that filter, repeat or deal whole rows keep every column, also with clashing names."""

import pytest

from listingscope.llm import language_id, mixing, sharding

NAMES = ["accepted", "lang_pred", "score", "copies", "size", "shard", "epochs", "cut", "_source"]


@pytest.fixture(scope="module")
def docs(spark):
    # made-up rows: a hot source, NULLs, an empty text and a text without letters
    texts = {"en": "the house of the river and the tree", "fr": "la maison est dans une rue avec les arbres"}
    rows = [(i, None if i == 7 else texts[lang] * (1 + i % 4), lang, None if i % 5 == 0 else "hot" if i % 3 else "rare", *["x"] * len(NAMES))
            for i in range(240) for lang in [("en", "en", "en", "fr")[i % 4]]]
    rows += [(240, "", "en", None, *["x"] * len(NAMES)), (241, "?! 12", None, "hot", *["x"] * len(NAMES))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in NAMES))


def test_language_filter(docs):
    kept = language_id.keep_known(docs, language_id.learned(docs))
    assert kept.columns == docs.columns
    assert set(map(tuple, docs.collect())) - set(map(tuple, kept.collect())) == {tuple(r) for r in docs.where("doc_id in (7, 240, 241)").collect()}


def test_sample_holds_rare_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 100)
    rows = spark.range(20_000).selectExpr("id as doc_id", "'text' as text", "if(id % 2000 = 0, 'rare', 'common') as lang")
    found = {r["lang"]: r["count"] for r in language_id._sampled(rows).groupBy("lang").count().collect()}
    assert found["rare"] == 10 and 60 < found["common"] < 130


def test_mix_repeats_rows(docs):
    expected = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect()}
    mixed = mixing.repeat_documents(docs)
    found = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert mixed.columns == docs.columns and found == {i: n for i, n in expected.items() if n}
    assert mixing.repeat_documents(docs.limit(0)).count() == 0


def test_dealt_rows_keep_their_text(docs):
    twice = docs.unionByName(docs.where("doc_id % 3 = 0"))
    dealt = sharding.deal_rows(twice, shards=5)
    assert {"text", "lang", "source", "accepted"} < set(dealt.columns) and len(set(dealt.columns)) == len(dealt.columns)
    key = ["doc_id", "text", "lang", "source"]
    assert sorted(map(str, dealt.select(key).collect())) == sorted(map(str, twice.select(key).collect()))
    sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and dealt.select("shard", "slot").distinct().count() == twice.count()
    assert sharding.deal_rows(docs.limit(0)).count() == 0
