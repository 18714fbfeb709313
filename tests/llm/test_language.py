from pyspark.sql import functions as F

from recibo.llm import language


def found(docs, model):
    p = language.predict(docs, model)
    return {r["doc_id"]: (r["lang"], r["score"]) for r in docs.select("doc_id", p["lang"].alias("lang"), p["score"].alias("score")).collect()}


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = docs.filter("doc_id % 4 = 2")
    model = language.train(docs.filter("doc_id % 4 != 2"), max_rows=200)
    truth = {r["doc_id"]: r["lang"] for r in held.collect()}
    right = [lang == truth[i] for i, (lang, _) in found(held, model).items()]
    assert sum(right) / len(right) > 0.98


def test_texts_without_language(spark, docs):
    train = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    model = language.train(train)
    assert model.languages == ["de", "en"]
    asked = docs([(1, None), (2, ""), (3, "12 % 34 ½²"), (4, "the dog"), (5, "die katze"), (6, "die katze")])
    got = found(asked, model)
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "en" and got[5][0] == got[6][0] == "de"
    assert all(0 <= score <= 1 for _, score in got.values())
    assert [r["doc_id"] for r in language.keep_identified(asked, model).orderBy("doc_id").collect()] == [4, 5, 6]


def test_long_text_equals_its_blocks(monkeypatch):
    text = "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich. " * 50

    def counted():
        buckets = []
        for _, pieces in language._blocks([text, "ab", ""], 3):
            buckets += [b for b in language._buckets(pieces, 3, 1000)[0].tolist() if b < 1000]
        return sorted(buckets)

    whole = counted()
    monkeypatch.setattr(language, "_BLOCK_CHARS", 64)
    assert counted() == whole


def test_untrained_model_and_empty_table(docs):
    none = docs([])
    model = language.train(none)
    assert found(docs([(1, "some text")]), model) == {1: ("und", 0.0)}
    assert language.keep_identified(none, model).isEmpty()


def test_odd_rows(odd_docs):
    kept = language.keep_identified(odd_docs, language.train(odd_docs))
    assert kept.columns == odd_docs.columns
    assert 0 < kept.count() <= odd_docs.filter(F.length("text") > 0).count()
