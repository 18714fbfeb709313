from recibo.llm import decontaminate

QUESTION = "On Monday a farmer named Alice sells 12 kg of apples to Bob for 5 dollars and then 12 kg of pears to Carol."


def leaks(spark, docs, rows, items=((1, QUESTION),)):
    bench = spark.createDataFrame(list(items), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["changed"] for r in decontaminate.find_leaks(docs(rows), bench).collect()}


def test_templates_and_slots(spark, docs):
    changed = QUESTION.replace("Alice", "Dora").replace("12", "7").replace("Bob", "Emil")
    mixed_up = QUESTION.replace("12 kg of pears", "9 kg of pears").replace("Alice", "Dora")
    prose = "There is nothing to find here. " * 5
    rows = [(1, prose + QUESTION + " " + prose), (2, changed), (3, mixed_up), (4, prose), (5, None), (6, ""), (7, QUESTION[:40]), (1, QUESTION)]
    assert leaks(spark, docs, rows) == {(1, 1): False, (2, 1): True}


def test_passages_in_other_letter_case(spark, docs):
    shouted = "He said it again and again. " + QUESTION.upper()
    assert leaks(spark, docs, [(1, QUESTION.lower()), (2, shouted), (3, QUESTION.title())]) == {(i, 1): False for i in (1, 2, 3)}


def test_names_that_begin_sentences(spark, docs):
    question = "Tom has 5 apples. Tom gives 2 apples to Anna. How many apples does Tom have left?"
    two_for_one = question.replace("Tom gives", "Kim gives").replace("Tom", "Ben")
    rows = [(1, question.replace("Tom", "Ben")), (2, two_for_one), (3, "THE NEWS OF TODAY IN A FEW SHORT LINES " * 3)]
    assert leaks(spark, docs, rows, [(1, question)]) == {(1, 1): True}


def test_different_values_may_become_equal(spark, docs):
    question = "A basket holds 5 apples and 3 pears, so how many pieces of fruit does the basket hold in all?"
    same, split = question.replace("5", "4").replace("3", "4"), question.replace("3", "5")
    assert leaks(spark, docs, [(1, same)], [(1, question)]) == {(1, 1): True}
    assert leaks(spark, docs, [(1, question)], [(1, split)]) == {}


def test_odd_items(spark, docs):
    items = [(1, QUESTION), (1, QUESTION), (2, None), (3, "too short"), (4, "")]
    assert leaks(spark, docs, [(8, QUESTION), (9, "too short")], items) == {(8, 1): False}
    assert leaks(spark, docs, [], items) == {}
    assert leaks(spark, docs, [(8, QUESTION)], [(1, None)]) == {}


def test_planted_passages(spark, data_dir, odd_docs, odd):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    bench = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    texts, items = docs.collect(), bench.collect()
    want = {(d["doc_id"], b["item_id"]) for d in texts for b in items if d["text"] and b["text"] in d["text"]}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert want and want <= got
    clean = decontaminate.drop_leaking(docs, bench)
    assert {r["doc_id"] for r in clean.collect()} == {d["doc_id"] for d in texts} - {d for d, _ in got}
    assert decontaminate.drop_leaking(odd_docs, spark.read.parquet(f"{odd}/benchmark.parquet")).columns == odd_docs.columns
