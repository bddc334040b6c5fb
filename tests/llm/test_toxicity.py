"""The labelled rows and insults here are made up for the tests."""

import random

from parcelworks.llm.texts import read_table
from parcelworks.llm.toxicity import Grammar, drop_toxic, learn_grammar, score_texts, training_labels


def made_up(n):
    pick = random.Random(5)
    filler = ["".join(pick.choice("aeioulmnrst") for _ in range(6)) for _ in range(400)]
    rows = []
    for i in range(n):
        words = pick.choices(filler, k=40)
        toxic = i % 5 == 0
        if toxic:
            words[pick.randrange(40)] = pick.choice(["zorkling", "zorklet", "Zorkloid"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_learns_word_beginnings_and_separates_unseen_texts(spark):
    rows = made_up(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    grammar = learn_grammar(docs, training_labels(labels))
    assert grammar.score("what a zorklum it is") > 0.5 > 0.1 > grammar.score("what a fine day it is")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, toxic in rows if not toxic]


def test_order_of_words_decides_what_an_insult_counts_as():
    grammar = Grammar({"zorkl": 2.0}, [0.0, 1, 0, 0, 0, 0])
    assert grammar.clause_weights("A zorklet. Nothing else, zorkling zorklet") == [6.0, 0, 0, 0, 0]
    assert grammar.clause_weights("You zorklet!") == [0, 2.0, 0, 0, 0]
    assert grammar.clause_weights("it is not a zorklet") == [0, 0, 2.0, 0, 0]
    assert grammar.clause_weights("a zorklet it is not") == [2.0, 0, 0, 0, 0]
    assert grammar.clause_weights("Never, zorklet") == [2.0, 0, 0, 0, 0]
    assert grammar.clause_weights("she wrote: you zorkling") == [0, 0, 0, 2.0, 0]
    assert grammar.clause_weights("bezorkl " * 50_000) == [0.0] * 5


def test_threats_count_when_aimed_at_someone(spark):
    grammar = Grammar({}, [0.0] * 6)
    assert grammar.clause_weights("I will kill you") == [0, 0, 0, 0, 1.0]
    for harmless in ("you kill time", "I will not kill you", "he said I will kill you", "kill time, you know"):
        assert grammar.clause_weights(harmless) == [0.0] * 5
    rows = [(i, text if i % 3 else f"{text} i will hurt you", int(i % 3 == 0)) for i, text, _ in made_up(90) if i % 5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = learn_grammar(docs, docs.select("doc_id", "toxic"))
    assert learned.score("I will kill you") > 0.5 > learned.score("")


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (2, "", None), (3, "x" * 100_000, 0.2), (3, "a", 0.2)], "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    scores = score_texts(docs, learn_grammar(docs, none)).collect()
    assert sorted(r.doc_id for r in scores) == [1, 2, 3, 3] and all(r.score < 0.01 for r in scores)
    assert drop_toxic(docs.limit(0), none).count() == 0


def test_held_out_accuracy(spark, data_root):
    tables = str(data_root / "sf0.1")
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    train = training_labels(labels)
    scores = score_texts(docs, learn_grammar(docs, train)).join(labels.join(train.select("doc_id"), "doc_id", "left_anti"), "doc_id").collect()
    toxic = [r.score >= 0.3 for r in scores if r.toxic == 1]
    clean = [r.score >= 0.3 for r in scores if r.toxic == 0]
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.03 * len(clean)
