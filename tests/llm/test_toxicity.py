"""The classifier chain on documents made up for the test: accuracy on documents that it was not trained on."""

import random

from tablemove.llm.toxicity import toxicity_scores


def made_up_documents():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    for i in range(900):
        text, toxic = [rng.choice(words) for _ in range(rng.randint(5, 200))], i % 5 == 0
        for _ in range(rng.randint(2, 5) * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["idiot", "scum", "stupid", "Pathetic!", f"xqqv{rng.choice(words)}"]))
        yield i, " ".join(text), int(toxic)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(made_up_documents())
    odd = [(None, "you idiot, scum, stupid", "x"), (9001, None, "x"), (9002, "", "x"), (3, rows[3][1], "x")]
    docs = spark.createDataFrame([(i, t, "own") for i, t, _ in rows] + odd, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2] + [(None, 1), (1, None), (3, 0)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: y for i, _, y in rows}
    held_out = [(r.is_toxic, bool(truth[r.doc_id])) for r in found if r.doc_id in truth and r.doc_id % 2 == 0]
    assert sum(a == b for a, b in held_out) / len(held_out) > 0.97
    assert not any(r.is_toxic for r in found if r.doc_id in (9001, 9002))
    assert next(r for r in found if r.doc_id is None).is_toxic
    assert {r.toxic for r in found} <= {"own", "x"}


def test_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "scum")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    assert [r.is_toxic for r in toxicity_scores(docs, labels.limit(0)).collect()] == [False]
