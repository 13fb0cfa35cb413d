"""License notices in sentences made up for the test, exact and misspelt."""

from tablemove.llm.licenses import NOTICES, find_notices, license_notices


def found(text):
    return [(n["label"], n["edits"], n["first_word"]) for n in find_notices(text.encode(), NOTICES)[1]]


def test_exact_places():
    assert found("Released Under the  MIT-License. under THE mit license") == [("mit", 0, 1), ("mit", 0, 5)]
    assert found("Licensed under CC BY-NC 4.0. Apache License, Version 2.0") == [("cc-by-nc", 0, 2), ("apache-2", 0, 7)]
    assert found("thunder the mit license; under the mit licenses2 ré cc by ncé") == []
    assert find_notices("é été\x00a1_b".encode(), NOTICES)[0] == 4


def test_misspelt_places():
    assert found("it is under th mit license now") == [("mit", 1, 2)]
    assert found("under the mit licence") == [("mit", 1, 0)]
    assert found("apache licence version 2") == [("apache-2", 1, 0)]
    assert found("under the mpl license, under the wit license") == []
    assert found("cc by nd") == []


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "cc by nc " * 5000, "c")], "doc_id long, text string, notices string")
    rows = {r.doc_id: r for r in license_notices(docs).collect()}
    assert (rows[1].n_words, rows[1].notices, rows[2].n_words) == (0, [], 0)
    assert rows[None].n_words == 15000 and len(rows[None].notices) == 5000 and rows[None].notices[-1].first_word == 14997
    assert license_notices(docs.limit(0)).count() == 0
