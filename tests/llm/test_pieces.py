"""Segmentations against all ways to cut a word, and the way back to the text."""

import os
from collections import Counter

import numpy as np
import pytest

from tablemove.llm.pieces import _WORDS, Vocabulary, decode_ids, default_model, encode_corpus, encode_texts, encoded_documents, pieces_of_words
from tablemove.sources import read_table

PIECES = ["<unk>", "<s>", "</s>", *(f"<0x{i:02X}>" for i in range(256)), " ", "a", "b", "ab", " a", "ba", "aba", " ab", "  "]
SCORES = [0.0] * 259 + [-9.0, -8.0, -7.5, -3.0, -4.0, -3.5, -6.0, -5.25, -20.0]


def all_ways(vocabulary, word):
    if not word:
        return [(0.0, ())]
    ways = []
    for end in range(1, len(word) + 1):
        if word[:end] in vocabulary.ids:
            piece = vocabulary.ids[word[:end]]
            ways += [(vocabulary.scores[piece] + score, (piece, *rest)) for score, rest in all_ways(vocabulary, word[end:])]
    return ways


def test_n_best_equals_all_ways():
    vocabulary = Vocabulary(PIECES, SCORES, 3)
    for word in (" abab", "a", "  abba", " aaabab"):
        ways = sorted(all_ways(vocabulary, word), reverse=True)
        found = vocabulary.best(word, 5)
        score, ids, loss = vocabulary.first(word)
        assert (score, ids) in ways and score == ways[0][0] and loss == (score - ways[1][0] if len(ways) > 1 else float("inf"))
        assert [s for s, _ in found] == [s for s, _ in ways[:5]] and {w for _, w in found} <= {w for _, w in ways}


def test_round_trip_and_odd_rows(spark):
    vocabulary = Vocabulary(PIECES, SCORES, 3)
    texts = [None, "", " ", "ab  ba\n\naba", "é▁\x00 b", " a b ", "ab " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, vocabulary, n=3)
    at_once = encode_texts(docs, vocabulary, n=3, decode=True)
    assert {r.doc_id: r.decoded for r in at_once.collect()} == dict(enumerate(texts)) and at_once.limit(0).count() == 0
    rows = {r.doc_id: r for r in decode_ids(encoded, vocabulary).collect()}
    assert [rows[i].decoded for i in range(len(texts))] == texts
    best = rows[3]
    assert len(best.others) == 2 and best.score >= best.others[0].score >= best.others[1].score
    for other in best.others:
        ids = list(best.ids)
        for change in sorted(other.changes, key=lambda c: -c.position):
            assert ids[change.position: change.position + len(change.ids)] == list(change.ids)
            ids[change.position: change.position + len(change.ids)] = change.instead
        assert vocabulary.decode(ids) == texts[3] and abs(sum(SCORES[i] for i in ids if i > 258) - (other.score - 2 * vocabulary.unknown)) < 1e-9


def test_many_rare_words_are_solved_only_once():
    vocabulary = Vocabulary(PIECES, SCORES, 3)
    solve = vocabulary.remembered()
    words = [f"{i:018b}".replace("0", "a").replace("1", "b") for i in range(150_000)]
    for _ in range(2):
        for word in words:
            solve(word)
    assert solve.cache_info().misses == len(words)


def test_pieces_counted_by_word_are_those_of_the_whole_texts():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=default_model())
    texts = ["the  people of the town\n\n with it ", "\n", " \n ", "世界🙂\n x\x00y\t z", "▁ d▁e <s> <0x0A>"]
    words = Counter(word for text in texts for word in _WORDS.findall(" " + text))
    whole = np.bincount([i for text in texts for i in model.encode(text)], minlength=len(model))
    assert pieces_of_words(model, words).tolist() == whole.tolist()
    assert not pieces_of_words(model, Counter()).any()


def test_public_model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = Vocabulary.read(os.path.join(folder, "piece_bpe_32k.model"))
    assert vocabulary.decode(vocabulary.best(" hello", 1)[0][1]) == "hello"


def test_common_words_get_the_pieces_of_the_model(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(folder, "piece_bpe_32k.model")
    texts = ["the information that was given for the people", "and the  people of the town\nwith their information", None, ""]
    rows = encode_corpus(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    own = SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.ids for r in rows} == {i: own.encode(text or "") for i, text in enumerate(texts)}


def test_every_document_is_decoded(spark, small):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}
    assert {r.doc_id: r.decoded for r in encoded_documents(spark, small).collect()} == texts
