from __future__ import annotations

import random
import tracemalloc

import numpy as np
from schedina.llm.inputs import read_table
from schedina.llm.language import BLOCK_CHARS, Parser, document_languages, fit, identify_languages, predict


def phrases(text: str, reference: str) -> int:
    """Greedy longest matches by plain substring search, block by block."""
    n = 0
    for start in range(0, len(text), BLOCK_CHARS):
        block, at = text[start : start + BLOCK_CHARS], 0
        while at < len(block):
            size = 1
            while at + size < len(block) and block[at : at + size + 1] in reference:
                size += 1
            at, n = at + size, n + 1
    return n


def test_phrase_counts_equal_a_plain_search():
    rnd = random.Random(2)
    letters = lambda n: "".join(rnd.choice("abcde ") for _ in range(n))
    references = {"x": letters(300), "y": letters(200) + "é"}
    texts = [letters(rnd.randint(1, 60)) + rnd.choice(["", "é", "zz", "🎈q"]) for _ in range(80)] + [letters(BLOCK_CHARS + 70)]
    got = Parser(references).phrases(texts)
    assert np.array_equal(got, [[phrases(t, references[k]) for k in "xy"] for t in texts])


def test_large_alphabets_take_little_room():
    # made-up text of many characters
    rnd = random.Random(3)
    texts = {"many": "".join(chr(rnd.randint(0x4E00, 0x7000)) for _ in range(40_000)), "few": "".join(rnd.choice("abcd ") for _ in range(40_000))}
    parser = Parser(texts)
    assert sum(v.nbytes for v in vars(parser).values() if isinstance(v, np.ndarray)) < 16e6
    assert parser.phrases([texts["many"][50:150], texts["few"][50:150]]).argmin(axis=1).tolist() == [1, 0]


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lang = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(rows) > 150 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.98


def test_copies_do_not_take_the_places_of_other_texts(spark):
    rows = [(letter * 9, "x") for letter in "abcd" for _ in range(4)]
    parser = fit(spark.createDataFrame(rows, "text string, lang string"), texts=4)
    assert all(parser.classes[ord(letter)] for letter in "abcd")


def test_odd_rows(spark, odd_docs):
    assert fit(odd_docs.selectExpr("text", "cast(null as string) lang")) is None
    learned = fit(odd_docs.selectExpr("text", "if(length(text) > 20, 'long', 'short') lang"))
    got = predict(odd_docs, learned).collect()
    assert len(got) == odd_docs.count() and got[0].ids == "x"
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in got)
    assert {r.lang_pred for r in predict(odd_docs, None).collect()} == {"und"}
    empty = odd_docs.selectExpr("doc_id", "text", "'x' lang").limit(0)
    assert identify_languages(empty).count() == 0


def test_many_texts_take_little_memory():
    parser = Parser({"x": "abcabd", "y": "xyzxyw"})
    texts = ["abxy" * (BLOCK_CHARS // 4)] * 10_000
    tracemalloc.start()
    counts = parser.phrases(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6 and np.array_equal(counts, np.repeat(parser.phrases(texts[:1]), len(texts), axis=0))
