from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
from schedina.llm.inputs import read_table, tokenizer_file
from schedina.llm.token_counts import SPACE, StretchCounts, Transducer, count_text, count_tokens, read_pieces

MODEL = "piece_bpe_32k.model"


def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def test_counts_equal_the_library_on_random_texts_whole_and_in_chunks():
    pieces = read_pieces(tokenizer_file(MODEL))
    counts, sp, rnd = StretchCounts(Transducer(pieces)), library(), random.Random(5)
    vocabulary = [p.replace(SPACE, " ") for p in pieces.rank]
    for i in range(6000):
        text = [
            "".join(rnd.choice("ab  e\n_=-.0é　 theing") for _ in range(rnd.randint(0, 30))),
            "".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, 7))),
            rnd.choice("a=- .e") * rnd.randint(1, 40) + rnd.choice(vocabulary),
        ][i % 3]
        want = len(sp.encode(text))
        assert count_text(text, counts) == want, text
        assert count_text(text, counts, chunk_chars=rnd.randint(1, 9)) == want, text


def test_text_without_spaces_keeps_few_transitions():
    pieces, sp, rnd = read_pieces(tokenizer_file(MODEL)), library(), random.Random(6)
    words = [p for p in pieces.rank if p.isalpha()]
    text = "".join(rnd.choice(words) for _ in range(20_000))
    transducer = Transducer(pieces, most_moves=5000)
    assert count_text(text, StretchCounts(transducer)) == len(sp.encode(text))
    assert sum(map(len, transducer.moves)) <= 5000 and len(transducer.histories) <= 5002


def test_every_row_keeps_its_count(spark, odd_docs):
    sp = library()
    got = count_tokens(odd_docs, tokenizer_file(MODEL), limit=100).collect()
    want = [
        (r.doc_id, len((r.text or "").encode()), n := len(sp.encode(r.text or "")), n > 100) for r in odd_docs.collect()
    ]
    assert Counter(map(tuple, got)) == Counter(want)


def test_sample_documents_and_an_empty_table(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    sp, model = library(), tokenizer_file(MODEL)
    want = {r.doc_id: len(sp.encode(r.text)) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, model).collect()} == want
    assert count_tokens(docs.limit(0), model).count() == 0
