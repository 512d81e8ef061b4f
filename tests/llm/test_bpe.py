from __future__ import annotations

import hashlib
import os
from collections import Counter

from tokenizers import Tokenizer

from schedina.llm.bpe import decode, document_bpe_round_trip, encode
from schedina.llm.inputs import read_table, tokenizer_file

FILE = "byte_bpe_50k.json"


def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


def test_ids_and_texts_equal_the_library_on_odd_rows(spark, odd_docs):
    t, vocabulary = library(), tokenizer_file(FILE)
    got = decode(encode(odd_docs, vocabulary), vocabulary).collect()
    want = []
    for r in odd_docs.collect():
        ids = t.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id, None, tuple(ids), t.decode(ids, skip_special_tokens=False)))
    assert Counter((r.doc_id, r.n_tokens, tuple(r.ids), r.text) for r in got) == Counter(want)


def test_ids_cut_inside_a_character_decode_to_replacement_characters(spark):
    t, vocabulary = library(), tokenizer_file(FILE)
    ids = t.encode("東京", add_special_tokens=False).ids[:-1]
    got = decode(spark.createDataFrame([(ids,), ([],), (None,)], "ids array<int>"), vocabulary)
    assert {r.text for r in got.collect()} == {t.decode(ids, skip_special_tokens=False), ""}


def test_document_digests(spark, data_dir):
    folder, t = f"{data_dir}/sf0.001", library()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for r in read_table(spark, folder, "documents").collect():
        ids = t.encode(r.text, add_special_tokens=False).ids
        want[r.doc_id] = (len(ids), sha(",".join(map(str, ids))), sha(t.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r[1:]) for r in document_bpe_round_trip(spark, folder).collect()} == want
