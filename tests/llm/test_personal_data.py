from __future__ import annotations

import random
import re
from collections import Counter

from schedina.llm.inputs import read_table
from schedina.llm.personal_data import document_personal_data, find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, word: str) -> bool:
    digits = [int(c) for c in word if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in word.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> str:
    found = [
        (m.start(), i, m.end(), kind)
        for i, (kind, form) in enumerate(PLAIN.items())
        for m in re.finditer(form, text or "")
        if valid(kind, m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def spans(rows, column: str) -> Counter:
    return Counter((r.doc_id, ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r[column])) for r in rows)


def test_forms_equal_plain_expressions(spark, odd_docs):
    # made-up addresses and numbers, and random texts close to them
    rnd = random.Random(4)
    texts = ["é a.b@c.de_x@y.z, 1.2.3.4.5.6.7.8 and 300.1.1.1 🎈 4111 1111 1111 1111", "+49 (170) 555-1234.", "4111-1111-1111-1111-9"]
    texts += ["".join(rnd.choice("0123459 .-+@a_(") for _ in range(rnd.randint(5, 60))) for _ in range(3000)]
    texts += ["".join(rnd.choice("0123456789 ") for _ in range(rnd.randint(12, 24))) for _ in range(1500)]
    texts += ["1" * 50_000, "a" * 50_000 + "@", "1 " * 20_000, "a@b" + ".c" * 20_000]
    docs = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.unionByName(odd_docs.select("doc_id", "text")).repartition(8)
    assert spans(find_personal_data(docs).collect(), "base") == Counter((r.doc_id, plain_spans(r.text)) for r in docs.collect())


def test_texts_with_very_many_finds(spark):
    # made-up addresses, numbers and cards, over many blocks of finds and pieces of text
    words = [(f"10.0.{i % 250}.{i % 199}", f"{i}é", "4111-1111-1111-1111 7.7.7.7", "a.b@c.de")[i % 4] for i in range(30_000)]
    text = " ".join(words)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(docs).collect()
    assert spans(found, "base") == Counter({(1, plain_spans(text)): 1})
    want, at = [], 0
    for s in found[0].spans:  # spans that overlap are masked once
        want += [text[at : s.start], f"[{s.kind}]"] if s.start >= at else []
        at = max(at, s.end)
    assert mask_personal_data(docs).first().text == "".join(want) + text[at:]


def test_contexts_add_identifiers_of_other_forms(spark):
    # made-up numbers: "reach me" always comes before phone numbers, "order number" before others
    rows = [(i, f"You can reach me +1 555 010 {1000 + i} today. My order number 77{i}123 came.") for i in range(8)]
    rows += [(50, "Please reach me 555-0199 soon, order number 880055."), (51, None), (52, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[50].spans] == [(16, 3, 24, "phone")] and not got[50].base
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[50] == "Please reach me [phone] soon, order number 880055."
    assert masked[0] == "You can reach me [phone] today. My order number 770123 came."
    assert (masked[51], masked[52]) == (None, "nothing")


def test_contexts_with_mostly_unknown_forms(spark):
    # made-up numbers: "reach me" comes before phone numbers, most without country code; "see also" before anything
    rows = [(i, f"You can reach me +1 555 010 {1000 + i} today, see also +1 555 020 {1000 + i} there.") for i in range(6)]
    rows += [(100 + i, f"Please reach me 555-01{10 + i} soon, see also 2024-01-{10 + i} there.") for i in range(20)]
    rows += [(200, "Please reach me AB12345 soon.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert all(got[100 + i] == [(16, 3, 24, "phone")] for i in range(20)) and got[200] == []


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.selectExpr("*", "1 word", "2 _spans", "3 row_id")
    assert sorted(map(str, mask_personal_data(docs).collect())) == sorted(map(str, docs.collect()))
    assert find_personal_data(docs.limit(0)).count() == 0


def test_sample_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    want = {r.doc_id: plain_spans(r.text) for r in read_table(spark, folder, "documents").collect()}
    got = document_personal_data(spark, folder).collect()
    assert {r.doc_id: r.spans for r in got} == want
    assert all(r.n_email + r.n_ip + r.n_card + r.n_phone == len([s for s in want[r.doc_id].split(",") if s]) for r in got)
