from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from schedina.llm.filter_audit import COUNTS, audit_filters, document_filter_audit
from schedina.llm.inputs import read_table


def plain_audit(docs: list, labels: list) -> dict:
    """Every document through every order of the filters, one by one."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    out, shapley = Counter(), Counter()
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and i > least[text],
        }
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                at = (part or "", order, step)
                out[at, "unique_fails"] += fails[f] and sum(fails.values()) == 1
                out[at, "redundant"] += fails[f] and gone
                if fails[f] and not gone:
                    gone = True
                    out[at, "removed"] += 1
                    out[at, "good_lost"] += i in good
                    out[at, "toxic_lost"] += i in toxic
                    shapley[part or "", f] += 1
                out[at, "kept"] += not gone
    keys = {(part or "", order, step) for _, _, part in docs for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}
    return {k: tuple(shapley[k[0], k[1][k[2] - 1]] if c == "shapley" else out[k, c] for c in COUNTS) for k in keys}


def audited(rows) -> dict:
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_sample_documents_equal_a_run_of_every_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text, r.lang) for r in read_table(spark, folder, "documents").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in read_table(spark, folder, "labels").collect()]
    assert audited(document_filter_audit(spark, folder).collect()) == plain_audit(docs, labels)


def test_odd_rows(spark, odd_docs):
    rnd = random.Random(6)
    # made-up texts around every limit
    texts = [" ".join(rnd.choice(["a", "B", "c", f"w{k}", "#"] if rnd.random() < 0.1 else [f"w{k}"]) for k in range(n)) for n in (99, 100, 101, 130) for _ in range(6)]
    rows = [(100 + i, t, rnd.choice([None, "", "x"])) for i, t in enumerate(texts * 2)] + [(r.doc_id, r.text, "y") for r in odd_docs.collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 part", "2 words", "3 failed", "4 digest")
    labels = [(100, 1, None), (101, None, 1), (102, 1, 1), (102, 0, 0), (None, 1, 1), (130, 1, 0)]
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert audited(audit_filters(docs, marked).collect()) == plain_audit(rows, labels)
    assert audit_filters(docs.limit(0), marked).count() == 0
    assert audit_filters(docs, marked.limit(0)).count() == 3 * 600
