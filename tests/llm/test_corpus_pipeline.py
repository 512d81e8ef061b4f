from __future__ import annotations

from collections import Counter

import corpus_pipeline
from schedina.llm.inputs import read_table


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents").cache()
    known, distinct, masked, mixed, last = (dict(corpus_pipeline.STAGES)[n] for n, _ in corpus_pipeline.STAGES)
    kept = known(spark, docs, folder)
    assert kept.schema == docs.schema and kept.count() == docs.where(r"text rlike '\\p{L}'").count()
    one_each = distinct(spark, docs, folder)
    assert one_each.schema == docs.schema and 0.7 * docs.count() < one_each.count() < docs.count()
    clean = {r.doc_id: r.text for r in masked(spark, docs, folder).collect()}
    assert not any("@mail" in t for t in clean.values())
    assert all(clean[r.doc_id] == r.text for r in docs.where("not text rlike '[0-9@]'").collect())
    taken = mixed(spark, docs, folder)
    assert taken.columns == docs.columns and max(Counter(r.doc_id for r in taken.collect()).values()) == 2
    text = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == text[r.doc_id] and r.ids for r in last(spark, docs, folder).collect())


def test_whole_run(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "ids", "text"] and result.count() > 100


def test_odd_rows_pass_all_stages(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "'x' lang", "cast(null as string) source", "n_tokens n_chars", "1 extra")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, "")
            assert table.count() >= 0 and "extra" in table.columns
