from __future__ import annotations

import random
from textwrap import fill, wrap

from schedina.llm.inputs import read_table
from schedina.llm.licences import NOTICES, best_matches, find_licences, ordered_notices, passages, words_of


def test_filters_lose_no_match():
    rnd = random.Random(3)
    vocabulary = sorted({w for _, t in NOTICES for w in words_of(t)}) + ["other", "words"]
    notices = ordered_notices({w: rnd.randint(0, 9) for w in vocabulary}, NOTICES, 0.8)
    for _ in range(5000):
        line = set(words_of(rnd.choice(NOTICES)[1])) | set(rnd.sample(vocabulary, 4))
        line -= set(rnd.sample(sorted(line), rnd.randint(0, 5)))
        want = {}
        for n in notices:
            share = len(line & set(n.words)) / len(n.words)
            if share >= 0.8:
                want[n.label] = max(share, want.get(n.label, 0))
        assert best_matches(line, notices) == want


def test_passages_are_the_fullest_runs():
    rnd = random.Random(5)
    for _ in range(2000):
        (notice,) = ordered_notices({}, [("x", "a b c d e a")], rnd.choice([0.6, 0.8, 1.0]))
        words = [rnd.choice("abcdeuvwxyz") for _ in range(rnd.randint(0, 40))]
        runs = [set(words[i : i + notice.reach]) & set(notice.words) for i in range(len(words))]
        most = max(map(len, runs), default=0)
        got = [len(p & set(notice.words)) for p in passages(words, notice)]
        assert max(got, default=0) == (most if most >= notice.needed else 0)


def test_notices_wrapped_over_lines(spark):
    # the usual headers of source files, wrapped and commented in several ways
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version."
    headers = {
        "bsd": "Copyright (c) 2020, Someone. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "lgpl": gnu.format("Lesser "),
        "gpl": gnu.format(""),
    }
    cases = [(label, mark + f"\n{mark}".join(wrap(text, width))) for label, text in headers.items() for width in (24, 50, 72, 999) for mark in ("", " * ", "# ")]
    cases.append(("gpl,lgpl", f"{fill(headers['gpl'], 60)}\n\n{fill(headers['lgpl'], 60)}"))
    cases.append(("", "Redistribution and use in source\n" + "other words\n" * 20 + "binary forms, with or without modification, are permitted"))
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in find_licences(rows).collect()}
    assert [got[i] for i in range(len(cases))] == [label for label, _ in cases]


def test_phrases_notices_and_odd_rows(spark, odd_docs):
    texts = {
        100: "GNU\nGeneral-Public   LICENSE and the Apache License, apache license.",
        101: "Text before.\nLicensed under CC BY-NC 4.0.\nmit license",
        102: "Redistribution and use in source and binary forms, with or without modification, permitted",
        103: "mit der Apache",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in find_licences(rows.unionByName(odd_docs.select("doc_id", "text"))).collect()}
    assert got[100][1:6] == (10, 3, 0, 8, "apache,gpl")
    assert got[101][1:7] == (11, 2, 4, 9, "cc-by,mit", "cc-by,cc-by-nc,mit") and got[101].score == 1.0
    assert (got[102].n_base, got[102].first_word, got[102].base_labels, got[102].labels) == (0, None, "", "bsd")
    assert got[103].labels == "" and got[103].score == 0
    assert got[0][1:] == (0, 0, None, None, "", "", 0.0)
    everything = find_licences(odd_docs)
    assert everything.count() == odd_docs.count() and find_licences(odd_docs.limit(0)).count() == 0


def test_sample_notices_are_found(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    labels = {r.doc_id: r.labels for r in find_licences(docs).collect()}
    for r in docs.collect():
        if "Released under the MIT License." in r.text:
            assert "mit" in labels[r.doc_id].split(",")
        if "icense" not in r.text:
            assert labels[r.doc_id] == "" or " BY" in r.text
