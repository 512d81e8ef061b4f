from __future__ import annotations

import pytest

#: Made-up texts with what tends to break text jobs: nothing, blanks, other scripts, special strings, long runs
ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces ",
    "line\nbreaks\r\n\n\tand tabs",
    "no\xa0break　wide em   line",
    "naïve café – 東京 🎈👩‍👩‍👧",
    "ends <|endoftext|> here<|endoftext|>",
    "</s><s> <unk>",
    "x" * 3000,
    "- " * 700 + "=" * 500,
    "it's we'll they'd 'S 12345 3.14",
    "\x00\x01 control",
]


@pytest.fixture()
def odd_docs(spark):
    """Documents with odd texts, repeated rows and ids, null ids, and extra columns named like results."""
    rows = [(i, text, None, "x") for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, "a", None, "x"), (3, "another", None, "x"), (None, "no id", None, "x"), (None, None, None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, ids string").repartition(3)
