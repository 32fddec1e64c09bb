"""Small tables for the text operators."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

#: Texts made up for the tests: empty, missing, repeated, very long, unsplit, with odd characters.
ODD_TEXTS = [
    None, "", " \t\n ", "one", "one two three", "one two three", "The same five words here", "the  SAME five\nwords here",
    "naïve 漢字 text ‒ with\x0bodd\x1cwhite\xa0space and <|endoftext|> inside", "x" * 40_000, "ab" * 9_000 + " end",
    "word " * 20_000, "# * $ % & | < >\n\nline\nline\n line\n", "don't  stop   here\n\n\n  now" * 50,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and repeated ids, and columns whose names clash with those of results."""
    rows = [(None if i == 3 else i // 2 * 2 if i > 10 else i, t, "row", i, 0.5, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, part int, score double, read string").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
