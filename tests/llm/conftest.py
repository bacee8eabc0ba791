"""Rows that every corpus operator must take, and the module path of Python workers."""

from __future__ import annotations

import os
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "text STRING, doc_id BIGINT, source STRING, lang STRING, size STRING, key STRING, n STRING"

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree in the dark wood "


@pytest.fixture(autouse=True, scope="session")
def workers_import_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Made-up texts: null, empty, blanks only, very long, repeated, near copies, other scripts."""
    words = PROSE.split()
    found = {i: " ".join(words[i % 7:] + [f"w{i}x{k}" for k in range(i * 5)]) + "\nline\nline\n" for i in range(20)}
    found |= {100: None, 101: "", 102: " \n\t ", 103: PROSE * 900, 104: PROSE * 900, 105: "one two", 106: "ONE two",
              107: "日本語 テキスト 😀 é\u00a0x", 108: "1234 5678", 109: found[19] + " more words", 110: "a\x1fb c\u2028d"}
    return found


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with further columns named like those that operators make."""
    rows = [(t, i, None if i % 5 == 0 else f"s{i % 3}", "en", "x", "y", "z") for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
