"""Made-up documents with the odd rows every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, kept string"


def rows_of(texts) -> list[tuple]:
    """Document rows with ids from 1 on; the last columns clash with names that operators use themselves."""
    return [(k, text, "en", f"src{k % 3}", len(text or ""), "own", 0.5, "own") for k, text in enumerate(texts, 1)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, an empty text, a very long one, repeated rows and texts that tie."""
    prose = "the quick brown fox jumps over the lazy dog and runs to the far side of the quiet field near the old mill"
    rows = rows_of([prose, prose, "", None, "word", " \t\n ", "naïve façade ünïcode 漢字 text", f"{prose}\n" * 2000,
                    f"{prose} today", "x" * 100_000])
    return spark.createDataFrame([*rows, rows[0], rows[0], (None,) * 8, (None, prose, None, None, None, None, None, None)],
                                 SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
