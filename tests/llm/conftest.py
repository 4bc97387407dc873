"""Rows for the corpus operators, with the odd cases every operator has to bear."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, found string, _hash long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts to a documents table with clashing extra columns."""
    def build(texts, ids=None, sources=None):
        ids = ids or range(len(texts))
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, "en", s, None if t is None else len(t), "extra", 7) for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, repeats, odd blanks, non-ASCII letters, a long text and ties."""
    return [None, "", " \n\t ", "one", "one", "Two words", "a b c a b c a b c", "é ü x \x1c y z",
            "line one here\nline one here\n\nline one here", "# * $ % & | < >", "x" * 5000, "word \U0001d518 end ",
            " ".join(f"w{i % 97}" for i in range(30000)), "  lead  and   trail  ", "TAB\tand\r\nreturn \n next"]
