"""Small document tables with odd rows; all texts, names and secrets are made up for the tests."""

import os

import pytest

PROSE = (
    "The harbour office opens at nine and closes when the last boat is in. Visitors ask for maps, "
    "tide tables and the way to the old lighthouse, which stands on the far side of the bay."
)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, counts string, ids string, at string"


@pytest.fixture(scope="session")
def make(spark):
    """Documents from ``(doc_id, text, source)``; further columns have names that the code uses."""

    def build(rows):
        full = [(i, text, "en", source, None, "x", "x", "x", "x") for i, text, source in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_docs(make):
    long = " ".join(f"{PROSE} {i}" for i in range(400))
    return make(
        [
            (1, PROSE, "a"), (2, PROSE, "a"), (2, PROSE, "a"), (3, None, "b"), (4, "", None), (5, long, "b"),
            (None, "no key here, only a text of twelve words in a row", "c"), (6, " \n\t ", "a"), (7, "é 😀 \u0000 x", "c"),
        ]
    )


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
