"""Small corpora for the operator tests; every text in them is made up."""

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the operators use for results of their own, to test that clashes do no harm.
CLASHING = "size long, shard int, score double, target double, repeats int, hits string, component string, label string, " \
           "_id int, _print int, passes int, spans int, until int, filler int, document string, row int, print string"
ODD_TEXTS = [None, "", " \n\t ", "###", "a", "Ünïcödé ñandú 日本語", "same text here", "same text here", "x " * 30000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, empty and long texts, ties, repeated rows, and columns with clashing names."""
    rows = [(i, t, None if i % 2 else "en", f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in
            enumerate(ODD_TEXTS)]
    rows += [rows[6], rows[6], (None, "no id at all", None, None, None), (None, None, None, None, None)]
    extra = (1, 2, 0.5, 1.5, 3, "h", "c", "l", 1, 2, 3, 4, 5, 6, "d", 7, "p")
    return spark.createDataFrame([(*r, *extra) for r in rows], f"{DOCUMENT}, {CLASHING}")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture
def save(tmp_path):
    """Write tables as a job's folder and return its path."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


@pytest.fixture(scope="session")
def prose():
    """Makes sentences of invented words from a list of syllables."""

    def make(rng: random.Random, syllables: str, words: int) -> str:
        parts = syllables.split()
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."

    return make
