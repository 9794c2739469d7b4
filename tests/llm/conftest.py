"""A small table of made-up documents with odd rows, read from files."""

from __future__ import annotations

import random
import uuid

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, _row string, _text string, key string, n string"


def article(rng: random.Random, n: int) -> str:
    """``n`` made-up words."""
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def _texts() -> list[str | None]:
    rng = random.Random(5)
    passage = article(rng, 120)
    long = article(rng, 60)
    words = long.split()
    near = [" ".join([*words[:-k], *(["changed"] * k)]) for k in (1, 3, 5, 6, 7, 12)]
    copies = [article(rng, 40)] * 4
    return [None, "", " \n\t ", "one", "two words", "One Two three FOUR five", "one two three four five", None, "",
            long, long.upper(), *near, *copies,
            *(f"{article(rng, rng.randrange(150))} {passage}\n{article(rng, 30)}" for _ in range(5)),
            passage + passage, "é" * 700, "x" * 1203, "日本語 text \x1c \x85 <|endoftext|>", article(rng, 30_000),
            *(f"All rights reserved\n{article(rng, 20)}\n# * $\nAll rights reserved" for _ in range(6)),
            # Made-up credentials.
            'Password = "abcd1234XYZ" and API_KEY:short', "AKIA" + "Q7" * 8 + " " + "0123456789abcdef" * 3,
            "token=" + "deadbeef" * 5 + " secret: 'a.b-c_d=e/f'",
            # Short texts that differ by one word at an end.
            "red ox ran up the hill at dawn", "red ox ran up the hill at dawn today",
            "big red ox ran up the hill at dawn"]


@pytest.fixture(scope="session")
def save(spark, scratch):
    """Writes rows of documents to files and reads them back."""
    def write(rows):
        path = f"{scratch}/documents-{uuid.uuid4().hex}"
        spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return write


@pytest.fixture(scope="session")
def rows():
    found = [(3 * i + 1, text, ("en", "de", None)[i % 3], ("web", "books", None)[i % 3], "r", "t", "k", "n")
             for i, text in enumerate(_texts())]
    return found + [found[9]]  # one row twice


@pytest.fixture(scope="session")
def docs(save, rows):
    return save(rows)


@pytest.fixture(scope="session")
def hollow(save):
    """A table without rows, and one with rows of nulls alone."""
    return save([]), save([(None,) * 8] * 2)
