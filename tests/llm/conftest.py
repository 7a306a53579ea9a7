"""Small document tables, made up for these tests, with the odd rows that real corpora hold."""

from __future__ import annotations

import random

import pytest

PIECES = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "é", "ß", "ñ"]


def sentence(rng: random.Random, n: int = 9) -> str:
    words = ["".join(rng.choices(PIECES, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def prose(seed: int, n: int = 12) -> str:
    rng = random.Random(seed)
    return "\n".join(sentence(rng, rng.randint(5, 14)) for _ in range(n))


def texts() -> list[str | None]:
    base = [prose(i) for i in range(12)]
    edited = base[0].replace(base[0].split()[30], "changed", 1)
    return [*base, base[0], base[0].replace(" ", "  "), base[0].replace("\n", " \t\n"), edited, None, "", "   \n\t", "a",
            "A b", "a b c", "x" * 5000, prose(99, 900), "one two three four five six seven eight " * 9,
            "café   naïve word \x1c x \U0001f600 's 're '", "1234 !!! ###", "Don't  stop   \n\n  now "]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, source, kept, hash): a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, t, None if i % 7 == 3 else f"host{i % 2}", "extra", -i) for i, t in enumerate(texts())]
    return [*rows, rows[1], (None, prose(5), "host1", None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, "doc_id long, text string, source string, kept string, hash long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
