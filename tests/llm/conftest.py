"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def made_up_rows() -> list[tuple]:
    """Plain texts, copies, near copies, a shared passage, nulls, empty and repeated rows."""
    rng = random.Random(5)
    passage = sentence(rng, 30)
    texts = [sentence(rng, rng.randint(1, 120)) + rng.choice(["", ".", "\n"]) for _ in range(60)]
    texts += [f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}" for _ in range(8)]
    long = sentence(rng, 9000)
    texts += [long, long[:-3] + "é.", long, texts[3], texts[3], None, "", " \n", "é", "漢字 とかな", "12 34"]
    rows = [(i, t, "xx", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[7], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
