"""Small documents made up for the tests: copies, near copies, shared passages, and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, chosen int"


@pytest.fixture(scope="session")
def rows():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgéß", k=draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = prose(40)
    texts = [f"{prose(60)}.\n{prose(30)}." for _ in range(30)]
    for i in range(6):
        words = texts[i].split(" ")
        words[10 + i] = "changed"
        texts += [texts[i], " ".join(words)]
    texts += [f"{prose(25)} {passage}\n{prose(25)}" for _ in range(5)]
    texts += [None, "", " \n\t ", "one", "One", "two words", "x " * 3000, prose(9000), "| a | b | c | d |\n" + prose(12), passage]
    found = [(i, t, "en", ["a", "b", None, "c"][i % 4], len(t or ""), "r", 1) for i, t in enumerate(texts)]
    return [*found, found[3], found[3]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
