"""Small documents, made up for the tests, with the odd rows that every operator must take."""

import os
import random

import pytest

#: Python workers import the library by this path.
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row long, key string"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("bdfglmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    long = sentence(1, 3000)
    base = sentence(2, 200)
    texts = [long, long.upper(), base, base, base.replace(" ", "\t", 1), base + " end", "start " + base, None, None, "", " \n ",
             "one", "One", "ÉTÉ à Paris", "été à paris", "a  b \n c", sentence(3, 60) + " " + base[:600], "<|endoftext|> x ▁ y",
             *(sentence(i, 80) for i in range(10, 40))]
    out = [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "clash", 7, "clash") for i, t in enumerate(texts)]
    return [*out, out[2], out[12], (None, base, None, None, None, None, None, None), (3, "same id, other text", None, None, 0, "", 0, "")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
