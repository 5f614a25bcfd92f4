"""Small tables made up for the tests of the corpus operators."""

import random

SCHEMA = "doc_id bigint, text string, n_words string, spans string, score string, findings string"


def documents(spark, texts):
    """Documents 0, 1, ... with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


def odd_texts(seed: int = 1) -> list:
    """NULL, empty and blank texts, repeats, a very long word, non-ASCII text."""
    rng = random.Random(seed)
    base = [sentence(rng, 60) for _ in range(6)]
    return [
        None, "", " \n\t ", "word", "é è ü ñ 漢字 🙂", *base, base[0], base[0], base[1] + " " + sentence(rng, 5),
        "x" * 5000, "Tail. " * 400, base[2] + "\n" + base[3] + "\n" + base[2], "0123456789" * 30,
    ]
