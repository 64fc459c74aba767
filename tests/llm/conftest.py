import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, kept int"


def prose(seed: int, n: int) -> str:
    """Made-up words for the tests, a line break now and then."""
    draw = random.Random(seed)
    return " ".join(draw.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(draw.randrange(40)) + "\n" * (draw.random() < 0.1) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, shared passages, nulls, empty and very long texts; ``kept`` clashes with a result column."""
    base, shared = prose(1, 200), prose(2, 40)
    lines = "line one of three\nline two of three\nline three of three"
    texts = [
        base, base, base + " more words here", base.upper(), None, "", " \n\t ", "one", "one", "one two",
        prose(3, 60) + " " + shared + " " + prose(4, 60), shared + " " + prose(5, 80), prose(6, 50) + " " + shared,
        prose(7, 30_000), prose(8, 5) * 40, f"head\n{lines}\ntail", f"{lines}\n{lines}\nend", "été ▁ naïve   日本語 " * 9,
        "a\x00b c" * 30, "x" * 5000, "\n" * 50,
    ]
    return spark.createDataFrame([(i * 3, t, None, 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
