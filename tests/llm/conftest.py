"""Small documents with everything that real tables hold: nulls, empty and repeated rows, clashing column names."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, n_words int, size long, seed int"


def invented_text(seed: int, n_words: int) -> str:
    """Words made up for the test, a full stop every ninth."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu la me ni po ru sa te vi".split()
    found = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(found))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    base = [invented_text(k, 60 + k) for k in range(30)]
    near = [b.replace(b.split()[20], "zzz", 1) for b in base[:5]]
    junk = ["ONE!! TWO!! THREE!! " * 20, "a$$$ bee### cee%%% " * 20]
    return [*base, *near, base[0], base[0], *junk, None, "", " \n\t", "two words", invented_text(99, 9000), "x" * 40_000]


@pytest.fixture(scope="session")
def documents(spark, texts):
    sources = ["a", "b", None, "c"]
    rows = [(k, t, "en", sources[k % 4], None, "r", 1, 2, 3) for k, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
