import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, id string, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (id, text) pairs, with columns whose names the operators use too."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, None, None, "k", "i", "s") for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def words():
    """Seeded made-up prose of n words."""
    import random

    def build(n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))

    return build
