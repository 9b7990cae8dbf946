import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Names that operators use inside, as columns that a table might have itself.
CLASHING = ("row", "size", "order", "page", "a", "band", "score", "target")


@pytest.fixture(scope="session")
def make_documents(spark):
    def make(texts, sources=None, extra=False):
        """texts: id -> text. With `extra`, columns whose names the operators use too."""
        rows = [(i, t, "en", (sources or {}).get(i), None) for i, t in texts.items()]
        df = spark.createDataFrame(rows, SCHEMA)
        if extra:
            from pyspark.sql import functions as F

            df = df.withColumns({c: F.lit("x") for c in CLASHING})
        return df

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences: `n` words drawn from 3,000, the same for the same seed."""
    import random

    def make(n, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choice("aeioubcdlmnrst") for _ in range(r.randint(2, 9))) for _ in range(n))

    return make
