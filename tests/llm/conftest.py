import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Builds a table of documents from texts; ids count from 0, and one more column has a clashing name."""
    def build(texts: list[str | None], ids: list[int | None] | None = None, lang: str | None = None) -> DataFrame:
        rows = [(i, t, lang, None, None, "own") for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return build


@pytest.fixture(scope="session")
def word_maker():
    """Invented words that repeat now and then."""
    def make(rng, n: int, vocabulary: int = 3000) -> list[str]:
        return [f"w{x}x" for x in rng.integers(0, vocabulary, n)]
    return make
