import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Build a small documents table: texts by id, with a column that clashes in name."""
    def build(texts: dict[int, str | None]):
        rows = [(i, t, "en", "made-up.example", None) for i, t in texts.items()]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")
    return build


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
