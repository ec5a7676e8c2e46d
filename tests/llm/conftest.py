import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from rows of (doc_id, text, lang, source)."""
    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return build
