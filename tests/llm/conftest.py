import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, rank int"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with columns that also occur in results."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made", len(t or ""), 0.0, 1) for i, t in rows], DOCUMENTS)

    return build
