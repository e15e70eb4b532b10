import pytest

DOCS = "doc_id long, text string, label string, id string, key int"


@pytest.fixture
def docs(spark):
    """Documents from (id, text) pairs, with other columns whose names the operators use inside."""
    def make(rows, parts=3):
        return spark.createDataFrame([(i, t, None, "x", 7) for i, t in rows], DOCS).repartition(parts)
    return make
