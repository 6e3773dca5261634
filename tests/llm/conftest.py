import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a small documents table from (doc_id, text) pairs, with an extra column whose name clashes."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    return make
