import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A maker of document tables: rows of (doc_id, text, source), with columns whose names operators use inside."""
    def make(*rows):
        return spark.createDataFrame([(*row, *["src"] * (3 - len(row)), -1, "x") for row in rows],
                                     "doc_id long, text string, source string, size int, words string")
    return make
