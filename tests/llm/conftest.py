import pytest


@pytest.fixture
def table(spark):
    """Documents made up for the tests, with an extra column whose name an operator uses itself."""

    def make(texts):
        return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, id string")

    return make
