import pytest


@pytest.fixture
def table(spark):
    """Builds a DataFrame from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
