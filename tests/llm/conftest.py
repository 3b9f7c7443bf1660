import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Rows as a table of several partitions."""

    def make(rows, schema, parts=3):
        return spark.createDataFrame(rows, schema).repartition(parts)

    return make
