import pytest
from pyspark.sql import types as T


@pytest.fixture
def make(spark):
    """Build a DataFrame from rows and a DDL schema."""
    return lambda rows, ddl: spark.createDataFrame(rows, T.StructType.fromDDL(ddl))
