import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory for document DataFrames with extra columns that collide with the operators' column names."""
    extra_columns = {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    return lambda rows: table(DOCUMENT_SCHEMA, rows).withColumns(extra_columns)
