import pytest
from pyspark.sql import DataFrame

from tallyworks.llm.encoding import tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import make_df


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    records = [
        (doc_id, text, None, source, None) for doc_id, text, source in EDGE_CASE_ROWS
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, records))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def corpus(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return tokenizer_path()
