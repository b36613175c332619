"""Read books from a stored model or from Parquet tables exported by another system."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.model import SCHEMAS, Model
from tallyworks.sources.layout import load_model
from tallyworks.sources.store import TableStore

BOOK_FILES = {
    "journal": "book_journals",
    "account": "book_accounts",
    "party": "book_parties",
    "document": "book_documents",
    "history": "book_history",
}


def read_books(spark: SparkSession, folder: str) -> Model:
    """Read the model in ``folder``, falling back to its book tables without schema validation."""
    return read_books_from_store(TableStore(spark, folder))


def read_books_from_store(store: TableStore) -> Model:
    """Like :func:`read_books`, but take an open ``TableStore``, which need not hold a model."""
    if "history" in store:
        return load_model(store)
    spark, folder = store.spark, store.root
    return Model(
        lambda table: spark.read.schema(SCHEMAS[table]).parquet(
            _table_path(folder, table)
        )
    )


def read_raw_books(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the book tables with inferred schemas so that their columns can be validated."""
    return {
        table: spark.read.parquet(_table_path(folder, table)) for table in BOOK_FILES
    }


def _table_path(folder: str, table: str) -> str:
    return f"{folder}/{BOOK_FILES[table]}.parquet"
