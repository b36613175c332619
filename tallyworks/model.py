"""Tables and schemas of the vendor-independent ledger model."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "journal": _build_schema(id=StringType(), name=StringType(), category=StringType()),
    "account": _build_schema(
        id=StringType(),
        header=BooleanType(),
        level=ShortType(),
        name=StringType(),
        category=StringType(),
    ),
    "party": _build_schema(
        id=StringType(),
        name=StringType(),
        customer=BooleanType(),
        supplier=BooleanType(),
        category=StringType(),
    ),
    "document": _build_schema(
        id=LongType(),
        period_id=IntegerType(),
        journal_id=StringType(),
        number=IntegerType(),
        dt=DateType(),
        duedt=DateType(),
        description=StringType(),
    ),
    "history": _build_schema(
        id=LongType(),
        document_id=LongType(),
        account_id=StringType(),
        party_id=StringType(),
        comment=StringType(),
        debit=DecimalType(15, 2),
        credit=DecimalType(15, 2),
        tallied=BooleanType(),
        tally_number=IntegerType(),
    ),
    "kpi": _build_schema(id=StringType(), name=StringType(), unit=StringType()),
    "kpidata": _build_schema(
        id=LongType(),
        kpi_id=StringType(),
        period_id=IntegerType(),
        value=DecimalType(15, 4),
    ),
}

# Tables loaded from the source accounting system; the KPI tables are derived from them.
BOOK_TABLES = ("journal", "account", "party", "document", "history")
KPI_TABLES = ("kpi", "kpidata")


def conform(df: DataFrame, table_name: str, *extra_cols: str) -> DataFrame:
    """Cast ``df`` to a table's schema, with null for missing columns, and append ``extra_cols``."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS[table_name]
        ),
        *extra_cols,
    )


class Model:
    """One firm's ledger tables. Tables are loaded lazily, so a job needs only those it reads.

    If storage records each line's period, ``booked_lines`` loads the lines that have a document,
    with ``period_id`` and ``period_year``, and ``loose_lines`` loads the lines without one.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        booked_lines: Callable[[], DataFrame] | None = None,
        loose_lines: Callable[[], DataFrame] | None = None,
    ):
        self.table = cache(load_table)
        self.booked_lines = booked_lines and cache(booked_lines)
        self.loose_lines = loose_lines and cache(loose_lines)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Model:
        """Create a model from DataFrames that already match its schemas and have unique ids."""
        return cls(dict(tables).__getitem__)

    def replace(self, **tables: DataFrame) -> Model:
        """Return a new model with the given tables added or replaced."""
        return Model(
            lambda name: tables[name] if name in tables else self.table(name),
            None if tables.keys() & {"document", "history"} else self.booked_lines,
        )

    def with_lines(self, transform: Callable[[DataFrame], DataFrame]) -> Model:
        """Return a new model in which ``transform`` filters or adds columns to the ledger lines."""
        booked_lines = self.booked_lines and (lambda: transform(self.booked_lines()))
        return Model(
            lambda name: (
                transform(self.history) if name == "history" else self.table(name)
            ),
            booked_lines,
        )

    @property
    def journal(self) -> DataFrame:
        """The journals that documents are posted to."""
        return self.table("journal")

    @property
    def account(self) -> DataFrame:
        """The chart of accounts. An account's ancestors are those whose id is a prefix of its id."""
        return self.table("account")

    @property
    def party(self) -> DataFrame:
        """Customers and suppliers."""
        return self.table("party")

    @property
    def document(self) -> DataFrame:
        """Invoices, statements and other entries, each booked in one period (YYYYMM)."""
        return self.table("document")

    @property
    def history(self) -> DataFrame:
        """General ledger and subledger lines. Only general ledger lines have an account."""
        return self.table("history")

    @property
    def kpi(self) -> DataFrame:
        """The catalogue of KPIs."""
        return self.table("kpi")

    @property
    def kpidata(self) -> DataFrame:
        """One value per KPI and period."""
        return self.table("kpidata")
