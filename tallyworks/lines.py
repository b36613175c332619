"""Base queries over ledger lines, shared by reports, matching and audits.

Lines are joined to documents with an equi-join and no join hint, because both sides grow with the
ledger. Spark broadcasts the documents only after checking their size, and otherwise splits any
partition skewed by a document with a very large number of lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.periods import period_year
from tallyworks.model import Model


def join_documents(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Inner-join lines to their documents, dropping lines with no matching document."""
    return lines.join(documents.withColumnRenamed("id", "document_id"), "document_id")


def lines_with_document(model: Model) -> DataFrame:
    """Return lines that have a document, with the document columns and ``period_year``."""
    if not model.booked_lines:
        return join_documents(model.history, model.document).withColumn(
            "period_year", period_year()
        )
    headers = model.document.withColumnRenamed("id", "document_id").drop("period_id")
    return model.booked_lines().join(headers, "document_id", "left")


def lines_with_period(model: Model) -> DataFrame:
    """Return lines that have a document, with ``period_id`` and ``period_year``.

    A stored model provides these without a join.
    """
    if model.booked_lines:
        return model.booked_lines()
    return lines_with_document(
        model.replace(document=model.document.select("id", "period_id"))
    )


def lines_with_net(history: DataFrame) -> DataFrame:
    """Return lines with non-null debit and credit, adding ``net`` (debit minus credit)."""
    valid_lines = history.filter("debit IS NOT NULL AND credit IS NOT NULL")
    return valid_lines.selectExpr("*", "debit - credit AS net")


def lines_with_abs_amount(history: DataFrame) -> DataFrame:
    """Return general-ledger lines with a non-zero net, adding its absolute value as ``amount``."""
    lines = lines_with_net(history).filter("account_id IS NOT NULL AND net != 0")
    return lines.withColumn("amount", F.abs("net"))


def booked_documents(model: Model) -> DataFrame:
    """Return documents with a non-null period."""
    return model.document.filter("period_id IS NOT NULL")


def postings(model: Model, with_headers: bool = False) -> DataFrame:
    """Return general-ledger and sub-ledger lines with non-null amounts and document period.

    The result includes ``period_year``. ``with_headers`` adds the remaining document columns.
    """
    lines = lines_with_document(model) if with_headers else lines_with_period(model)
    return lines_with_net(lines).filter("period_id IS NOT NULL")


def account_postings(model: Model, with_headers: bool = False) -> DataFrame:
    """Return general-ledger postings."""
    return postings(model, with_headers).filter("account_id IS NOT NULL")


def party_lines(history: DataFrame) -> DataFrame:
    """Return sub-ledger lines, which are posted to a party rather than an account."""
    return history.filter("account_id IS NULL AND party_id IS NOT NULL")


def party_items(history: DataFrame) -> DataFrame:
    """Return sub-ledger lines with non-null amounts: invoices, credit notes and payments."""
    return lines_with_net(party_lines(history))


def dated_documents(model: Model) -> DataFrame:
    """Return documents with a non-null date."""
    return model.document.filter("dt IS NOT NULL")


def dated_items(model: Model) -> DataFrame:
    """Return party items whose document has a date, with the document columns."""
    return join_documents(party_items(model.history), dated_documents(model))


def booked_periods(model: Model) -> DataFrame:
    """Return the distinct periods that have a document. Missing months are not filled in."""
    return booked_documents(model).select("period_id").distinct()
