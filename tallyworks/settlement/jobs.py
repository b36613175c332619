"""Settlement jobs that read the book tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.settlement import matching, splits, tallies
from tallyworks.sources.books import read_books


def days_to_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days from invoice to final payment and the number of late settlements per party."""
    return tallies.days_to_settle(read_books(spark, folder))


def tally_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find tallies whose ``tallied`` flags are inconsistent with their residual balance."""
    return tallies.tally_exceptions(read_books(spark, folder).history)


def settlement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by tallies into connected components to be reviewed together."""
    return tallies.settlement_clusters(read_books(spark, folder).history)


def match_open_items(spark: SparkSession, folder: str) -> DataFrame:
    """Propose tallies between a party's open debits and credits of equal amount."""
    return matching.match_open_items(read_books(spark, folder))


def allocate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each party's credits to its debits in FIFO order."""
    return matching.allocate_payments(read_books(spark, folder))


def match_split_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Propose tallies for batch payments and instalments, with one row per component item."""
    return splits.match_split_payments(read_books(spark, folder))
