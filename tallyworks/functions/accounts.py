"""Account class expressions, display labels and standard class prefixes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substring

Prefixes = tuple[str, ...]

CLASS_LEVELS = (1, 2, 3)

# Classes of the Belgian and Luxembourg standard charts of accounts. These are defaults: each job
# that filters accounts by class takes its prefixes as an argument.
BALANCE_SHEET = ("1", "2", "3", "4", "5")
FINANCING = ("1", "42", "43")
INVESTMENTS = ("2", "51")
RECEIVABLES = ("40",)
PAYABLES = ("44",)
CONTROL_ACCOUNTS = ("400", "440")
SHORT_TERM_DEBTS = ("43", "44", "45")
CASH = ("55", "57")
QUICK_ASSETS = ("40", "51", "55", "57")
COSTS = ("6",)
GOODS = ("60",)
PURCHASES = ("60", "61")
REVENUES = ("7",)
SALES = ("70",)


def in_classes(prefixes: Prefixes) -> Column:
    """Check whether ``account_id`` starts with any prefix. Supports Parquet predicate pushdown."""
    account_id = col("account_id")
    return reduce(
        or_, (account_id.startswith(prefix) for prefix in prefixes), lit(False)
    )


def account_class(level: int) -> Column:
    """Return the first ``level`` characters of ``account_id``, or the whole id if it is shorter."""
    return substring("account_id", 1, level)


def display_label(id_column: str, name_column: str) -> Column:
    """Return ``<id> - <name>``, or null if either part is null."""
    return concat(id_column, lit(" - "), name_column)
