"""Left joins that add names and categories from the master tables. Unmatched rows get nulls.

None of these joins uses a broadcast hint. The journal and account tables are nearly always small,
so Spark auto-broadcasts them based on their size; the party table grows with the business.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyworks.functions.accounts import CLASS_LEVELS, account_class, display_label

ACCOUNT_COLUMNS = [
    "account_id",
    "account_name",
    "account_label",
    "account_category",
    *(
        f"account_class{level}{suffix}"
        for level in CLASS_LEVELS
        for suffix in ("", "_name", "_label")
    ),
]
PARTY_COLUMNS = [
    "party_id",
    "party_name",
    "party_label",
    "party_category",
    "party_customer",
    "party_supplier",
]


def with_journal(df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Add ``journal_name`` and ``journal_category``."""
    return df.join(
        _select_with_prefix(journal_df, "journal", "name", "category"),
        "journal_id",
        "left",
    )


def with_party(df: DataFrame, party_df: DataFrame) -> DataFrame:
    """Add the remaining ``PARTY_COLUMNS`` by joining on ``party_id``."""
    party_lookup = _select_with_prefix(
        party_df, "party", "name", "category", "customer", "supplier"
    )
    joined = df.join(party_lookup, "party_id", "left")
    return joined.withColumn("party_label", display_label("party_id", "party_name"))


def with_account(df: DataFrame, account_df: DataFrame) -> DataFrame:
    """Add the remaining ``ACCOUNT_COLUMNS`` by joining on ``account_id``.

    Each class takes the name of the account with the same id, even if that account is not a
    heading. Class ids are derived from the row's ``account_id``, so they are also populated for
    accounts missing from the chart of accounts.
    """
    df = df.join(
        _select_with_prefix(account_df, "account", "name", "category"),
        "account_id",
        "left",
    )
    df = df.withColumns({f"account_class{n}": account_class(n) for n in CLASS_LEVELS})
    display_cols = {"account_label": display_label("account_id", "account_name")}
    for level in CLASS_LEVELS:
        class_col = f"account_class{level}"
        name_col = f"account_class{level}_name"
        df = df.join(
            account_df.selectExpr(f"id AS {class_col}", f"name AS {name_col}"),
            class_col,
            "left",
        )
        display_cols[f"{class_col}_label"] = coalesce(
            display_label(class_col, name_col), lit("")
        )
        display_cols[name_col] = coalesce(name_col, lit(""))
    return df.withColumns(display_cols)


def with_class_name(df: DataFrame, account_df: DataFrame) -> DataFrame:
    """Add ``class_name`` by joining on ``class_id``; unmatched rows get an empty string."""
    class_names = account_df.selectExpr("id AS class_id", "name AS class_name")
    return df.join(class_names, "class_id", "left").fillna({"class_name": ""})


def _select_with_prefix(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.selectExpr(*(f"{name} AS {prefix}_{name}" for name in ("id", *columns)))
