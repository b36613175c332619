"""Tests for publishing a model to the embedded database."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id
from tallyworks.errors import StoreError
from tallyworks.kpis.custom import with_kpis
from tallyworks.sources.database import CONNECTIONS_SETTING, Database, open_database
from tests.support import rows, settings_of


def test_connection_count_is_configurable(spark):
    with settings_of(spark, {CONNECTIONS_SETTING: "3"}):
        database = open_database(spark)
    database.replace("spread", spark.range(30))
    partition_ids_df = database.read(spark, "spread", "id").select(spark_partition_id())
    assert partition_ids_df.distinct().count() == 3


def test_connection_error_does_not_expose_password(spark):
    # The password is a dummy test value.
    with pytest.raises(StoreError, match="Can't connect") as exc_info:
        Database("jdbc:unknown:books;password=sesame").execute(spark, "SELECT 1")
    assert "sesame" not in str(exc_info.value)
