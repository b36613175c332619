"""Pre-load validation of incoming CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, nullif, size

from tallyworks.functions.csv import split_fields
from tallyworks.operators.keyed import join_summary
from tallyworks.session import materialize
from tallyworks.sources import csv_texts


def validate_files(files: DataFrame) -> DataFrame:
    """Report each file's missing columns, field count mismatches and any original it duplicates."""
    file_columns = ["file_id", "file_name", "digest", "missing_columns"]
    hashed_files = files.withColumn("digest", csv_texts.content_digest())
    records = csv_texts.explode_raw_records(
        hashed_files, *file_columns, size("header").alias("expected")
    )
    field_count_diff = array_size(split_fields(col("record"))) - col("expected")
    file_stats = materialize(
        records.withColumn("surplus", field_count_diff)
        .groupBy(*file_columns)
        .agg(
            count("surplus").alias("n_records"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
    )
    first_file_ids = file_stats.groupBy("file_name", "digest").agg(
        F.min("file_id").alias("first_id")
    )
    return (
        join_summary(file_stats, first_file_ids, ["file_name", "digest"])
        .withColumn("copy_of", nullif("first_id", "file_id"))
        .drop("file_name", "digest", "first_id")
    )
