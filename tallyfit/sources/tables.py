"""Input tables, each stored as one Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.sql_text import literal

SCHEMAS = {
    "conflict_events": """
        row_id BIGINT, gwno INT, event_code STRING, event_date STRING, year INT,
        time_precision INT, event_type STRING, actor1 STRING, inter1 INT, actor2 STRING,
        inter2 INT, interaction INT, country STRING, admin1 STRING, admin2 STRING,
        location STRING, latitude STRING, longitude STRING, geo_precision INT, reporter STRING,
        notes STRING, fatalities INT""",
    "holdout_rows": "row_id BIGINT",
    "event_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP, csv_text STRING",
    "event_feed": """
        report_id BIGINT, row_id BIGINT, reported_at TIMESTAMP, received_at TIMESTAMP,
        actor1 STRING, actor2 STRING, admin1 STRING, admin2 STRING, country STRING,
        event_date STRING, event_type STRING, fatalities INT, location STRING, year INT""",
    "pending_events": """
        pending_id BIGINT, actor1 STRING, actor2 STRING, admin1 STRING, admin2 STRING,
        country STRING, event_date STRING, event_type STRING, location STRING, year INT""",
    "label_rules": "rule_no BIGINT, column_name STRING, find_text STRING, replace_text STRING",
    "events": "event_id BIGINT, user_id BIGINT, event_type STRING, value DOUBLE",
}

# A larger backlog is split into several micro-batches, so a failure reprocesses only one.
BYTES_PER_BATCH = 2**40


def column_names(name: str) -> list[str]:
    """Return the column names of an input table."""
    return [column.split()[0] for column in SCHEMAS[name].split(",")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Return an input table's file paths, keyed by an ID that changes when a file is rewritten."""
    files = spark.read.load(
        f"{data_dir}/{name}.parquet", "binaryFile", recursiveFileLookup=True
    )
    file_id = "concat_ws(' ', path, length, unix_millis(modificationTime))"
    return dict(files.selectExpr(file_id, "_metadata.file_path").collect())


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: Collection[str]
) -> DataFrame:
    """Read a subset of the paths from :func:`table_files` without opening any other file."""
    return read_table(spark, data_dir, name).filter(
        f"_metadata.file_path IN ({', '.join(map(literal, paths or [None]))})"
    )


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new input table and read it back. Fail if the table already exists."""
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return read_table(df.sparkSession, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added to it."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # A streaming source needs a directory or a glob; the glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    array_expr = f"CAST({literal(list(rows))} AS ARRAY<STRUCT<{schema}>>)"
    return spark.range(1, numPartitions=1).selectExpr(f"inline({array_expr})")
