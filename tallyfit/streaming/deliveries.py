"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.events import MODEL_COLUMNS, TARGET, clean_records, rejection_reason
from tallyfit.sources.csv_files import parse_deliveries
from tallyfit.sources.csv_folders import literal_path, read_csv_folder
from tallyfit.sources.store import Change, Store
from tallyfit.streaming.runner import StoredStream

FILES_PER_BATCH = 10_000

_COLUMNS = ("id", *MODEL_COLUMNS)
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FILE_AUDIT_AGGREGATES = (
    "count(verdict) AS n_records",
    "count_if(verdict = 'incomplete') AS n_incomplete",
    "count_if(verdict = 'outlier') AS n_outliers",
    "count_if(verdict = 'kept') AS n_kept",
    f"sum(IF(verdict = 'kept', {TARGET}, 0)) AS deaths",
)


def ingest_deliveries(deliveries: DataFrame, file_key: str) -> StoredStream:
    """Append valid records to ``frame`` and one audit row per file to ``accounts``.

    ``deliveries`` has one row per file, with its ``csv_text`` and the unique column ``file_key``.
    """

    def process_batch(batch: DataFrame, _: Store, txn: Change) -> None:
        records = parse_deliveries(batch, _COLUMNS, keep_empty=True, balance=True)
        _append_records_and_audit(
            records.withColumn("is_record", F.isnotnull("n_fields")), file_key, txn
        )

    return StoredStream(deliveries.select(file_key, "csv_text"), process_batch)


def ingest_csv_folder(
    spark: SparkSession, path: str, multi_line: bool = True
) -> StoredStream:
    """Ingest new files under ``path`` as in :func:`ingest_deliveries`, keyed by ``file_path``.

    The stream contains only paths; :func:`read_csv_folder` reads the files, regardless of size.
    """

    def process_batch(files: DataFrame, _: Store, txn: Change) -> None:
        paths = [literal_path(file.path) for file in files.collect()]
        records = read_csv_folder(
            files.sparkSession, paths, _COLUMNS, multi_line=multi_line
        )
        records = records.withColumn("is_record", F.lit(True))
        _append_records_and_audit(
            records.unionByName(files, allowMissingColumns=True), "file_path", txn
        )

    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": FILES_PER_BATCH}
    file_stream = spark.readStream.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    return StoredStream(
        file_stream.select("path", "_metadata.file_path"), process_batch
    )


def _append_records_and_audit(records: DataFrame, file_key: str, txn: Change) -> None:
    """Append valid records and per-file audit counts.

    Rows not flagged ``is_record`` are placeholders that ensure every file gets an audit row.
    """
    status = F.when(F.col("is_record"), F.coalesce(rejection_reason(), F.lit("kept")))
    validated_df = clean_records(records).withColumn("verdict", status).persist()
    try:
        txn.append(
            "frame",
            validated_df.filter("verdict = 'kept'").selectExpr(file_key, *_COLUMNS),
        )
        txn.append(
            "accounts",
            validated_df.groupBy(file_key).agg(*map(F.expr, _FILE_AUDIT_AGGREGATES)),
        )
    finally:
        validated_df.unpersist()
