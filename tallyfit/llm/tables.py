"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
DOCUMENT_COLUMNS = tuple(
    column.split()[0] for column in SCHEMAS["documents"].split(",")
)

# The document text used by every operator: nulls become empty and invalid UTF-8 is replaced.
VALID_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, avoiding a schema inference job.

    ``embeddings`` has no declared schema, so ``vec_id``, ``embedding`` and ``label`` keep their
    stored types.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
