"""Build training sequences from raw documents, removing toxic text, near duplicates and secrets.

Each stage takes the session, the previous stage's full output (``docs``) and the input table
directory. Every stage except the last returns the ``documents`` schema and drops extra columns.
Null text is treated as empty, long text is never truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm import jobs
from tallyfit.llm.secret_scan import redact_secrets
from tallyfit.llm.simhash import drop_near_duplicates
from tallyfit.llm.tables import DOCUMENT_COLUMNS, VALID_TEXT_SQL, read_table
from tallyfit.llm.toxicity import toxicity
from tallyfit.sources.workspace import RollingSpool


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scoring below ``jobs.TOXICITY_THRESHOLD``, including all rows with no words.

    The model is trained on the labelled documents in ``sf_dir``, independently of ``docs``.
    """
    model = jobs.train_toxicity_model(spark, sf_dir)
    score = toxicity(spark, F.expr(VALID_TEXT_SQL), model).score
    return docs.select(*DOCUMENT_COLUMNS).filter(score < jobs.TOXICITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    documents = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(documents, jobs.SHINGLE_WORDS, jobs.MAX_DIFFERING_BITS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Other rows are unchanged."""
    redacted_df = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("before"))
    )
    n_chars = F.expr("IF(text <=> before, n_chars, length(text))")
    return redacted_df.withColumn("n_chars", n_chars).drop("before")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment, with its token ``ids`` and their checksum."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scans", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    rolling_spool = RollingSpool()
    for _, stage in STAGES:
        docs = rolling_spool.spool(stage(spark, docs, sf_dir)).rows
    return docs
