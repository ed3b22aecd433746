"""Corpus jobs, each applying one operator with production settings to a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm import warc
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from tallyfit.llm.encoding import Codec
from tallyfit.llm.licenses import scan_licenses
from tallyfit.llm.merkle import fingerprint_documents
from tallyfit.llm.packing import pack_documents
from tallyfit.llm.secret_scan import (
    RANDOM_STRING_RULE,
    RULES,
    scan_secrets,
    format_spans,
)
from tallyfit.llm.simhash import near_duplicates
from tallyfit.llm.tables import read_table
from tallyfit.llm.token_counts import count_tokens
from tallyfit.llm.toxicity import ToxicityModel, score_toxicity
from tallyfit.llm.toxicity_training import train_on_documents
from tallyfit.llm.vector_dedup import find_near_duplicate_vectors
from tallyfit.sources.workspace import scratch_folder

TOXICITY_THRESHOLD = 0.7
# Hold out the labels of one third of the documents for evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"
TOKEN_LIMIT = 512
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
SEQUENCE_LENGTH, SEPARATOR_ID = 1024, 0
MIN_COSINE = 0.93


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with their locations and any modified words."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a digest of rule-based matches."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    rule_spans = format_spans(
        F.filter("spans", lambda span: span.kind != RANDOM_STRING_RULE.kind)
    )
    return scanned.select(
        "doc_id",
        *(F.expr(_span_count_sql(rule.kind)) for rule in RULES),
        F.sha2(rule_spans, 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.expr(_span_count_sql(RANDOM_STRING_RULE.kind)),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and toxic spans, training without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "spans",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), ByteBpe.load())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle root and tree for change detection across versions."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences and its checksum."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = Codec.for_corpus(docs, ByteBpe.load())
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        F.expr(f"length(trip.ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return a manifest of the records.

    Response sizes and digests are computed from the payloads read back. ``output_dir`` must not
    already contain archives. If it is omitted, the files only last until the application exits.
    """
    warc_dir = output_dir or scratch_folder(spark, "warc")
    warc.write_warc(
        warc.build_page_records(read_table(spark, data_dir, "pages")), warc_dir
    )

    def build_manifest(
        record_type: str, with_payload: bool, size_sql: str, digest_sql: str
    ) -> DataFrame:
        records = warc.read_warc(
            spark, warc_dir, F.col("record_type") == record_type, with_payload
        )
        return records.selectExpr(
            f"bigint(headers['{warc.PAGE_ID}']) AS page_id",
            f"bigint({size_sql}) AS payload_bytes",
            f"{digest_sql} AS payload_digest",
            "record_type",
            f"bigint(headers['{warc.REFERS_TO_PAGE_ID}']) AS refers_to",
        )

    responses = build_manifest(
        "response", True, "length(payload)", warc.base32_sha1("payload")
    )
    header_digest = "substring_index(payload_digest, ':', -1)"
    return responses.union(
        build_manifest("revisit", False, "http_content_length", header_digest)
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings per label by cosine similarity, and flag which to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents whose labels are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    return train_on_documents(read_table(spark, data_dir, "documents"), labels)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of ``SEQUENCE_LENGTH``, with a CRC-32 of each segment's ids."""
    segments = pack_documents(docs, ByteBpe.load(), SEQUENCE_LENGTH, SEPARATOR_ID)
    layout_cols = ("doc_tokens", "sequence_id", "offset")
    return segments.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *layout_cols, "ids"
    )


def _span_count_sql(kind: str) -> str:
    return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
