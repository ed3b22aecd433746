"""Read and write WARC files, and build page records with deduplicated payloads."""

from datetime import UTC, datetime
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal
from tallyfit.llm.sql_arrays import let
from tallyfit.llm.warc_source import WarcSource
from tallyfit.llm.workers import prepare_workers
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.folders import Folder

# Custom WARC headers: the record's page ID and, for revisits, the original page's ID.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_registered_sessions: WeakSet[SparkSession] = WeakSet()


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payload: bool = True,
    **options: object,
) -> DataFrame:
    """Read a WARC file, or all ``*.warc`` and ``*.warc.gz`` files under a directory.

    The schema is ``warc_source.SCHEMA``. Missing headers are null, and payloads are returned as
    stored, with no HTTP decoding. Predicates on header columns in ``where`` are pushed down so that
    the reader skips the payloads of non-matching records; ``payload=False`` skips all payloads.
    As a side effect, filter pushdown for Python data sources is enabled on the session. A directory
    with no WARC files yields no rows, and a corrupt file raises an error.

    By default each task reads whole files, which suits the typical size of about 1 GB. With
    ``splitFiles=True``, files are read in splits of up to ``maxPartitionBytes``. The result is the
    same, except that the read fails if a split boundary falls in a payload that is itself a WARC.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    records_df = spark.read.load(
        Folder(spark, path).uri, "warc", payload=payload, **options
    )
    # Spark 4.1 reuses the filters last pushed to a Python data source for every query on the same
    # DataFrame. A nondeterministic filter blocks further pushdown, keeping those filters fixed.
    return records_df.filter(where).filter(F.spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, **options: object) -> None:
    """Append records to a directory as WARC files of about ``maxFileBytes`` each.

    The input follows the :func:`read_warc` schema, but missing or extra columns are allowed. The
    ``compression`` option is ``gzip`` or ``none``.
    """
    spark = records_df.sparkSession
    _register_data_source(spark)
    records_df.write.save(Folder(spark, path).uri, "warc", "append", **options)


def build_page_records(
    pages_df: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Build one WARC record per row from the ``page_id``, ``url`` and ``html`` columns.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes a response record, and the others become revisit records that refer to it and have no
    payload. Rows tied for the largest ID are all responses, and a null ID sorts lowest.

    A null ``html`` becomes an empty payload, long payloads are not truncated, and a null ``url``
    gives no target URI. Empty input yields no records, and other columns are ignored.
    ``captured_at`` defaults to the current time.
    """
    date = literal(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads_df = pages_df.selectExpr(
        "page_id", "url", "binary(nvl(html, '')) AS payload"
    )
    # SHA-1 collisions can be forged, so deduplicate on SHA-256.
    hashed_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    counts_df = (
        hashed_df.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(F.expr("max(page_id) AS original"), F.expr("count(*) AS n"))
    )
    lookup = LookupTable.measure(counts_df.filter("n > 1").drop("n"), "content")
    joined_df = lookup.attach(hashed_df).withColumn(
        "original", F.expr("nullif(original, page_id)")
    )
    return joined_df.selectExpr(
        "nvl2(original, 'revisit', 'response') AS record_type",
        f"{_record_id_sql('page_id', date)} AS record_id",
        f"{date} AS date",
        "url AS target_uri",
        f"concat('sha1:', {base32_sha1('payload')}) AS payload_digest",
        f"nvl2(original, {_record_id_sql('original', date)}, NULL) AS refers_to",
        "'application/http; msgtype=response' AS content_type",
        f"""map('{PAGE_ID}', string(page_id), '{REFERS_TO_PAGE_ID}', string(original),
            'WARC-Profile', nvl2(original, '{REVISIT_PROFILE}', NULL)) AS headers""",
        f"format_string({literal(_HTTP_HEAD)}, length(payload)) AS http_head",
        "nvl2(original, X'', payload) AS payload",
    )


def base32_sha1(payload: str) -> str:
    """Return SQL for the base32 SHA-1 payload digest, without the ``sha1:`` prefix."""
    parts = (
        f"lpad(conv(substring(digits, {i}, 10), 16, 32), 8, '0')"
        for i in range(1, 40, 10)
    )
    digest = (
        f"translate(concat({', '.join(parts)}), '{_SPARK_BASE32}', '{_RFC_BASE32}')"
    )
    return let({"digits": f"sha1({payload})"}, digest)


def _record_id_sql(page_id: str, date: str) -> str:
    """Return SQL for a deterministic, name-based UUID.

    IDs are stable across task retries, and a revisit record can derive the ID of its original.
    """
    name_hash = f"md5(concat_ws(' ', {date}, hex(content), string({page_id})))"
    pattern = literal("(.{8})(.{4}).(.{3}).(.{3})(.{12})")
    return f"regexp_replace({name_hash}, {pattern}, '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _register_data_source(spark: SparkSession) -> None:
    if spark not in _registered_sessions:
        prepare_workers(spark)
        spark.dataSource.register(WarcSource)
        _registered_sessions.add(spark)
