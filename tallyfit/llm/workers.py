"""Run vectorized code in Spark's Python workers, on pieces of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.arrays import get_bytes_and_offsets, iter_chunk_slices
from tallyfit.sources.folders import Folder
from tallyfit.sources.workspace import scratch_folder

# The working memory of a task is a small multiple of this, or of its longest text.
CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 2048
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).parents[1]
_prepared_applications: set[str] = set()


def chunked_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function that applies ``function`` to chunks of texts or binary values.

    Nulls reach it as empty values.
    """
    prepare_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                get_bytes_and_offsets(batch)[1], CHUNK_BYTES, CHUNK_ROWS
            ):
                yield function(batch[chunk].fill_null(""))

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)


def prepare_workers(spark: SparkSession) -> None:
    """Make ``tallyfit`` importable on the executors, and have them send it small batches.

    Spark's default of 64 MiB a batch is held several times over. A size set by the user stays.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    context = spark.sparkContext
    if _PACKAGE.is_dir() and context.applicationId not in _prepared_applications:
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        context.addPyFile(
            _publish(spark, f"tallyfit-{uuid.uuid4().hex}.zip", content.getvalue())
        )
        _prepared_applications.add(context.applicationId)


def distribute_file(spark: SparkSession, purpose: str, content: bytes) -> str:
    """Give each present and future executor a file, and return its name for ``SparkFiles.get``."""
    name = f"{purpose}-{uuid.uuid4().hex}"
    spark.sparkContext.addFile(_publish(spark, name, content))
    return name


def _publish(spark: SparkSession, name: str, content: bytes) -> str:
    folder = Folder(spark, scratch_folder(spark, "shipped"))
    folder.publish(name, content)
    return f"{folder.uri}/{name}"
