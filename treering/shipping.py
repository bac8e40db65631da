"""Session setup for running this package's Python code on executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from treering.workspace import new_scratch_path, write_file

_PACKAGE_DIR = Path(__file__).parent
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOCK = Lock()
_shipped_contexts: set[SparkContext] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors via shared storage, once per application.

    Also cap Arrow batches at 1.5 MB unless the session already sets a limit. Rows contain entire text documents, so
    with Spark's default each Python operator in a task would hold several copies of a 64 MB batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "1536k")
    with _LOCK:
        if spark.sparkContext not in _shipped_contexts:
            archive_path = f"{new_scratch_path(spark, 'modules')}.zip"
            write_file(spark, archive_path, _zip_modules())
            spark.sparkContext.addPyFile(archive_path)
            _shipped_contexts.add(spark.sparkContext)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
