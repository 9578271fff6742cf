"""Ship this package to the executors' Python workers and limit the size of their Arrow batches."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from stockflow.folders import TemporaryFolder
from stockflow.scratch import get_shared_root

_PACKAGE_DIR = Path(__file__).parents[1]

# Arrow batches are copied off-heap several times in transit. The 64 MB default can double executor memory usage.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8000000"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's NumPy code on workers, preserving any explicitly set batch size."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package sources once per SparkContext, unless they were already submitted as an archive."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_root(spark), "stockflow-code")
    spark.sparkContext.addPyFile(
        folder.add_file("stockflow-sources.zip", buffer.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)
