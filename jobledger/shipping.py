"""Make this library importable on executors."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from jobledger import files
from jobledger.scratch import get_shared_dir

_shipped_to: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it via the shared directory, unless already shipped or archived."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    if sc in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = files.qualify_path(
        spark, f"{get_shared_dir(spark)}/library-{uuid.uuid4().hex}.zip"
    )
    files.create_file_atomically(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc)
