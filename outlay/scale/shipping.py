"""Distribution of the library to executors, for jobs that run its code in Python workers."""

import io
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from uuid import uuid4
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from outlay.files import TemporaryFolder, qualify_path, write_bytes
from outlay.scale.scratch import get_shared_root

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files("outlay"), "outlay"):
                archive.writestr(name, source)
        path = f"{TemporaryFolder(spark, get_shared_root(spark), 'outlay-code').path}/outlay-{uuid4().hex}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
