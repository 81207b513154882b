"""Make this library importable on executors, where the corpus operators run Python UDFs."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import lapsewise
from lapsewise.sources import files
from lapsewise.sources.scratch import get_run_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package() -> None:
    """Distribute the package source to the active session's executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    spark = SparkSession.active()
    package_dir = Path(lapsewise.__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = files.join(get_run_dir(spark), files.unique_name("sources") + ".zip")
        files.write_bytes(spark, buffer.getvalue(), path)
        spark.sparkContext.addPyFile(files.absolute_uri(spark, path))
        _shipped_contexts.add(spark.sparkContext)
