"""Making this package importable by the Python workers of a Spark session.

Pandas UDF stages run library functions on executors, which must import
this package. ``ship_package`` zips the installed package once per Spark
application into a temporary file of the driver and adds it with
``addPyFile``; Spark serves that file to every executor, so no folder has to
be shared and the checkpoint folder can be in any file system.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = os.path.realpath(tempfile.mkdtemp(prefix="localmatch-package-"))
        archive = os.path.join(out_dir, "localmatch.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        rel = os.path.relpath(full, os.path.dirname(package_dir))
                        zf.write(full, rel)
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(app)
