"""Make the package importable in the Python workers of a session.

Executors unpickle the functions given to ``mapInArrow`` and friends, which
import :mod:`ferry`; the package is zipped once per application and added with
``SparkContext.addPyFile`` so that no executor needs it pre-installed.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _zip_package(dest_dir: str) -> str:
    pkg = os.path.dirname(os.path.abspath(__file__))
    top = os.path.dirname(pkg)
    out = os.path.join(dest_dir, "ferry.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, top))
    return out


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    path = _zip_package(tempfile.mkdtemp(prefix="ferry-pkg-"))
    sc.addPyFile(path)
    _SHIPPED.add(key)
