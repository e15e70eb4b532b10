"""Session helpers: where jobs keep their state, and shipping this package
to Python workers.

Streaming checkpoints and the tables jobs write live under the shared
folder the cluster names in ``spark.checkpoint.dir``. Jobs read that
setting from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the state root."""
    return f"{state_root(spark)}/msgtally/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``msgtally`` importable on Python workers (once per context).

    The driver packs the package into an archive of its own, and Spark hands
    that to every executor, wherever the state folder is.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="msgtally-"), "msgtally.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
