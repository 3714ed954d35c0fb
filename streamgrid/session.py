"""Session settings and shared storage locations.

Jobs never pick a machine-local scratch folder: everything they must keep
between stages (checkpoints, staged inputs, stream sinks run by the
library's own entry points) lives under the shared folder the cluster names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job of the package expects. Timestamps are rendered and
# parsed in UTC by the expressions themselves, so the session zone only
# matters for display.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "streamgrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    The setting is read from the session; a job fails rather than falling
    back to a local folder that other executors cannot see.
    """
    root = _configured_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` on the context only when none is set."""
    root = _configured_dir(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def _local_path(root: str) -> str | None:
    if root.startswith("file:"):
        return "/" + root[len("file:"):].lstrip("/")
    return None if "://" in root else root


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by the executors' Python workers, once per application.

    Stream state functions and bulk senders run in Python on the executors.
    When the package is not installed there (or passed with ``--py-files``),
    a zip of it is written to the shared checkpoint folder and added with
    ``addPyFile``. Checkpoint folders on remote file systems are skipped:
    such deployments ship the package themselves.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    local = _local_path(checkpoint_root(spark))
    if local is None:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(local, "_packages")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"streamgrid-{app}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.join("streamgrid", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(target)
