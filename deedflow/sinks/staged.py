"""Write outputs into place only once they are complete.

New output is written by Spark into a staging folder beside the target.
Each finished folder is then renamed into place; a folder it replaces is
first renamed aside under ``_replaced/<run>/`` (nothing is deleted), so a
failed run leaves earlier output as it was.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

from deedflow.sinks.files import FileSystemOps


def new_staging(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"


def swap_in(spark: SparkSession, staging: str, output_dir: str, names: list[str] | None = None) -> list[str]:
    """Move the named children of ``staging`` (default: all but hidden
    ones) into ``output_dir``, setting replaced ones aside first."""
    fs = FileSystemOps(spark, output_dir)
    fs.mkdirs(output_dir)
    root = output_dir.rstrip("/")
    children = names if names is not None else [n for n in fs.list_names(staging) if not n.startswith(("_", "."))]
    run = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    moved = []
    for name in children:
        target = f"{root}/{name}"
        if fs.exists(target):
            aside = f"{root}/_replaced/{run}"
            fs.mkdirs(aside)
            fs.rename(target, f"{aside}/{name}")
        fs.rename(f"{staging}/{name}", target)
        moved.append(target)
    fs.delete_own(staging)
    return moved
