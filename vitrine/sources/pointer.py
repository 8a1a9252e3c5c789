"""A small JSON file that names the current version of something written in many files.

A writer puts a new version beside the old one and then replaces this file in one step, so that a reader sees
the old version or the new one and never a mixture. The file system must rename atomically.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from vitrine.sources.fs import FileSystem


def current(spark: SparkSession, root: str) -> dict[str, str]:
    """What the pointer in the folder ``root`` names; nothing if there is none yet."""
    text = FileSystem(spark, root).read_text(f"{root.rstrip('/')}/current.json")
    return {} if text is None else json.loads(text)


def switch(spark: SparkSession, root: str, names: dict[str, str]) -> None:
    """Replace the pointer in the folder ``root``."""
    fs, root = FileSystem(spark, root), root.rstrip("/")
    new = f"{root}/new-{uuid.uuid4().hex}.json"
    fs.write_text(new, json.dumps(names))
    fs.replace(new, f"{root}/current.json")
