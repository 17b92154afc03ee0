"""Publish a history to storage with atomic file writes but no atomic rename, such as an object store.

The store has two slots, each a history folder. A new version overwrites the inactive slot and is then committed
with an empty marker file. Readers follow the latest marker, so they never see a slot modified by an in-progress
or interrupted publish. A reader must finish before the second publish after the version it opened.
"""

import hashlib
import json

from pyspark.sql import SparkSession

from footfall.sources.history import History, get_valid_rows
from footfall.storage import files

_VERSION_MARKERS_DIR = "_editions"


def publish_history(history: History, store: str) -> None:
    """Publish the valid records of ``history`` as a new version. Writes nothing if the store is up to date."""
    spark = history.spark
    contents = history.required_contents()
    digest = hashlib.sha256(json.dumps(contents, sort_keys=True).encode()).hexdigest()
    version, published_digest = _get_latest_version(spark, store)
    if digest != published_digest:
        History(spark, _slot_path(store, version + 1)).write_afresh(
            get_valid_rows(history.read())
        )
        files.create_marker(
            spark, f"{store}/{_VERSION_MARKERS_DIR}/{version + 1:09d}-{digest}"
        )


def open_history(spark: SparkSession, folder: str) -> History:
    """Open the latest version published in ``folder``, or the folder itself if it is not a versioned store."""
    version, _ = _get_latest_version(spark, folder)
    return History(spark, _slot_path(folder, version) if version else folder)


def _get_latest_version(spark: SparkSession, store: str) -> tuple[int, str]:
    version, _, digest = max(
        files.list_child_names(spark, f"{store}/{_VERSION_MARKERS_DIR}"), default="0"
    ).partition("-")
    return int(version), digest


def _slot_path(store: str, version: int) -> str:
    return f"{store}/_slot{version % 2}"
