"""File system helpers built on the Hadoop API, so they work on any storage that Spark can read."""

import json
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class DataFile(NamedTuple):
    """A file's path, size in bytes and modification time."""

    path: str
    size: int
    changed_at: int


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names in a folder, sorted. A missing folder is treated as empty; other failures raise."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    if not file_system.getFileStatus(hadoop_path).isDirectory():
        raise NotADirectoryError(folder)
    names = (
        path.rpartition("/")[2]
        for path in _extract_paths(spark, file_system.listStatus(hadoop_path))
    )
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def list_part_files(
    spark: SparkSession, folder: str, children: Iterable[str], extension: str = ""
) -> list[str]:
    """List the Spark part files in the given subfolders, as ``<child>/<file>``."""
    if not (child_globs := ",".join(map(_escape_glob, children))):
        return []
    file_system, pattern = resolve_path(
        spark, f"{_escape_glob(folder)}/{{{child_globs}}}/part-*{extension}"
    )
    statuses = file_system.globStatus(pattern)
    return (
        ["/".join(path.split("/")[-2:]) for path in _extract_paths(spark, statuses)]
        if statuses
        else []
    )


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list the non-hidden files under ``path``, sorted. ``path`` may also be a single file."""
    file_system, hadoop_path = resolve_path(spark, path)
    data_files, pending_folders = [], [hadoop_path]
    while pending_folders:
        for status in file_system.listStatus(pending_folders.pop()):
            child = status.getPath()
            if child.getName().startswith(_HIDDEN_PREFIXES):
                continue
            if status.isDirectory():
                pending_folders.append(child)
            else:
                data_files.append(
                    DataFile(
                        child.toString(), status.getLen(), status.getModificationTime()
                    )
                )
    return sorted(data_files)


def move_children(
    spark: SparkSession, source: str, target: str, names: Iterable[str] | None = None
) -> None:
    """Move the named files or folders (all non-hidden ones by default) from ``source`` to ``target`` by renaming."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path)
    for name in list_child_names(spark, source) if names is None else names:
        if not file_system.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
        ):
            raise OSError(f"could not move {name} from {source} to {target}")


def remove_own(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Recursively delete ``names`` from a folder. Only for paths the caller just wrote that are unique to this run."""
    file_system, hadoop_path = resolve_path(spark, folder)
    for name in names:
        file_system.delete(hadoop_path.suffix(f"/{name}"), True)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic and needs no rename."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, returning an empty dict if it doesn't exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file atomically, so an interrupted write leaves either the old or the new content."""
    file_system, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename_option = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context = _hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def _escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return the paths of file statuses. Fetching them as one string is much faster than a Py4J call per path."""
    paths = _hadoop_class(spark, "FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
