"""Several tables published as one.

New contents are staged in folders of their own, which nobody reads yet.  One new file then lists the folders that
are current, so readers see all of a load or nothing of it, and a load that stops halfway leaves only folders that no
list names.  Folders never change once written: whoever still reads an older version keeps a whole one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

VERSIONS_DIR = "_versions"


class PublishedByAnother(RuntimeError):
    """Another load published a version since this one read the tables."""


@dataclass(frozen=True)
class Version:
    """The folder of each current table below the base folder, and notes of the load that published them."""
    number: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)


def current(spark: SparkSession, base: str) -> Version:
    """The version published last; one without tables before the first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{VERSIONS_DIR}")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in store.listStatus(path)] if store.exists(path) else []
    last = max((n for n in names if n.endswith(".json") and not n.startswith(".")), default=None)
    if last is None:
        return Version()
    found = json.loads(spark.read.text(f"{base}/{VERSIONS_DIR}/{last}", wholetext=True).first()[0])
    return Version(int(last.removesuffix(".json")), found["folders"], found["notes"])


def read(spark: SparkSession, base: str, version: Version, table: str) -> DataFrame | None:
    """A table as of ``version``, or None if it had none."""
    folder = version.folders.get(table)
    return spark.read.parquet(f"{base}/{folder}") if folder else None


def stage(base: str, tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Writes each table to a new folder and returns the folders."""
    run = uuid.uuid4().hex
    folders = {name: f"{name}/{run}" for name in tables}
    for name, table in tables.items():
        table.write.parquet(f"{base}/{folders[name]}")
    return folders


def publish(spark: SparkSession, base: str, seen: Version, folders: Mapping[str, str],
            notes: Mapping[str, str] | None = None) -> Version:
    """Makes staged ``folders`` current, all at once; tables and notes not named stay as in ``seen``.

    Raises PublishedByAnother if ``seen`` is no longer current, so that no load undoes another.
    """
    new = Version(seen.number + 1, {**seen.folders, **folders}, {**seen.notes, **(notes or {})})
    _create(spark, f"{base}/{VERSIONS_DIR}", f"{new.number:010d}.json", json.dumps({"folders": new.folders, "notes": new.notes}))
    return new


def _create(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """A file that appears with its whole text, or not at all where there is one already."""
    context = spark.sparkContext
    fs, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    written, path = fs.Path(f"{folder}/.{uuid.uuid4().hex}"), fs.Path(f"{folder}/{name}")
    out = written.getFileSystem(conf).create(written)
    out.write(text.encode())
    out.close()
    store = fs.FileContext.getFileContext(written.getFileSystem(conf).getUri(), conf)
    try:
        store.rename(written, path, context._gateway.new_array(fs.Options.Rename, 0))
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" in str(err.java_exception):
            raise PublishedByAnother(f"{path} exists") from err
        raise
