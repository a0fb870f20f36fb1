"""Atomically published Parquet layers.

A layer is written by Spark into a fresh version folder; only when the
write job has committed does a small numbered pointer file name that folder
as current. The pointer is renamed into place whole and never replaces
another one, so readers see either the previous layer or the new one, and
of two writers that started from the same version only the first
publishes. A run interrupted before that leaves an unreferenced version
folder that no reader ever opens, so starting it again yields the same
layers.

All files are reached through Spark's own file systems: a path without a
scheme means the same place here as in a Spark read. Earlier versions are
kept for time travel unless the writer that made them replaces them; pruning
the others is left to the storage retention policy.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

POINTER = "_published-"


class VersionConflict(RuntimeError):
    """Another writer published a version since the one this write started from."""


def _java_error(error: Py4JJavaError) -> str:
    return error.java_exception.getClass().getName().rpartition(".")[2]


class SharedFiles:
    """Small files in any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(conf)
        self._context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names(self, folder: str) -> list[str]:
        """Names in a folder; none if it does not exist. Any other failure is raised."""
        try:
            return [status.getPath().getName() for status in self._fs.listStatus(self._path(folder))]
        except Py4JJavaError as error:
            if _java_error(error) == "FileNotFoundException":
                return []
            raise

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Puts a whole new file in place at once; False if one is there already."""
        staging = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self._fs.create(staging, False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        options = self._jvm.java.lang.reflect.Array.newInstance(
            self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0
        )
        try:
            self._context.rename(self._fs.makeQualified(staging), self._fs.makeQualified(self._path(path)), options)
        except Py4JJavaError as error:
            self._fs.delete(staging, False)
            if _java_error(error) == "FileAlreadyExistsException":
                return False
            raise
        return True

    def delete_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def listing(self, path: str) -> list[str]:
        """Path, size and modification time of every file at or below a path."""
        files, found = self._fs.listFiles(self._path(path), True), []
        while files.hasNext():
            item = files.next()
            found.append(f"{item.getPath()}|{item.getLen()}|{item.getModificationTime()}")
        return sorted(found)


class LayerStore:
    """A folder of named layers, each replaced whole and atomically on write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = SharedFiles(spark, self.root)
        self._made: dict[str, list[str]] = {}

    def number(self, name: str) -> int:
        """How many versions of a layer have been published; 0 when none."""
        names = self._files.names(f"{self.root}/{name}")
        return max((int(n.removeprefix(POINTER)) for n in names if n.startswith(POINTER) and n.removeprefix(POINTER).isdigit()), default=0)

    def _pointer(self, name: str) -> dict | None:
        number = self.number(name)
        return json.loads(self._files.read(f"{self.root}/{name}/{POINTER}{number:09d}")) if number else None

    def current_version(self, name: str) -> str | None:
        """Folder name of the published version of a layer, or None."""
        pointer = self._pointer(name)
        return pointer["version"] if pointer else None

    def metadata(self, name: str) -> dict:
        """The metadata published together with the current version (empty when none)."""
        pointer = self._pointer(name)
        return pointer["metadata"] if pointer else {}

    def path(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"layer {name!r} has no published version under {self.root}")
        return f"{self.root}/{name}/{version}"

    def exists(self, name: str) -> bool:
        return self.number(name) > 0

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
        metadata: dict | None = None,
        after: int | None = None,
        replaces: Sequence[str] = (),
    ) -> str:
        """Write `df` as a new version of layer `name` and publish it; returns the version folder.

        `metadata` (JSON-serializable) is published in the same atomic step
        as the version, so readers see both or neither. `after` is the
        number of the version that `df` builds on, by default the current
        one; if another was published since, nothing is published and
        VersionConflict is raised. Versions that the new one `replaces` are
        deleted once it is published, if this store object wrote them.
        """
        after = self.number(name) if after is None else after
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.root}/{name}/{version}")
        pointer = json.dumps({"version": version, "metadata": metadata or {}})
        if not self._files.create(f"{self.root}/{name}/{POINTER}{after + 1:09d}", pointer):
            raise VersionConflict(f"layer {name!r} under {self.root} has moved on from version {after}")
        made = self._made.setdefault(name, [])
        for old in set(replaces) & set(made):
            self._files.delete_folder(f"{self.root}/{name}/{old}")
            made.remove(old)
        made.append(version)
        return version

    def read(self, name: str, schema=None, fmt: str = "parquet") -> DataFrame:
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A short digest of the files under `paths` (full names, sizes, modification times).

    Changes whenever an input table is rewritten or another one is meant, so
    a stored derivation keyed by it is never read for other input. A path
    without files is an error.
    """
    digest = hashlib.sha256(salt.encode("utf-8"))
    for root in paths:
        files = SharedFiles(spark, root).listing(root)
        if not files:
            raise FileNotFoundError(f"no files under {root}")
        digest.update("\n".join([root, *files, ""]).encode("utf-8"))
    return digest.hexdigest()[:20]
