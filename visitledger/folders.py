"""Folder operations on Spark's configured file system, and scratch space shared across executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import chain, count

from pyspark.sql import SparkSession

# Empty marker file, written last. A folder without it is treated as incomplete and ignored.
COMPLETION_MARKER = "_COMPLETE"

# Folders published by this process. It must not delete any other published folder.
_published_paths: set[str] = set()


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def literal(self, name: str) -> str:
        """Return a child path with glob characters in ``name`` escaped, so Spark readers do not expand them."""
        return self.child(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name))

    def modified_millis(self, name: str) -> int:
        return self._files.getFileStatus(
            self._new_path(self.child(name))
        ).getModificationTime()

    def create(self) -> None:
        self._files.mkdirs(self._new_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self.child(name)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._new_path(self.child(pattern))) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def adopt(self, source: str, name: str) -> None:
        """Move ``source`` into this folder as ``name``, failing if the destination already exists."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        self.create()
        if not self._files.rename(
            self._new_path(source), self._new_path(self.child(name))
        ):
            raise OSError(f"could not move {source} to {self.child(name)}")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging path in this folder that readers ignore. Anything left there is deleted on exit."""
        path = self.child(f"_draft-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self._files.delete(self._new_path(path), True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a new output path and write its completion marker when the block succeeds.

        This does not rely on renames, so it is safe on object stores. If a crashed run left an incomplete
        folder with the same name, the next unused path is chosen: ``<name>~2``, and so on.
        """
        if self.find(name):
            raise FileExistsError(self.child(name))
        candidates = chain([name], (f"{name}~{attempt}" for attempt in count(2)))
        path = self.child(
            next(candidate for candidate in candidates if not self.has(candidate))
        )
        try:
            yield path
        except Exception:
            self._files.delete(self._new_path(path), True)
            raise
        self._files.create(self._new_path(f"{path}/{COMPLETION_MARKER}"), False).close()
        _published_paths.add(path)

    def published(self, pattern: str) -> dict[str, str]:
        """Return the completed folders matching a glob pattern, keyed by published name."""
        entries = (
            marker.split("/")[0]
            for marker in self.glob(f"{pattern}/{COMPLETION_MARKER}")
        )
        return {re.sub(r"~\d+$", "", entry): entry for entry in entries}

    def find(self, name: str) -> str | None:
        """Return the path of the completed folder published as ``name``, or None if there is none."""
        entry = self.published(f"{name}*").get(name)
        return None if entry is None else self.child(entry)

    def remove_own(self, entry: str) -> None:
        """Delete a published folder, or a path inside it, only if this process published it."""
        if self.child(entry.split("/")[0]) in _published_paths:
            # Delete the marker first so that a partially deleted folder is never treated as complete.
            self._files.delete(
                self._new_path(self.child(f"{entry}/{COMPLETION_MARKER}")), False
            )
            self._files.delete(self._new_path(self.child(entry)), True)
            _published_paths.discard(self.child(entry))

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits, and return its path."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._new_path(path))
        self._files.deleteOnExit(self._new_path(path))
        return path


_application_roots: dict[tuple[str, str | None], str] = {}
_block_root: ContextVar[str | None] = ContextVar("block_root", default=None)


def _get_application_root(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_roots:
        if shared_dir is None and spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        _application_roots[key] = Folder(
            spark, shared_dir or tempfile.gettempdir()
        ).temporary_child("visitledger")
    return _application_roots[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, which lasts as long as the application."""
    return f"{_block_root.get() or _get_application_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch path for a dry run if it is None."""
    return new_scratch_path(spark, "output") if output_dir is None else str(output_dir)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths allocated in this block on exit. Streams need this after every micro-batch."""
    with Folder(spark, _get_application_root(spark)).draft() as root:
        token = _block_root.set(root)
        try:
            yield
        finally:
            _block_root.reset(token)
