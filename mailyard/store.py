"""A folder of named Parquet tables with atomic replace and idempotent append.

Each write goes to a new segment folder ``<root>/<table>/<seq>-<kind>-<tag>``. Spark marks a
segment complete with ``_SUCCESS`` only when its job commits, so a stopped write leaves no
complete segment and readers keep seeing the previous state. A table is its newest complete
``base`` segment plus the complete ``append`` segments after it; before any base exists, the
table starts from an optional input dataset (for example an existing store written by another
tool). Nothing is ever deleted: older segments stay for audit until an operator removes them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas

_SEGMENT = re.compile(r"^(\d{8})-(base|append)-([0-9a-f]+)$")


@dataclass(frozen=True)
class Segment:
    seq: int
    kind: str
    path: str
    complete: bool


_GLOB_CHARS = "\\*?[]{}"


def glob_literal(path: str) -> str:
    """A path with Hadoop glob characters escaped, since Spark treats read paths as globs."""
    return "".join("\\" + c if c in _GLOB_CHARS else c for c in path)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries of a folder; empty when it does not exist."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Named tables below ``root``; ``inputs`` maps a table name to a dataset it starts from."""

    def __init__(self, spark: SparkSession, root: str, inputs: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = dict(inputs or {})

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def segments(self, name: str) -> list[Segment]:
        """All segment folders of a table, oldest first; two file system calls in all."""
        children = list_children(self.spark, self.table_path(name))
        if not children:
            return []
        fs, _ = hadoop_fs(self.spark, self.table_path(name))
        pattern = f"{glob_literal(self.table_path(name))}/*/_SUCCESS"
        markers = fs.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(pattern))
        committed = {st.getPath().getParent().getName() for st in (markers or [])}
        found = []
        for child, is_dir in children:
            m = _SEGMENT.match(child)
            if is_dir and m:
                found.append(Segment(int(m.group(1)), m.group(2), f"{self.table_path(name)}/{child}",
                                     child in committed))
        return sorted(found, key=lambda s: s.seq)

    def paths(self, name: str) -> list[str]:
        """The Parquet folders that make up the current state of a table."""
        done = [s for s in self.segments(name) if s.complete]
        bases = [i for i, s in enumerate(done) if s.kind == "base"]
        if bases:
            return [s.path for s in done[bases[-1]:]]
        start = [self.inputs[name]] if name in self.inputs else []
        return start + [s.path for s in done]

    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.TABLES.get(name)
        paths = self.paths(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no data in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[glob_literal(p) for p in paths])

    def _next_segment(self, name: str, kind: str, tag: str | None) -> str:
        seq = max((s.seq for s in self.segments(name)), default=0) + 1
        return f"{self.table_path(name)}/{seq:08d}-{kind}-{tag or uuid.uuid4().hex[:12]}"

    def committed_tag(self, name: str, tag: str) -> str | None:
        """Path of a complete segment written under ``tag``, if any."""
        for s in self.segments(name):
            if s.complete and s.path.endswith(f"-{tag}"):
                return s.path
        return None

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None = None) -> str:
        if tag is not None:
            if not re.fullmatch(r"[0-9a-f]+", tag):
                raise ValueError("a segment tag is lower-case hexadecimal")
            done = self.committed_tag(name, tag)
            if done:
                return done
        schema = schemas.TABLES.get(name)
        if schema is not None:
            df = conform(df, schema)
        path = self._next_segment(name, kind, tag)
        df.write.mode("errorifexists").parquet(path)
        return path

    def overwrite(self, name: str, df: DataFrame, tag: str | None = None) -> str:
        """Replace a table as a whole; readers switch only when the write commits.

        With a ``tag``, a write already committed under that tag is not repeated, which
        makes a replayed streaming batch a no-op.
        """
        return self._write(name, df, "base", tag)

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> str:
        """Add rows to a table; a stopped append adds nothing. ``tag`` as for ``overwrite``."""
        return self._write(name, df, "append", tag)

    def compact(self, name: str, files: int | None = None) -> str:
        """Rewrite a table's segments as one base segment, to cut small files."""
        df = self.read(name)
        if files:
            df = df.repartition(files)
        return self.overwrite(name, df)
