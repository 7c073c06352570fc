"""Follow files that keep growing and load each line once.

A stream of notices says which file has a new version.  The position reached in
each file is keyed state of the stream: how many bytes were there, where the
last unfinished line begins, and a digest of what was read around both ends.  If
a new version still agrees with the digest, it continues the file and reading
goes on at that line; if not, the file was replaced and a new generation starts.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ferry import fs as ffs
from ferry.functions import text
from ferry.session import ship_package

log = logging.getLogger("ferry.follow")

#: A version continues a file if this many bytes at the start and at the end of what was read are the same.
CHECKED = 64 << 10
CHUNK = 4 << 20
_BOM = b"\xef\xbb\xbf"


@dataclass
class Position:
    """How far a file has been read."""

    generation: int = 0
    versions: int = 0   # of the file so far
    size: int = 0       # bytes of the last version
    start: int = 0      # where the first line that is not loaded begins
    line_no: int = 0    # its number
    cr: bool = False    # the line before it ended with CR; an LF that follows belongs to it
    marks: str = ""

    SCHEMA = "generation long, versions long, size long, start long, line_no long, cr boolean, marks string"

    def continued_by(self, f: pa.NativeFile) -> bool:
        return not self.versions or f.size() >= self.size and marks(f, self.size) == self.marks

    def lines(self, f: pa.NativeFile) -> Iterator[tuple[int, list[bytes], bool]]:
        """What follows in a new version, in parts: the number of the first line, the lines, and whether they have ended.

        The last part is the unfinished line at the end, if any.  It is read again with the next version.
        """
        f.seek(self.start)
        rest = b""
        while chunk := f.read(CHUNK):
            if self.cr and chunk.startswith(b"\n"):
                chunk, self.start = chunk[1:], self.start + 1
            self.cr = False
            found = (rest + chunk).splitlines(keepends=True)
            rest = b"" if not found or found[-1].endswith((b"\r", b"\n")) else found.pop()
            if found:
                yield self.line_no, [line.rstrip(b"\r\n") for line in found], True
                self.line_no += len(found)
                self.start += sum(map(len, found))
                self.cr = not rest and found[-1].endswith(b"\r")
        self.size, self.versions = f.size(), self.versions + 1
        self.marks = marks(f, self.size)
        yield self.line_no, [rest] if rest else [], False


def marks(f: pa.NativeFile, size: int) -> str:
    """Digest of both ends of a file's first `size` bytes."""
    n = min(size, CHECKED)
    return hashlib.md5(f.read_at(n, 0) + f.read_at(n, size - n)).hexdigest()


def _open(mounts: ffs.MountTable, place: str, packed: bool) -> pa.NativeFile:
    """A file to read from any position; a gzip file is unpacked in memory."""
    if packed:
        with ffs.open_input(mounts, place) as f:
            return pa.BufferReader(b"".join(text.iter_chunks(f, True)))
    return ffs.open_file(mounts, place)


def follow_files(notices: DataFrame, mounts: ffs.MountTable, job_dir: str, *, by: str = "dir_id", version: str = "file_id",
                 order: tuple[str, ...] = ("seen_at", "file_id"), place: str = "path", encoding: str = "utf-8") -> None:
    """Load the new lines of every file that a notice names; runs until all available notices are handled.

    ``notices`` is a stream of ``by``, ``path``, ``version`` and the ``order`` of
    versions; the bytes are read at ``place``.  Names in ``.gz`` are unpacked.
    LF, CR or CRLF ends a line, blank lines stay, a leading BOM is dropped and
    bytes that the encoding does not know become U+FFFD.  A file that is gone is
    skipped.  Call again with the same ``job_dir`` to go on after a stop;
    :func:`loaded_lines` reads what was loaded.
    """
    ship_package(notices.sparkSession)
    fields = notices.schema
    schema = T.StructType([fields[by], fields["path"], T.StructField("generation", T.LongType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType()), fields[version], T.StructField("turn", T.LongType()), T.StructField("ended", T.BooleanType())])

    def rows(key, at: Position, first: int, lines: list[bytes], ended: bool, number) -> pd.DataFrame:
        if first == 0 and lines and lines[0].startswith(_BOM):
            lines[0] = lines[0][len(_BOM):]
            lines = lines if ended or lines[0] else []
        decoded = [line.decode(encoding, "replace") for line in lines] or [None]
        return pd.DataFrame({by: key[0], "path": key[1], "generation": at.generation, "line_no": range(first, first + len(decoded)), "line": decoded,
                             version: number, "turn": at.versions, "ended": ended})

    def load(key, tables, state):
        at = Position(*state.get) if state.exists else Position()
        for v in pd.concat(list(tables)).sort_values(list(order), kind="stable").to_dict("records"):
            if ffs.kind(mounts, v[place]) != "file":
                log.warning("%s is gone", v[place])
                continue
            with _open(mounts, v[place], key[1].endswith(".gz")) as f:
                if not at.continued_by(f):
                    at = Position(at.generation + 1)
                for first, lines, ended in at.lines(f):
                    yield rows(key, at, first, lines, ended, v[version])
        state.update(astuple(at))

    job = job_dir.rstrip("/")
    notices.groupBy(by, "path").applyInPandasWithState(load, schema, Position.SCHEMA, "append", GroupStateTimeout.NoTimeout) \
        .writeStream.format("parquet").option("path", job + "/lines").option("checkpointLocation", job + "/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()


def loaded_lines(spark: SparkSession, job_dir: str, *, by: str = "dir_id") -> DataFrame:
    """All lines loaded so far: ``by``, ``path``, ``generation``, ``line_no``, ``line`` and the version each came with.

    A line without an end counts if it stands at the end of its generation's last version.
    """
    lines = spark.read.parquet(job_dir.rstrip("/") + "/lines")
    columns = [c for c in lines.columns if c not in ("turn", "ended")]
    rest = [c for c in columns if c not in (by, "path", "generation")]
    last = lines.where("NOT ended").groupBy(by, "path", "generation").agg(F.max_by(F.struct(*rest), "turn").alias("v")) \
        .select(by, "path", "generation", "v.*").where("line IS NOT NULL")
    return lines.where("ended").select(columns).unionByName(last)
