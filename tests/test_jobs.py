"""Whole jobs on a few files, with the rows worked out by hand."""

import datetime as dt
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.plans import export as ex
from ferry.plans import formats, ingest
from ferry.sources import files as rd
from ferry.streaming import rolling as srl

MOUNTS = ffs.MountTable()
md5 = lambda data: hashlib.md5(data).hexdigest()


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def read(path):
    with open(path, "rb") as f:
        return f.read()


@pytest.fixture()
def dirs(spark, tmp):
    """Two watched directories, one that is missing, one plain file and one without a name."""
    write(f"{tmp}/in/a.log", "é\r\n\nlast".encode())
    write(f"{tmp}/in/b.log.gz", gzip.compress(b"zip\n"))
    write(f"{tmp}/in/.c.log", b"")
    write(f"{tmp}/in/no.txt", b"x\n")
    write(f"{tmp}/in/sub/d.log", b"deeper\n")
    write(f"{tmp}/raw/e.bin", bytes(range(10)))
    write(f"{tmp}/raw/f.bin", b"")
    rows = [(1, f"file://{tmp}/in", r".*\.log(\.gz)?", None, "line", None, False, f"file://{tmp}/copy/1/"),
            (2, f"file://{tmp}/raw/", "", None, "block", 4, False, f"file://{tmp}/copy/2/"),
            (3, f"file://{tmp}/gone", None, "UTF-8", "line", None, False, None),
            (4, f"file://{tmp}/in/a.log", None, "UTF-8", "line", None, True, None),
            (5, " ", None, "UTF-8", "line", None, True, None)]
    return spark.createDataFrame(rows, "dir_id long, dir_path string, pattern string, encoding string, read_as string, block_size int, strict boolean, mirror_to string")


def test_counts_and_status(dirs):
    got = {r.dir_id: tuple(r)[1:] for r in ingest.file_counts(dirs, MOUNTS).collect()}
    packed = len(gzip.compress(b"zip\n"))
    assert got == {1: (4, 3, 9 + packed, 4, 0), 2: (2, 2, 10, 0, 3), 3: (0,) * 5, 4: (0,) * 5, 5: (0,) * 5}
    report = ingest.directory_status(dirs, MOUNTS, keep=["dir_id", "strict"])
    assert {r.dir_id: (r.status, r.n_files) for r in report.collect()} == {
        1: ("ok", 4), 2: ("ok", 2), 3: ("missing", 0), 4: ("not_directory", 0), 5: ("empty_name", 0)}
    ingest.enforce_strict(report.where("dir_id < 4"))
    with pytest.raises(ingest.ConfigError, match="not_directory"):
        ingest.enforce_strict(report)


def test_names_in_a_column(spark, dirs, tmp):
    names = [(1, f"file://{tmp}/in/a.log"), (2, f"file://{tmp}/in/a.log"), (3, ""), (4, None), (5, f"file://{tmp}/in"), (6, f"file://{tmp}/nothing")]
    got = rd.read_lines(spark.createDataFrame(names, "req long, path string"), MOUNTS, keep=["req"]).collect()
    assert sorted((r.req, r.line_no, r.line) for r in got) == [(i, n, text) for i in (1, 2) for n, text in enumerate(["é", "", "last"])]


def test_time_in_names(spark, tmp):
    at = dt.datetime(2026, 3, 2, 4, 5, 6, tzinfo=dt.timezone.utc)
    rows = [(1, None, "a-%TIME-%FILENUM", "x"), (2, at, "a-%TIME-%FILENUM", "y"), (3, None, "b-%TIME", "z"), (4, at, "a-%TIME-%FILENUM", "w")]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, name string, payload string")
    got = ex.export(df, MOUNTS, f"file://{tmp}/o", f"file://{tmp}/j", ex.NameChange("name"), name_col="name", ts="ts").collect()
    assert {r.file_name: r.n_rows for r in got} == {"a-20260302_040506-0": 2, "b-19700101_000000": 1, "a-20260302_040506-2": 1}


def test_counted_stream(spark, tmp):
    df = spark.createDataFrame([(i, f"row {i}") for i in range(25)], "seq long, payload string")
    for low, high in ((0, 7), (8, 19), (20, 24)):
        df.where(F.col("seq").between(low, high)).coalesce(1).write.mode("append").parquet(f"{tmp}/in")
        srl.roll_stream_by_count(spark.readStream.schema(df.schema).parquet(f"{tmp}/in"), MOUNTS, f"file://{tmp}/out", f"file://{tmp}/job", 10)
    got = srl.close_stream(spark, MOUNTS, f"file://{tmp}/out", f"file://{tmp}/job", 10).collect()
    text = lambda a, b: "".join(f"row {i}\n" for i in range(a, b)).encode()
    assert sorted((r.file_no, r.n_rows, r.md5) for r in got) == [(0, 10, md5(text(0, 10))), (1, 10, md5(text(10, 20))), (2, 5, md5(text(20, 25)))]
    assert read(f"{tmp}/out/part-2.txt") == text(20, 25)


def test_binary_records(spark, tmp):
    folder = f"{tmp}/tables"
    rows = [(1, "a\tb", None, -1, "F", float("inf"), 1e7), (1, "a\tb", None, -1, "F", float("inf"), 1e7), (2, "", "ß", None, None, None, None)]
    spark.createDataFrame(rows, formats.ROSTER_SCHEMA).write.parquet(folder + "/roster.parquet")
    got = formats.binary_record_roundtrip(spark, folder)
    assert sorted(map(tuple, got.collect())) == rows and [f.dataType.simpleString() for f in got.schema] == [k for _, k in formats.ROSTER_FIELDS]
