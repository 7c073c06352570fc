import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.operators import writer
from ferry.plans import export as ex
from ferry.sources import files as rd
from ferry.sources import listing


def make_tree(root):
    d = os.path.join(root, "in")
    os.makedirs(os.path.join(d, "sub"))
    files = {
        "a.log": b"x\r\ny\rz\n\n",
        "_hidden.log": b"h",
        ".dot.log": b"",
        "b.log.gz": gzip.compress(b"g1\n") + gzip.compress(b"g2"),
        "bom.log": b"\xef\xbb\xbfone\ntwo",
        "bad.log": b"\xff\xfe!",
        "x.bak": b"bak",
        "sub/inner.log": b"deep",
    }
    for name, data in files.items():
        with open(os.path.join(d, name), "wb") as f:
            f.write(data)
    return "file://" + d, files


def test_listing_and_lines(spark, tmp):
    d, files = make_tree(tmp)
    mounts = ffs.MountTable()
    dirs = spark.createDataFrame([(d, r".*\.log(\.gz)?")], "dir_path string, pattern string")
    found = listing.list_files(dirs, mounts, keep=["pattern"]) \
        .where(listing.full_match(F.col("name"), F.col("pattern")))
    names = sorted(r["name"] for r in found.collect())
    assert names == [".dot.log", "_hidden.log", "a.log", "b.log.gz", "bad.log", "bom.log"]
    lines = rd.read_lines(found.select("path"), mounts, boundaries=True).collect()
    by = {}
    for r in lines:
        by.setdefault(r["path"].rsplit("/", 1)[1], []).append((r["line_no"], r["line"], r["is_last"]))
    assert sorted(by["a.log"]) == [(0, "x", False), (1, "y", False), (2, "z", False), (3, "", True)]
    assert sorted(by["b.log.gz"]) == [(0, "g1", False), (1, "g2", True)]
    assert sorted(by["bom.log"]) == [(0, "one", False), (1, "two", True)]
    assert by[".dot.log"] == [(None, None, True)]
    assert by["bad.log"] == [(0, "��!", True)]


def test_blocks_concatenate_to_file(spark, tmp):
    data = bytes(range(256)) * 40  # 10,240 bytes
    p = os.path.join(tmp, "frame.bin")
    open(p, "wb").write(data)
    df = spark.createDataFrame([("file://" + p,)], "path string")
    rows = sorted(rd.read_blocks(df, ffs.MountTable(), block_size=4096).collect(), key=lambda r: r["block_no"])
    assert [len(r["data"]) for r in rows] == [4096, 4096, 2048]
    assert [r["byte_offset"] for r in rows] == [0, 4096, 8192]
    assert b"".join(r["data"] for r in rows) == data


def test_rolling_export_and_rerun(spark, tmp):
    rows = [(i, "c%d" % (i % 2), "p%d é" % i) for i in range(25)] + [(3, "c1", "p3 é")]  # a repeated delivery
    df = spark.createDataFrame(rows, "seq long, channel string, payload string")
    out, job = "file://" + tmp + "/out", "file://" + tmp + "/job"
    rec = ex.export(df, ffs.MountTable(), out, job, ex.Count(10), template="part-%FILENUM.txt").collect()
    assert sorted((r["file_name"], r["n_rows"]) for r in rec) == [("part-0.txt", 10), ("part-1.txt", 10),
                                                                  ("part-2.txt", 6)]
    body = b"".join(open(f"{tmp}/out/part-{i}.txt", "rb").read() for i in range(3))
    expect = "".join(p + "\n" for _, _, p in sorted(rows, key=lambda r: r[0])).encode()
    assert body == expect
    assert sorted(os.listdir(tmp + "/out")) == ["part-0.txt", "part-1.txt", "part-2.txt"]
    for r in rec:
        data = open(f"{tmp}/out/{r['file_name']}", "rb").read()
        assert r["size"] == len(data) and r["md5"] == hashlib.md5(data).hexdigest()
    # the same job folder returns the stored receipts and writes nothing again
    os.remove(tmp + "/out/part-0.txt")
    again = ex.export(df, ffs.MountTable(), out, job, ex.Count(10), template="part-%FILENUM.txt").collect()
    assert len(again) == 3 and not os.path.exists(tmp + "/out/part-0.txt")


def test_bytes_roll_per_channel(spark, tmp):
    lengths = [39, 29, 26, 27, 26, 31, 34, 31, 33, 34, 39, 37, 36, 35, 36, 34]
    rows = [(i, "ch", "x" * n) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "seq long, channel string, payload string")
    rec = ex.export(df, ffs.MountTable(), "file://" + tmp + "/o", "file://" + tmp + "/j", ex.Bytes(100),
                    by=["channel"], template="{channel}/part-%FILENUM.txt").collect()
    got = sorted((r["file_no"], r["n_rows"], r["size"]) for r in rec)
    assert got == [(0, 3, 97), (1, 3, 87), (2, 3, 101), (3, 2, 75), (4, 2, 75), (5, 2, 73), (6, 1, 35)]


def test_publish_is_repeatable(spark, tmp):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "seq long, channel string, payload string") \
        .withColumn("file_no", F.lit(0).cast("long")).withColumn("file_name", F.concat("channel", F.lit(".txt")))
    out = "file://" + tmp + "/out"
    man = writer.stage_files(df, ffs.MountTable(), out + "/.ferry-staging-j", file_cols=["channel", "file_no"],
                             name_col="file_name", order_col="seq", payload_col="payload")
    man.write.parquet("file://" + tmp + "/j/staged")
    staged = spark.read.parquet("file://" + tmp + "/j/staged")
    writer.publish(staged.where("channel = 'a'"), ffs.MountTable(), out).collect()  # stops half way
    rec = writer.write_files(df, ffs.MountTable(), out, "file://" + tmp + "/j", file_cols=["channel", "file_no"],
                             name_col="file_name", order_col="seq", payload_col="payload").collect()
    assert sorted(r["file_name"] for r in rec) == ["a.txt", "b.txt"]
    assert sorted(os.listdir(tmp + "/out")) == ["a.txt", "b.txt"]


def test_lost_staged_file_gives_no_receipt(spark, tmp):
    df = spark.createDataFrame([(1, "a.txt", "new")], "seq long, name string, payload string")
    out, mounts = "file://" + tmp + "/out", ffs.MountTable()
    writer.stage_files(df, mounts, out + "/.ferry-staging-j", file_cols=["name"], name_col="name",
                       order_col="seq", payload_col="payload").write.parquet("file://" + tmp + "/staged")
    staged = spark.read.parquet("file://" + tmp + "/staged")
    os.remove(staged.first()["staged"].removeprefix("file://"))
    with open(tmp + "/out/a.txt", "w") as f:
        f.write("old\n")  # as long as the new one
    with pytest.raises(Exception, match="was not published"):
        writer.publish(staged, mounts, out).collect()
