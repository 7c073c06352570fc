"""Files read in ranges by many tasks against the same files read whole."""

import random

from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.sources import files as rd


def test_lines_across_borders(spark, tmp):
    r = random.Random(9)
    bits = ["é", "\U0001F600", "a", "bc ", "\r\n", "\r\n", "\r", "\n", "\n\r", "long " * 9]
    names = []
    for i in range(8):
        data = ("\ufeff" if i % 2 else "") + "".join(r.choices(bits, k=[0, 1, 40, 60, 80, 200, 300, 300][i]))
        name = f"{tmp}/{i}"
        with open(name, "wb") as f:
            f.write(data.encode("utf-16" if i == 7 else "utf-8"))
        names.append((f"file://{name}", "UTF-16" if i == 7 else None))
    files = spark.createDataFrame([*names, names[4], ("file:///missing", None), (None, None)], "path string, encoding string")
    rows = lambda df: sorted(map(tuple, df.collect()))
    whole = rows(rd.read_lines(files, ffs.MountTable(), encoding_col="encoding"))
    for step in (1, 2, 7, 64):
        split = rd.read_lines(files, ffs.MountTable(), encoding_col="encoding", split_bytes=step)
        assert rows(split) == whole
    big = rd.read_lines(files.where(F.col("path").endswith("/6")), ffs.MountTable(), split_bytes=7)
    assert big.select(F.spark_partition_id()).distinct().count() > 5


def test_blocks_of_large_files(spark, tmp):
    data = random.Random(1).randbytes(1000)
    with open(f"{tmp}/x", "wb") as f:
        f.write(data)
    files = spark.createDataFrame([(f"file://{tmp}/x", 7), (f"file://{tmp}/x", 2000)], "path string, size int")
    got = rd.read_blocks(files, ffs.MountTable(), block_size_col="size", keep=["size"], split_bytes=50).collect()
    for size in (7, 2000):
        mine = sorted((x.block_no, x.byte_offset, bytes(x.data)) for x in got if x.size == size)
        assert mine == [(i, i * size, data[i * size:(i + 1) * size]) for i in range(-(-1000 // size))]
