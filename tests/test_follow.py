"""Growing files against a plain reading of all versions, for different cuts of the stream."""

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.streaming import follow


def plain(versions):
    """(path, generation, line_no, line, id) from every version's bytes in order."""
    out, files = [], {}
    for number, path, data in versions:
        files.setdefault(path, []).append((number, data))
    for path, own in files.items():
        groups = []
        for number, data in own:
            if groups and data.startswith(groups[-1][-1][1]):
                groups[-1].append((number, data))
            else:
                groups.append([(number, data)])
        for g, group in enumerate(groups):
            last = group[-1][1]
            for no, m in enumerate(re.finditer(rb"([^\r\n]*)(\r\n|\r|\n)|[^\r\n]+\Z", last)):
                line = m[1] if m[2] else m[0]
                # a line ends with the first version that holds its CR or LF
                ends = next((n for n, d in group if len(d) > m.start() + len(line)), group[-1][0]) if m[2] else group[-1][0]
                if no == 0 and line.startswith(b"\xef\xbb\xbf"):
                    line = line[3:]
                    if not line and not m[2]:
                        continue
                out.append((path, g, no, line.decode("utf-8", "replace"), ends))
    return sorted(out)


@pytest.mark.parametrize("cuts", [(0.5,), (0.2, 0.4, 0.8)])
def test_each_line_once(spark, tmp, monkeypatch, cuts):
    r = random.Random(2)
    bits = [b"a", "é".encode(), b"\xff", b"\r", b"\n", b"\r\n", b"\n\n", b"word ", b""]
    now, versions = {}, []
    for number in range(60):
        path = r.choice(["x.log", "y.log", "z.log.gz", "w.log"])
        old = now.get(path, r.choice([b"", b"\xef\xbb\xbf"]))
        grown = old + b"".join(r.choices(bits, k=r.randint(0, 9)))
        now[path] = r.choice([grown] * 6 + [grown[1:], b"", b"new\n" + old, old[:-1]])
        versions.append((number, path, now[path]))
    rows = []
    for number, path, data in versions:
        with open(f"{tmp}/{number}", "wb") as f:
            f.write(gzip.compress(data) if path.endswith(".gz") else data)
        rows.append((1, path, number, number, f"file://{tmp}/{number}"))
    df = spark.createDataFrame(rows, "dir_id long, path string, file_id long, seen_at long, place string")
    for low, high in zip((0, *cuts), (*cuts, 1)):
        df.where(F.col("file_id").between(int(60 * low), int(60 * high) - 1)).coalesce(1).write.mode("append").parquet(f"{tmp}/in")
        follow.follow_files(spark.readStream.schema(df.schema).parquet(f"{tmp}/in"), ffs.MountTable(), f"file://{tmp}/job", place="place")
    got = sorted((x.path, x.generation, x.line_no, x.line, x.file_id) for x in follow.loaded_lines(spark, f"file://{tmp}/job").collect())
    assert got == plain(versions)


def test_only_what_was_appended_is_read(tmp):
    class Counted:
        def __init__(self, path):
            import pyarrow as pa
            self.f, self.read_bytes = pa.OSFile(path), 0
            self.seek, self.size = self.f.seek, self.f.size

        def read(self, n):
            data = self.f.read(n)
            self.read_bytes += len(data)
            return data

        def read_at(self, n, at):
            data = self.f.read_at(n, at)
            self.read_bytes += len(data)
            return data

    at = follow.Position()
    with open(f"{tmp}/big", "wb") as f:
        f.write(b"line\n" * 2_000_000 + b"unfin")
    assert sum(len(lines) for _, lines, ended in at.lines(Counted(f"{tmp}/big")) if ended) == 2_000_000
    with open(f"{tmp}/big", "ab") as f:
        f.write(b"ished\nmore\n")
    again = Counted(f"{tmp}/big")
    assert at.continued_by(again)
    assert [x for x in at.lines(again) if x[1]] == [(2_000_000, [b"unfinished", b"more"], True)]
    assert again.read_bytes < 5 * follow.CHECKED
