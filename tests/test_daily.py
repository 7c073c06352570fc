"""Daily files after any order of delivery against a plain grouping."""

import datetime as dt
import hashlib
import os
import random


from ferry import fs as ffs
from ferry.streaming.daily import daily_receipts, keep_daily_files


def test_late_and_repeated_records(spark, tmp):
    r = random.Random(8)
    start = dt.datetime(2026, 3, 2, 20, tzinfo=dt.timezone.utc)
    rows = [(i, r.choice("ab"), r.choice([None] + [start + dt.timedelta(hours=r.randint(0, 60))] * 9), r.choice([None, "", "é x ", "two\nlines"])) for i in range(200)]
    want = {}
    for seq, channel, ts, payload in rows:
        if payload is not None:
            want.setdefault(f"{channel}/{ts:%Y%m%d}.csv" if ts else f"{channel}/undated.csv", []).append((seq, payload))
    late = next(x for x in rows if x[3] is not None and x[2])
    parts = [[x for x in rows if x is not late][i::3] for i in range(3)]
    parts[1] += parts[0][:40] + parts[1][:5]
    schema, job = "seq long, channel string, ts timestamp, payload string", f"file://{tmp}/job"
    changed = []
    for part in [*parts, [late, late]]:
        before = {f: os.stat(f"{tmp}/out/{f}").st_mtime_ns for f in want if os.path.exists(f"{tmp}/out/{f}")}
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{tmp}/in")
        keep_daily_files(spark.readStream.schema(schema).parquet(f"{tmp}/in"), ffs.MountTable(), f"file://{tmp}/out", job)
        changed = [f for f in want if before.get(f) != os.stat(f"{tmp}/out/{f}").st_mtime_ns] if len(before) == len(want) else []
    assert changed == [f"{late[1]}/{late[2]:%Y%m%d}.csv"]  # a late record touches its own file alone
    got = daily_receipts(spark, job).collect()
    assert len(got) == len(want)
    for x in got:
        own = sorted(want[x.file_name])
        data = "".join(p + "\n" for _, p in own).encode()
        with open(f"{tmp}/out/{x.file_name}", "rb") as f:
            assert f.read() == data
        assert (x.n_rows, x.size, x.first_seq, x.last_seq, x.md5) == (len(own), len(data), own[0][0], own[-1][0], hashlib.md5(data).hexdigest())
        assert (x.day is None) == x.file_name.endswith("undated.csv") and (x.day is None or f"{x.day:%Y%m%d}" in x.file_name)
