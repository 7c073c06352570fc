"""Files cut in parallel chunks against one plain pass in Python."""

import datetime as dt
import random

import numpy as np
import pytest

from ferry import fs as ffs
from ferry.operators import chained, rolling
from ferry.plans import export as ex

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def plain(rows, rule):
    """(first seq, rows, anchor, by marker) of each file; rows: seq, length, ts, mark."""
    files, state, cur = [], rule.start(), None
    for seq, n, ts, mark in rows:
        row = {"ts": ts, "mark": mark}
        if rule.before(state, row) and cur:
            files.append(cur)
            cur = None
        cur = cur or [seq, 0, None, False]
        cur[1] += 1
        cur[2] = state.get("anchor")
        if rule.after(state, row, n):
            cur[3] = bool(rule.marker and mark)
            files.append(cur)
            cur, state = None, rule.start()
    return files + [cur] if cur else files


RULES = [rolling.BytesRule(100), rolling.BytesRule(400, marker="mark"), rolling.BytesRule(0, marker="mark"), rolling.BytesRule(37, overhead=0),
         rolling.TimeRule("ts", 900), rolling.TimeRule("ts", 3000, "mark"), rolling.TimeRule("ts", 0), rolling.TimeRule("ts", 0, "mark")]


def made_up(r, n, marks):
    rows, t = [], 0
    for i in range(n):
        t += r.choice([0, 20, 60, 700])
        late = r.choice([0] * 9 + [5000])
        ts = None if r.random() < 0.1 else int((START + dt.timedelta(seconds=t - late)).timestamp()) * 1_000_000
        rows.append((i, r.choice([0, 3, 30, 60, 500]), ts, r.random() < marks))
    return rows


@pytest.mark.parametrize("rule", RULES)
def test_step_functions_follow_the_plain_pass(rule):
    import pyarrow as pa
    r = random.Random(11)
    for n, marks in ((60, 0.1), (200, 0.0), (200, 0.02), (1, 0.5)) * 8:
        rows = made_up(r, n, marks)
        cuts = sorted(r.sample(range(1, n), min(n - 1, r.randint(0, 12))))
        chunks = []
        for a, b in zip([0, *cuts], [*cuts, n]):
            seq, size, ts, mark = zip(*rows[a:b])
            chunks.append(rule.chunk(pa.table({rolling.LENGTH: pa.array(size), "ts": pa.array(ts, pa.int64()), "mark": pa.array(mark)})))
        want = [f[0] for f in plain(rows, rule)]
        x, before, starts = rule.first, 0, []
        whole = None
        for a, c in zip([0, *cuts], chunks):
            mine = c.follow(x)[0]
            starts += [a + int(s) for s in mine]
            whole = c.steps() if whole is None else whole.then(c.steps())
            (x,), (files,) = (v.tolist() for v in c.steps()(np.array([x])))
            before += files
            assert before == len(starts)
            assert [v.tolist() for v in whole(np.array([rule.first]))] == [[x], [before]]
        assert [0] + [s for s in starts if s < n] == want


@pytest.mark.parametrize("policy", [ex.Bytes(100), ex.Time("ts", 900, "mark")])
def test_files_of_a_hot_channel(spark, tmp, policy):
    r = random.Random(5)
    rule = rolling.BytesRule(100) if isinstance(policy, ex.Bytes) else rolling.TimeRule("ts", 900, "mark")
    rows = {c: made_up(r, n, 0.02) for c, n in (("hot", 900), ("small", 30), (None, 5))}
    data = [(seq, c, "é" * (n // 2) + "x" * (n % 2), None if ts is None else dt.datetime.fromtimestamp(ts / 1e6, dt.timezone.utc), mark or None)
            for c, part in rows.items() for seq, n, ts, mark in part]
    data.append((10**15, "hot", "far away", None, None))
    rows["hot"].append((10**15, 8, None, None))
    df = spark.createDataFrame(data, "seq long, channel string, payload string, ts timestamp, mark boolean").repartition(5)
    df = df.withColumn("name", ex.F.coalesce("channel", ex.F.lit("none")))
    got = ex.export(df, ffs.MountTable(), f"file://{tmp}/out", f"file://{tmp}/job", policy, by=["name"], template="{name}-%FILENUM", chunk_rows=25).collect()
    for c, part in rows.items():
        mine = sorted((x for x in got if x.name == (c or "none")), key=lambda x: x.file_no)
        assert [x.file_no for x in mine] == list(range(len(mine)))
        micros = lambda t: None if t is None else int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert [(x.first_seq, x.n_rows, micros(x.open_ts), x.by_marker) for x in mine] == [tuple(f) for f in plain(part, rule)]
        assert mine[0].file_name == f"{c or 'none'}-0"


def test_chunks_hold_as_many_rows_where_values_have_gaps(spark):
    df = spark.range(6000).selectExpr("id + (id div 2000) * 1000000000 AS seq")
    sizes = [r["count"] for r in chained.scan.add_buckets(df, "seq", buckets=12).groupBy(chained.scan.BUCKET).count().collect()]
    assert len(sizes) == 12 and max(sizes) < 1000
