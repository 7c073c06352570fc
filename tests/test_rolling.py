import random


from ferry.operators import rolling


def records(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for i in range(n):
        seq += rnd.choice([1, 1, 2, 5])
        copies = 2 if rnd.random() < 0.05 else 1  # repeated deliveries share seq
        for _ in range(copies):
            rows.append((seq, rnd.choice(["a", "b", "c"]), rnd.choice([True, False, None, False]),
                         rnd.choice(["n1", "n1", "n2"])))
    return spark.createDataFrame(rows, "seq long, ch string, mark boolean, name string"), rows


def brute(rows, by_channel, rule):
    out = {}
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[1] if by_channel else None, []).append(r)
    for g, rs in groups.items():
        out[g] = sorted(zip([r[0] for r in rs], rule(rs)))
    return out


def got(df, by_channel):
    res = {}
    for r in df.collect():
        res.setdefault(r["ch"] if by_channel else None, []).append((r["seq"], r["file_no"]))
    return {k: sorted(v) for k, v in res.items()}


def test_count(spark):
    df, rows = records(spark)
    for by in (False, True):
        out = rolling.assign_by_count(df, 7, by=["ch"] if by else [], order="seq")
        exp = brute(rows, by, lambda rs: [i // 7 for i in range(len(rs))])
        assert got(out, by) == exp


def test_marker(spark):
    df, rows = records(spark)

    def rule(rs):
        f, out = 0, []
        for r in rs:
            out.append(f)
            if r[2]:
                f += 1
        return out

    out = rolling.assign_on_marker(df, "mark", order="seq")
    exp = brute(rows, False, rule)
    # copies are identical rows; compare multisets per seq
    assert got(out, False) == exp


def test_change(spark):
    df, rows = records(spark)

    def rule(rs):
        f, prev, out = -1, None, []
        for r in rs:
            if r[3] != prev:
                f += 1
            prev = r[3]
            out.append(f)
        return out

    for by in (False, True):
        out = rolling.assign_on_change(df, "name", by=["ch"] if by else [], order="seq")
        assert got(out, by) == brute(rows, by, rule)


def test_marker_count(spark):
    df, rows = records(spark)

    def rule(rs):
        f, n, out = 0, 0, []
        for r in rs:
            out.append(f)
            n += 1
            if r[2] or n == 4:
                f, n = f + 1, 0
        return out

    out = rolling.assign_marker_count(df, "mark", 4, order="seq")
    assert got(out, False) == brute(rows, False, rule)


def test_bytes_rule_matches_recurrence():
    rule = rolling.BytesRule(100)
    lengths = [39, 29, 26, 27, 26, 31, 34, 31, 33, 34, 39, 37, 36, 35, 36, 34]
    files, cur, st = [], [], rule.start()
    for n in lengths:
        cur.append(n)
        if rule.after(st, {}, n):
            files.append(cur)
            cur, st = [], rule.start()
    if cur:
        files.append(cur)
    assert [len(f) for f in files] == [3, 3, 3, 2, 2, 2, 1]
    assert [sum(f) + len(f) for f in files] == [97, 87, 101, 75, 75, 73, 35]


def test_limits_are_checked():
    import pytest
    with pytest.raises(ValueError):
        rolling.BytesRule(-1)
    with pytest.raises(ValueError):
        rolling.TimeRule("ts", -5)


def test_time_rule_anchor():
    import datetime as dt
    rule = rolling.TimeRule("ts", 3600)
    st = rule.start()
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    cuts = [rule.before(st, {"ts": v}) for v in
            [None, t0, t0 + dt.timedelta(minutes=59), None, t0 - dt.timedelta(hours=5),
             t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1, minutes=30)]]
    assert cuts == [False, False, False, False, False, True, False]
