"""Rolling export keeps every row, whatever its group, and never lets one group replace another's file."""

import hashlib

import pytest

from ferry import fs
from ferry.operators import rolling, writer
from ferry.plans import export as ex
from ferry.plans.workspace import run_dir


def test_rows_without_a_group_are_kept(spark):
    df = spark.createDataFrame([(i, None if i % 2 else "a") for i in range(10)], "seq long, ch string")
    got = {r.seq: r.file_no for r in rolling.assign_by_count(df, 2, by=["ch"], order="seq").collect()}
    assert got == {i: i // 4 for i in range(10)}


def test_groups_may_not_share_a_name(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "a", "z")], "seq long, ch string, payload string")
    out = run_dir(spark, "export-test")

    def write(template, job):
        return ex.export(df, fs.MountTable(), f"{out}/{job}", f"{out}/jobs/{job}", ex.Count(1), by=["ch"], template=template)

    with pytest.raises(ValueError, match="same.txt"):
        write("same.txt", "shared")
    assert {(r.ch, r.file_no) for r in write("{ch}.txt", "own").collect()} == {("a", 1), ("b", 0)}


def test_many_tasks_write_one_large_file(spark):
    rows = [(i // 2, i % 3 > 0, f"row {i // 2}") for i in range(6000)]
    df = spark.createDataFrame(rows, "seq long, big boolean, payload string")
    out = run_dir(spark, "export-test")
    staged = writer.stage_files(df, fs.MountTable(), f"{out}/staged", file_cols=["big"], name_col="payload", order_col="seq", payload_col="payload", shared=True).collect()
    assert len(fs.list_children(fs.MountTable(), f"{out}/staged")) > 4  # pieces, and two whole files
    for r in staged:
        want = "".join(f"{text}\n" for _, big, text in rows if big == r.big).encode()
        with fs.open_input(fs.MountTable(), r.staged) as f:
            assert f.read() == want
        assert (r.n_rows, r.size, r.md5) == (want.count(b"\n"), len(want), hashlib.md5(want).hexdigest())
        own = [seq for seq, big, _ in rows if big == r.big]
        assert (r.first_seq, r.last_seq) == (own[0], own[-1])


def test_writers_share_no_row_and_keep_the_order(spark):
    df = spark.createDataFrame([(i, i % 3, f"{i:05}") for i in range(3000)], "seq long, shard long, payload string")
    out = run_dir(spark, "export-test")
    got = ex.export(df, fs.MountTable(), f"{out}/files", f"{out}/job", ex.Single(), by=["shard"], template="file{shard}of3.txt").collect()
    assert {r.file_name for r in got} == {f"file{i}of3.txt" for i in range(3)}
    for r in got:
        with fs.open_input(fs.MountTable(), r.published) as f:
            assert f.read().decode().split() == [f"{i:05}" for i in range(r.shard, 3000, 3)]
    assert len(fs.list_children(fs.MountTable(), f"{out}/files")) == 3
