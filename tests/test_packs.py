"""Packs keep every file's bytes and the bounds on their sizes and number."""

import os
import random

import pytest

from ferry import fs as ffs
from ferry.plans import packs


@pytest.mark.parametrize("sizes", [[0, 0], [50, 50, 50, 1], [51, 300, 0], [random.Random(5).choice([0, 1, 7, 20, 49, 50, 51, 99, 100, 101, 400]) for _ in range(150)], []])
def test_packed_files_come_back(spark, tmp, sizes):
    os.makedirs(f"{tmp}/in")
    content = {f"{tmp}/in/é {i}%.bin": os.urandom(n) for i, n in enumerate(sizes)}
    for path, data in content.items():
        with open(path, "wb") as f:
            f.write(data)
    rows = [(p, len(c)) for p, c in content.items()]
    files = spark.createDataFrame(rows + rows[:2] + [(None, 5)], "path string, size long")
    mounts, out, job = ffs.MountTable(), f"file://{tmp}/out", f"file://{tmp}/job"
    index = packs.pack_files(files, mounts, out, job, pack_bytes=100)
    got = packs.unpack_files(index, mounts, out).collect()
    assert {r.path: bytes(r.content) for r in got} == content and len(got) == len(content)

    inside = {}
    for r in sorted(got, key=lambda r: (r.pack_no, r.offset, r.size)):
        held = inside.setdefault(r.pack_no, [])
        assert r.offset == sum(held)
        held.append(r.size)
    assert sorted(inside) == list(range(len(inside))) and len(inside) <= 2 * sum(sizes) / 100 + 1
    assert all(sum(s) <= 100 or sum(n > 0 for n in s) == 1 for s in inside.values())
    names = sorted(os.listdir(f"{tmp}/out")) if sizes else []
    assert names == [f"pack-{i:08d}" for i in range(len(inside))]

    for path in content:
        os.remove(path)
    assert sorted(packs.pack_files(files, mounts, out, job, pack_bytes=100).collect()) == sorted(index.collect())
    if sizes:  # one file alone, with all other packs gone
        one = max(got, key=lambda r: r.pack_no)
        for name in names[:-1]:
            os.remove(f"{tmp}/out/{name}")
        assert packs.unpack_files(index.where(index.path == one.path), mounts, out).first().content == one.content
