"""Any backup can be restored, and no content is stored twice."""

import os

import pytest

from ferry import fs as ffs
from ferry.plans import backups, packs


def test_backups_restore_every_state(spark, tmp, monkeypatch):
    mounts, store, state, states = ffs.MountTable(), f"file://{tmp}/store", {}, {}
    os.makedirs(f"{tmp}/in/sub")

    def run(name, **changes):
        for file, data in changes.items():
            path = f"{tmp}/in/{file.replace('_', '/')}"
            state[path] = data
            with open(path, "wb") as f:
                f.write(data)
        paths = spark.createDataFrame([(p,) for p in [*state, *state, None]], "path string")
        return backups.back_up(paths, mounts, store, name, pack_bytes=40).collect()

    stored = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(f"{tmp}/store/contents") for f in fs if f.startswith("pack-"))
    run("d1", a=b"x" * 30, b=b"x" * 30, sub_c=b"", sub_d=b"old")
    states["d1"] = dict(state)
    assert stored() == 33

    with monkeypatch.context() as m:  # stops once the new bytes are packed
        pack = packs.pack_files
        m.setattr(packs, "pack_files", lambda *a: (pack(*a), 1 / 0))
        with pytest.raises(ZeroDivisionError):
            run("d2", a=b"old", sub_d=b"new!")
    assert backups.backups(spark, mounts, store) == ["d1"] and stored() == 37
    with pytest.raises(ValueError):
        backups.restore(spark, mounts, store, "d2")
    done = run("d2")
    states["d2"] = dict(state)
    assert stored() == 37
    run("d3", b=b"x" * 30)
    states["d3"] = dict(state)
    assert sorted(run("d2", a=b"later")) == sorted(done) and stored() == 37

    for name, want in states.items():
        assert {r.path: bytes(r.content) for r in backups.restore(spark, mounts, store, name).collect()} == want
    top, sub = f"{tmp}/in", f"{tmp}/in/sub"
    assert sorted(map(tuple, backups.backup_changes(spark, mounts, store).collect())) == [
        ("d1", top, 2, 60, 2, 30), ("d1", sub, 2, 3, 2, 3), ("d2", top, 2, 33, 1, 0), ("d2", sub, 2, 4, 1, 4),
        ("d3", top, 2, 33, 0, 0), ("d3", sub, 2, 4, 0, 0)]
