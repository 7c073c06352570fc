"""Movement between trees, shares against weights, and slots without gaps."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ferry.llm.sharding import Shard, assign_shards, even_tree, shard_of, with_new_region


def test_rows_move_only_into_what_grows(spark):
    tree = even_tree(2, 2, 4)
    heavier = [*tree[:5], Shard(tree[5].region, tree[5].rack, 3.0), *tree[6:]]
    keys = spark.range(40000).select("id", shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), with_new_region(tree)).alias("one_more"),
                                     shard_of(F.col("id"), heavier).alias("heavy"))
    rows = keys.collect()
    assert {r.one_more for r in rows if r.one_more != r.old} == {16}
    assert abs(sum(r.one_more == 16 for r in rows) - 40000 / 17) < 250
    place = lambda n: (tree[n].region, tree[n].rack)
    for r in rows:
        if r.heavy != r.old:  # into the region; within it only into the rack; within that only into the shard
            assert tree[r.heavy].region == tree[5].region
            if tree[r.old].region == tree[5].region:
                assert place(r.heavy) == place(5)
            if place(r.old) == place(5):
                assert r.heavy == 5
    share = Counter(r.heavy for r in rows)
    assert abs(share[5] - 40000 * 3 / 18) < 350 and all(abs(share[i] - 40000 / 18) < 300 for i in range(16) if i != 5)


def test_slots_have_no_gaps(spark):
    tree = [Shard("a", "x"), Shard("a", "x", 0.0), Shard("b", "x", 2.0)]
    rows = [(None if i % 3 == 0 else i % 50, "old", i) for i in range(3000)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, shard string, part int").repartition(7), tree).collect()
    slots, by_key = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        by_key[r.doc_id].add(r.shard)
    assert set(slots) == {0, 2} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_key.values()) and sorted(r.part for r in got) == list(range(3000))
    assert assign_shards(spark.createDataFrame([], "doc_id long"), tree).collect() == []
