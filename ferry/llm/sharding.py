"""Deal rows to weighted shards by descending a tree of regions, racks and shards.

At each level every child draws a straw from a hash of the row's key and the
child's name, scaled by the child's weight, and the shortest straw wins.  A
row's place thus depends on its key and the tree alone.  If a weight changes,
only straws on the way to that shard change: a heavier subtree takes rows into
itself, a lighter one gives some up, and rows elsewhere stay where they are.
Column expressions only.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.tables import stored


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; shards are numbered by their place in the list."""

    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Shards of equal weight: `shards` in each of the racks, `racks` in each region."""
    return [Shard(f"region-{a}", f"rack-{b}") for a in range(regions) for b in range(racks) for _ in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree and one more shard in a region of its own: all rows that move, move into that shard."""
    taken = {s.region for s in tree}
    name = next(n for i in range(len(taken) + 1) if (n := f"region-{len(taken) + i}") not in taken)
    return [*tree, Shard(name, "rack-0", weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that a key belongs to.

    Equal keys share a shard; null is a key like any other.  Shards without
    weight get nothing.
    """
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for number, s in enumerate(tree):
        if s.weight < 0:
            raise ValueError("a shard's weight is negative")
        for parent, child in (("", s.region), (s.region, f"{s.region}/{s.rack}"), (f"{s.region}/{s.rack}", str(number))):
            if s.weight:
                children[parent][child] += s.weight
    if not children:
        raise ValueError("no shard has any weight")
    levels = F.create_map(*(x for parent, own in children.items() for x in (
        F.lit(parent), F.array(*(F.struct(F.lit(name).alias("name"), F.lit(w).alias("weight")) for name, w in own.items())))))
    key = key.cast("string")

    def straw(parent: Column, child: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, parent, child["name"]), 12)
        return -F.log((draw + 0.5) / float(1 << 52)) / child["weight"]

    at = F.lit("")
    for _ in range(3):
        at = _shortest(levels, at, straw)
    return at.cast("int")


def _shortest(levels: Column, parent: Column, straw) -> Column:
    """The child with the shortest straw; the parent is worked out once, as the only entry of an array."""
    pick = lambda p: F.array_min(F.transform(F.element_at(levels, p), lambda c: F.struct(straw(p, c).alias("straw"), c["name"].alias("name"))))["name"]
    return F.transform(F.array(parent), pick)[0]


def assign_shards(docs: DataFrame, tree: list[Shard], key_col: str = "doc_id") -> DataFrame:
    """`docs` with `shard` and `slot`, the row's place in its shard, from 0 without gaps.

    Columns of these names are replaced, all others stay.  Repeated rows each
    get a slot of their own.  The rows with their shards are kept in shared
    storage, so that slots hold however often the result is read; select the
    columns that are needed first.  Slots are counted within the parts that
    wrote the rows, and each part starts where the one before it ends, so that
    no task sees a whole shard.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = stored(docs.select(shard_of(F.col(key_col), tree).alias("shard"), F.monotonically_increasing_id().alias("at"),
                              F.struct(*kept).alias("row")), "shards").withColumn("part", F.shiftright("at", 33))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows")).select("shard", "part", F.coalesce(before, F.lit(0)).alias("start"))
    return rows.withColumn("inside", inside).join(starts, ["shard", "part"]).select("row.*", "shard", (F.col("start") + F.col("inside")).alias("slot"))
