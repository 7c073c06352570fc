"""Mix sources to target weights by entropy balancing.

Of all rates that bring every source to its target number of words, the mix
takes those closest to one copy of everything, in relative entropy over words.
Weighting sources anew would also shift the corpus towards the text lengths of
the favoured sources, so the words in short, middling and long documents are
balanced too: each length band is held near its share of the sources' words.
Sources that are taken whole leave no choice and have no part in this.

The dual of that problem is convex, with one multiplier per source and one per
band, and a document's rate is the exponential of their sum, at most the limit
of copies.  Source multipliers follow from those of the bands within each
source's row.  Newton steps find the multipliers of the bands from gradients
and second derivatives that Spark sums up over all sources.  Rates become whole
copies by a hash of the id, and a few single documents close the gap that is
left.  Column expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.tables import stored

NEWTON_STEPS = 30
#: Length bands: 0 to 3 words, then each up to four times as long as the one before; the last has no end.
BANDS = 16
#: A band whose multiplier is z may miss its share by this fraction times z, so that a solution always exists.
SLACK = 0.25


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_band(size: Column) -> Column:
    """The band of a document by its number of words, from 0."""
    return F.least(F.shiftright(F.length(F.bin(size)) - 1, 1), F.lit(BANDS - 1))


@dataclass
class Mix:
    """A planned mix: levels per source, tilts per length band and the documents that close the gap."""

    sizes: DataFrame    # id, src, size: one row per document
    sources: DataFrame  # src, source_size, target, level: one row per source
    tilts: list[float]  # one factor per length band
    moves: DataFrame    # moved, move: documents with one copy more (1) or less (-1)
    most: int

    def apply(self, docs: DataFrame, id_: Column, source: Column, size: Column) -> DataFrame:
        """(row, source_size, target, rate, copies) for each row of `docs`; `row` holds its columns."""
        rows = docs.select(F.struct("*").alias("row"), id_.alias("id"), source.alias("of"), size.alias("size"))
        out = rows.join(self.sources, F.col("of").eqNullSafe(F.col("src")), "left").join(self.moves, F.col("id") == F.col("moved"), "left") \
            .withColumn("rate", _rate(F.col("level"), F.col("size"), self.tilts, self.most))
        copies = _copies(F.col("rate"), F.col("id")) + F.coalesce("move", F.lit(0))
        return out.select("row", "source_size", "target", "rate", F.greatest(F.lit(0), F.least(F.lit(self.most), copies)).cast("int").alias("copies"))


def _rate(level: Column, size: Column, tilts: list[float], most: int) -> Column:
    return F.least(F.lit(float(most)), level * F.get(F.lit(tilts), length_band(size)))


def _chance(key: Column) -> Column:
    """A number from 0 to 1 that depends on the id alone, so reruns agree."""
    return F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _copies(rate: Column, key: Column) -> Column:
    return (F.floor(rate) + (_chance(key) < rate - F.floor(rate)).cast("int")).cast("int")


def _targets(totals: DataFrame, weights: list[float], share: float, most: int) -> DataFrame:
    """Word targets per source: shares by weight, with no source above `most` times its size.

    The level at which all targets add up is found in one pass over the
    sources by the share at which each would reach its own bound.
    """
    turn = F.row_number().over(Window.orderBy(F.col("src").asc_nulls_last())) - 1
    w = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights)).cast("int") + 1)) \
        .withColumn("bound", most * F.col("source_size").cast("double"))
    order = Window.orderBy((F.col("bound") / F.col("weight")).asc(), F.col("src").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = w.withColumn("rest", share * F.sum("source_size").over(every) - (F.sum("bound").over(upto) - F.col("bound"))) \
        .withColumn("heavy", F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight"))
    level = F.col("rest") / F.col("heavy")
    fits = level <= F.col("bound") / F.col("weight") * (1 + 1e-12)
    w = w.withColumn("level", F.min(F.when(fits, F.struct(F.col("heavy") * -1, level.alias("at")))).over(every)["at"])
    return w.select("src", "source_size", F.least("bound", F.col("weight") * F.col("level")).alias("target"))


def _levels(totals: DataFrame, tilts: list[float], most: int) -> DataFrame:
    """`totals` with `level`: the factor at which a source meets its target, given the bands' tilts.

    Bands that reach `most` copies are set apart until no more do; each turn
    raises the level, so there are at most as many turns as bands.
    """
    bands = F.arrays_zip(F.col("words").alias("w"), F.lit(tilts).alias("t"))
    add = lambda of: F.aggregate(bands, F.lit(0.0), lambda a, b: a + of(b["w"], b["t"]))

    def raised(level: Column, _: Column) -> Column:
        full = lambda t: level * t >= most
        open_ = add(lambda w, t: F.when(full(t), 0.0).otherwise(w * t))
        left = F.col("target") - most * add(lambda w, t: F.when(full(t), w).otherwise(0.0))
        return F.when((open_ > 0) & (left > 0), F.greatest(level, left / open_)).otherwise(level)

    solved = F.aggregate(F.sequence(F.lit(0), F.lit(BANDS)), F.lit(0.0), raised)
    whole = F.col("target") >= most * F.col("source_size") * (1 - 1e-12)
    return totals.withColumn("level", F.when(F.col("source_size") == 0, 1.0).when(whole, 1.001 * most / min(tilts)).otherwise(solved))


def _balance(totals: DataFrame, most: int) -> list[float]:
    """The bands' tilts, by Newton steps on the dual.

    Spark adds up over all sources how many words each band has at the present
    tilts, and how that would change; at most BANDS squared sums come back.
    """
    open_ = totals.where(F.col("target") < most * F.col("source_size") * (1 - 1e-12))
    words, target = np.zeros(BANDS), 0.0
    for r in open_.select("target", F.posexplode("words").alias("band", "w")).groupBy("band").agg(F.sum("w").alias("w"), F.sum("target").alias("t")).collect():
        words[r["band"]], target = r["w"], r["t"]
    used = np.flatnonzero(words)
    if len(used) < 2:
        return [1.0] * BANDS
    goal, n = words[used] / words.sum() * target, len(used)
    places, z = F.lit(list(range(n))), np.zeros(BANDS)
    cell = lambda i, j, v: F.struct(i.alias("i"), j.alias("j"), v.alias("v"))
    for _ in range(NEWTON_STEPS):
        bands = F.transform(F.lit(used.tolist()), lambda i: F.struct(F.get("words", i).alias("w"), F.get(F.lit(np.exp(z).tolist()), i).alias("t")))
        at = lambda level: F.transform(bands, lambda b: F.struct((b["w"] * F.least(F.lit(float(most)), level * b["t"])).alias("taken"),
                                                                 F.when(level * b["t"] < most, b["w"] * level * b["t"]).otherwise(0.0).alias("slope")))

        def sums(x: Column) -> Column:
            every = F.array(F.aggregate(x, F.lit(0.0), lambda a, b: a + b["slope"]))
            pairs = F.flatten(F.transform(every, lambda e: F.flatten(F.transform(places, lambda i: F.transform(places, lambda j: cell(
                i, j, F.when(e > 0, F.get(x, i)["slope"] * F.get(x, j)["slope"] / e).otherwise(0.0)))))))
            return F.concat(F.transform(places, lambda i: cell(i, F.lit(n), F.get(x, i)["slope"])),
                            F.transform(places, lambda i: cell(i, F.lit(n + 1), F.get(x, i)["taken"])), pairs)

        # one-element arrays keep a value for many uses
        cells = F.flatten(F.transform(F.transform(F.array("level"), at), sums))
        m = np.zeros((n, n + 2))
        for r in _levels(open_, np.exp(z).tolist(), most).select(F.inline(cells)).where("v != 0").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
            m[r["i"], r["j"]] = r["v"]
        miss = m[:, -1] - goal + SLACK * goal * z[used]
        if np.abs(miss).max() <= 1e-9 * target:
            break
        z[used] -= np.clip(np.linalg.solve(np.diag(m[:, -2] + SLACK * goal) - m[:, :-2], miss), -1, 1)
    return np.exp(np.round(z, 6)).tolist()  # sums may differ in their last digits from run to run


def plan_mix(docs: DataFrame, weights: list[float], share: float = 1.0, most: int = 2, id_col: str = "doc_id",
             source_col: str = "source", text_col: str = "text") -> Mix:
    """Plan a mix of `share` times all words of `docs`.

    Sources in code-point order, null last, take the weights in turn, repeating
    them.  No target is above `most` times its source's size, and what that
    leaves over goes to the others by weight.  A null or empty text has size 0
    and any number of copies.  Ids are expected to differ; rows that repeat one
    are drawn by the same number.  An empty table gives an empty mix.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("src"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    parts = sizes.groupBy("src", length_band(F.col("size")).alias("band")).agg(F.sum("size").alias("words"))
    totals = parts.groupBy("src").agg(F.sum("words").alias("source_size"), F.map_from_entries(F.collect_list(F.struct("band", "words"))).alias("by"))
    goal = _targets(totals.select("src", "source_size"), weights, share, most).withColumnRenamed("src", "s").drop("source_size")
    by_band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.coalesce(F.try_element_at("by", i), F.lit(0)).cast("double"))
    totals = stored(totals.join(goal, F.col("src").eqNullSafe(F.col("s"))).select("src", "source_size", "target", by_band.alias("words")), "mix-totals")
    tilts = _balance(totals, most)
    sources = stored(_levels(totals, tilts, most).drop("words"), "mix-sources")

    drawn = sizes.join(sources.withColumnRenamed("src", "s"), F.col("src").eqNullSafe(F.col("s"))) \
        .withColumn("copies", _copies(_rate(F.col("level"), F.col("size"), tilts, most), F.col("id")))
    # one candidate per source, direction and step of about a hundredth in size
    one = lambda fits: F.min_by(F.when(fits, F.struct("id", "size")), F.when(fits, _chance(F.col("id"))))
    by_size = drawn.where("size > 0").groupBy("src", F.floor(F.log2("size") * 64).alias("step")).agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        one(F.col("copies") < most).alias("more"), one(F.col("copies") > 0).alias("less"))
    per = by_size.groupBy("src").agg((F.first("target") - F.sum("taken")).alias("gap"),
                                     F.sort_array(F.collect_list(F.struct("step", "more", "less")), asc=False).alias("c"))
    kind = dict(sizes.dtypes)["id"]

    def close(acc: Column, c: Column) -> Column:
        who = F.when(F.col("gap") > 0, c["more"]).otherwise(c["less"])
        fits = (who["size"] <= acc["left"] + 0.5) & who["id"].isNotNull()
        return F.when(fits, F.struct((acc["left"] - who["size"]).alias("left"), F.array_append(acc["ids"], who["id"]).alias("ids"))).otherwise(acc)

    start = F.struct(F.abs("gap").alias("left"), F.array().cast(f"array<{kind}>").alias("ids"))
    moves = per.select(F.explode(F.aggregate("c", start, close, lambda a: a["ids"])).alias("moved"), F.signum("gap").cast("int").alias("move"))
    return Mix(sizes, sources, tilts, stored(moves.dropDuplicates(["moved"]), "mix-moves"), most)


def mixed_sizes(docs: DataFrame, weights: list[float], share: float, most: int = 2, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, size, source_size, target, copies, taken, rate) for each row of `docs`; see `plan_mix`."""
    mix = plan_mix(docs, weights, share, most, id_col, source_col, text_col)
    out = mix.apply(mix.sizes, F.col("id"), F.col("src"), F.col("size"))
    return out.select(F.col("row.id").alias(id_col), "row.size", "source_size", "target", "copies", (F.col("row.size") * F.col("copies")).alias("taken"), "rate")


def mixed(docs: DataFrame, weights: list[float], share: float, most: int = 2, id_col: str = "doc_id",
          source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it; columns stay as they are."""
    mix = plan_mix(docs, weights, share, most, id_col, source_col, text_col)
    out = mix.apply(docs, F.col(id_col), F.col(source_col), word_count(F.col(text_col)))
    return out.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
