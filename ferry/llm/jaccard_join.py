"""Find near-duplicate texts: all pairs whose word n-gram sets are similar enough, and the groups they form.

Sets are ordered by one rule for the whole corpus: n-grams of a single text
first, common ones last.  Two similar sets must then share something near their
front, so only fronts are compared:

- **Light** sets enumerate all pairs of n-grams of their front.  Two light sets
  that are similar share such a pair, which unrelated texts seldom do.
- **Heavy** sets have too many pairs; they post single n-grams to inverted lists,
  which are scanned.  Light sets near the boundary post to these lists too.

The boundary is the size at which the estimated number of rows for pairs and
for scanned lists is least.  Texts that meet in a list are gathered around the
list's least member, so texts that meet in many lists are still compared once
or twice, exactly and on their whole sets, and a group of similar texts never
becomes a row for each of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm import words as W
from ferry.llm.tables import cut, joined, stored
from ferry.operators.components import components
from ferry.session import ship_package

#: N-grams are told apart by so many bits, which leaves room for a text's place in its batch.
GRAM_BITS = 50
#: An n-gram is common if so many texts hold it; the order knows this many of the most common ones.
COMMON, MOST_COMMON = 16, 200_000
#: Largest bitmap of the n-grams that more than one text holds, in bits; beyond it the order gets coarser, not wrong.
LARGEST_MAP = 1 << 30
#: Above this size the pairs of a front outnumber any list.
LARGEST_LIGHT = 64
#: Text that a worker turns into sets at once.
BATCH_BYTES = 3 << 20
#: Texts and n-grams that one comparison task holds.
BLOCK_TEXTS, BLOCK_GRAMS = 2000, 1_500_000
_MUL = np.uint64(0xD6E8FEB86659FD93)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every word n-gram; a text of fewer words has its whole word sequence as one."""
    w = W.words_of(texts, lower=True)
    grams, owner = W.ngrams(w.hashes, n), w.owner()
    inside = owner[:len(grams)] == owner[n - 1:] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((w.counts > 0) & (w.counts < n))
    h = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        more = w.counts[short] > k
        h[more] = h[more] * _MUL + w.hashes[w.first[short[more]] + k]
    return np.concatenate([owner[:len(grams)][inside], short]), np.concatenate([grams[inside], W.mix(h ^ W.mix(w.counts[short].astype(np.uint64)))])


class Sets:
    """The different n-grams of each text of a batch, sorted."""

    def __init__(self, texts: pa.Array, n: int):
        owner, gram = shingles(texts, n)
        key = np.sort(owner.astype(np.uint64) << np.uint64(GRAM_BITS) | gram >> np.uint64(64 - GRAM_BITS))
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        key = key[new]
        self.owner = (key >> np.uint64(GRAM_BITS)).astype(np.int64)
        self.gram = key & np.uint64((1 << GRAM_BITS) - 1)
        self.first = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.size = np.diff(self.first)
        run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(self.gram + _MUL), dtype=np.uint64)])
        self.print = W.mix(run[self.first[1:]] - run[self.first[:-1]] + self.size.astype(np.uint64)).view(np.int64)


class Order:
    """Where an n-gram stands: 0 if one text alone has it, 1 if several do, above that by how common it is."""

    def __init__(self, shared: np.ndarray, common: np.ndarray):
        self.shared = shared  # a bitmap over the leading bits of n-grams, as bytes
        self.place = np.argsort(common)  # common: from less to more common
        self.common = common[self.place]

    def __call__(self, gram: np.ndarray) -> np.ndarray:
        bit = (gram >> np.uint64(GRAM_BITS + 1 - (len(self.shared) * 8).bit_length())).astype(np.int64)
        late = (self.shared[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(np.int64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, gram), len(self.common) - 1)
            late = np.where(self.common[at] == gram, self.place[at] + 2, late)
        return late


def fronts(s: Sets, order: Order, percent: int, light: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) of every front: pairs for sets smaller than `light`, single n-grams for others and those near it.

    N-grams of a single text take up places at the front but meet nothing, so they post nothing.
    """
    late = order(s.gram)
    met = np.flatnonzero(late)
    met = met[np.lexsort((s.gram[met], late[met], s.owner[met]))]
    owner, gram = s.owner[met], s.gram[met]
    count = np.bincount(owner, minlength=len(s.size))
    first = np.cumsum(count) - count
    at = np.arange(len(met)) - first[owner] + (s.size - count)[owner]
    spare = s.size - -(-percent * s.size // 100)  # what a similar set may lack
    single = (s.size > 1) & (100 * s.size >= percent * light)
    keep = single[owner] & (at <= spare[owner])
    who, sig = [owner[keep]], [gram[keep]]
    small = (s.size > 1) & (s.size < light)
    for step in range(1, int(spare[small].max(initial=0)) + 2):
        a = np.flatnonzero(small[owner] & (at + step <= spare[owner] + 1))
        a = a[a + step < len(owner)]
        a = a[owner[a] == owner[a + step]]
        who.append(owner[a])
        sig.append(W.mix(gram[a] * _MUL + gram[a + step]))
    return np.concatenate(who), np.concatenate(sig)


def _overlaps(sizes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Number of common n-grams for all pairs of the given sets."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    both = W.repeated(grams)
    owner, (_, column) = owner[both], np.unique(grams[both], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((n, n), np.float32)
    wide = max(1, 8_000_000 // max(n, 1))
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        lo, hi = np.searchsorted(column, [a, a + wide])
        m = np.zeros((n, min(wide, int(column[-1]) + 1 - a)), np.float32)
        m[owner[lo:hi], column[lo:hi] - a] = 1
        out += m @ m.T
    return out


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join whatever `linked` joins, at most one per text."""
    left, out = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], todo = False, [root]
        while todo:
            x = todo.pop()
            near = np.flatnonzero(linked[x] & left)
            left[near] = False
            todo += near.tolist()
            out += [(x, int(y)) for y in near]
    return out


def near_duplicates(docs: DataFrame, percent: int = 75, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, n_links) for each row of `docs`.

    Words are folded from A-Z to a-z.  Two texts link when their intersection
    is at least `percent` hundredths of their union.  component_id is the least
    id reachable over links.  n_links counts the different texts, as sets, that
    a text links with; equal sets are one text.  A null text or one without
    words has no n-grams, links with nothing and is its own component.
    Sets are compared by 64-bit hashes.  A repeated id keeps its rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(LARGEST_MAP, max(1 << 16, 1 << (size // 8).bit_length()))
    ranges = max(1, min(bits // 8, 1 << (size // (16 << 20)).bit_length()))

    def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets' prints and sizes, n-grams with their texts by range (what = 1), and what scanning costs by size (what = 2)."""
        for b in cut(batches, limit=BATCH_BYTES):
            s = Sets(b.column("text"), shingle)
            gram, times = np.unique(s.gram, return_counts=True)
            edge = np.searchsorted(gram, np.arange(ranges + 1, dtype=np.uint64) * np.uint64((1 << GRAM_BITS) // ranges))
            full = np.flatnonzero(np.diff(edge))
            small = np.flatnonzero((s.size > 0) & (s.size <= LARGEST_LIGHT))
            near = np.concatenate([s.gram[s.first[i]:s.first[i + 1]] for i in small]) if len(small) else gram[:0]
            met = times[np.searchsorted(gram, near)] - 1
            scan = np.bincount(np.repeat(s.size[small], s.size[small]), np.where(met < COMMON, met, 0), LARGEST_LIGHT + 1) / b.num_rows
            sizes = np.flatnonzero(scan)
            n, m, k = b.num_rows, len(full), len(sizes)
            blobs = lambda x: pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([W.pack(x(edge[i], edge[i + 1])) for i in full], pa.binary()), pa.nulls(k, pa.binary())])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([0, 1, 2], [n, m, k]).astype(np.int32)), pa.concat_arrays([b.column("id"), pa.nulls(m + k, b.column("id").type)]),
                pa.array(np.concatenate([s.print, full, sizes])), pa.array(np.concatenate([s.size, np.zeros(m), scan[sizes]]).astype(np.float64)),
                blobs(lambda x, y: np.diff(gram[x:y], prepend=np.uint64(0))), blobs(lambda x, y: times[x:y])], ["what", "id", "key", "value", "grams", "times"])

    def shared(table: pa.Table) -> pa.Table:
        """The bitmap of a range's n-grams that several texts hold, and its most common ones."""
        gram = np.concatenate([np.cumsum(W.unpack(g), dtype=np.uint64) for g in table.column("grams").to_pylist()])
        times = np.concatenate([W.unpack(t) for t in table.column("times").to_pylist()])
        order = np.argsort(gram)
        gram, times = gram[order], times[order]
        first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        gram, times = gram[first], np.add.reduceat(times, first)
        several = gram[times > 1] >> np.uint64(GRAM_BITS + 1 - bits.bit_length())
        marks = np.zeros(bits // ranges, np.uint8)
        marks[(several % np.uint64(bits // ranges)).astype(np.int64)] = 1
        top = np.flatnonzero(times >= COMMON)
        top = top[np.argsort(times[top])][-(4 * MOST_COMMON // ranges + 1):]
        return pa.table({"range": table.column("key")[:1], "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary()),
                         "grams": pa.array([W.pack(gram[top])], pa.binary()), "times": pa.array([W.pack(times[top])], pa.binary())})

    seen = stored(rows.mapInArrow(survey, f"what int, id {kind}, key long, value double, grams binary, times binary"), "set-survey")
    prints = seen.where("what = 0").select("id", F.col("key").alias("print"), F.col("value").cast("long").alias("size"))
    found = seen.where("what = 1").select("key", "grams", "times").groupBy("key") \
        .applyInArrow(shared, "range long, marks binary, grams binary, times binary").collect()  # of fixed size, see LARGEST_MAP
    marks = np.zeros((ranges, bits // ranges // 8), np.uint8)
    for r in found:
        marks[r["range"]] = np.frombuffer(r["marks"], np.uint8)
    grams, times = (np.concatenate([np.zeros(0, np.uint64), *(W.unpack(bytes(r[c])) for r in found)]) for c in ("grams", "times"))
    order = Order(marks.reshape(-1), grams[np.lexsort((grams, times))][-MOST_COMMON:])

    # rows for pairs of a front against rows scanned in lists, by size
    by_size = {r["size"]: r["n"] for r in prints.where(F.col("size").between(2, LARGEST_LIGHT)).groupBy("size").agg(F.count("*").alias("n")).collect()}
    total = sum(by_size.values()) + prints.where(f"size > {LARGEST_LIGHT}").count()
    scans = {r["key"]: r["n"] for r in seen.where("what = 2").groupBy("key").agg(F.avg("value").alias("n")).collect()}
    front = lambda n: n - -(-percent * n // 100) + 1
    pairs = {n: by_size.get(n, 0) * (front(n) + 1) * front(n) / 2 for n in range(2, LARGEST_LIGHT + 1)}
    lists = {n: by_size.get(n, 0) * front(n) + scans.get(n, 0) * total * front(n) / n for n in range(2, LARGEST_LIGHT + 1)}
    light = min(range(2, LARGEST_LIGHT + 2), key=lambda x: sum(pairs[n] for n in pairs if n < x) + sum(lists[n] for n in lists if n >= x))

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches, limit=BATCH_BYTES):
            s = Sets(b.column("text"), shingle)
            who, sig = fronts(s, order, percent, light)
            _, one = np.unique(W.mix(s.print[who].view(np.uint64)) + sig, return_index=True)  # copies post once per batch
            yield pa.RecordBatch.from_arrays([pa.array(sig[one].view(np.int64)), pa.array(s.print[who[one]])], ["sig", "print"])

    posts = stored(rows.select("text").mapInArrow(post, "sig long, print long"), "set-fronts")
    met = posts.groupBy("sig").agg(F.min("print").alias("lead"), F.max("print").alias("last")).where("lead != last").select("sig", "lead")
    around = stored(posts.join(met, "sig").select("lead", "print").distinct(), "set-meetings")
    sets = _sets_of(rows, around, shingle)
    links = stored(_compare(prints, around, sets, percent), "set-links")
    groups = components(links.where("b is not null"))
    counts = links.groupBy("a").agg(F.sum("n").alias("n_links")).where("n_links > 0")
    facts = groups.withColumnRenamed("node", "print").join(counts.withColumnRenamed("a", "print"), "print", "left")
    member = stored(joined(prints, facts, "print").select("id", "size", F.coalesce("comp", "print").alias("comp"),
                                                          F.coalesce("n_links", F.lit(0)).alias("n_links")), "set-members")
    some = member.where("size > 0")
    least = some.groupBy("comp").agg(F.min("id").alias("least"))
    out = joined(some, least, "comp").select("id", "size", "least", "n_links") \
        .unionByName(member.where("size = 0").select("id", "size", F.col("id").alias("least"), "n_links"))
    return out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("least").alias("component_id"), "n_links")


def _sets_of(rows: DataFrame, around: DataFrame, shingle: int) -> DataFrame:
    """(print, grams) of the sets that met others.

    A bitmap of fixed size keeps most other texts out of the shuffle; what it
    lets through by chance finds no partner in the join that follows.
    """
    bits = 1 << 23
    slot = F.col("print").bitwiseAND(bits - 1)
    words = around.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast((print & {bits - 1}) & 63 as int))").alias("bit")) \
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect()  # at most bits / 64 rows
    marks = np.zeros(bits // 64, np.int64)
    if words:
        marks[[r["word"] for r in words]] = [r["bits"] for r in words]

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.unpackbits(marks.view(np.uint8), bitorder="little")
        for b in cut(batches, limit=BATCH_BYTES):
            s = Sets(b.column("text"), shingle)
            _, one = np.unique(s.print, return_index=True)
            one = one[(met[s.print[one] & (bits - 1)] == 1) & (s.size[one] > 0)]
            grams = [W.pack(np.diff(s.gram[s.first[i]:s.first[i + 1]], prepend=np.uint64(0))) for i in one]
            yield pa.RecordBatch.from_arrays([pa.array(s.print[one]), pa.array(grams, pa.binary())], ["print", "grams"])

    return rows.select("text").mapInArrow(whole, "print long, grams binary").groupBy("print").agg(F.first("grams").alias("grams"))


def _compare(prints: DataFrame, around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the texts around each lead: (a, b, 0) joins two texts, (a, null, n) counts n links of a.

    A large gathering is compared block against block.  Two texts that share
    several leads are compared at the least one.
    """
    sizes = prints.groupBy("print").agg(F.first("size").alias("size"))
    leads = around.groupBy("print").agg(F.sort_array(F.collect_set("lead")).alias("leads"))
    members = around.join(leads, "print").join(sizes, "print")
    blocks = members.groupBy("lead").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "lead").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("lead", "print", "leads", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(sets, "print")

    def compare(table: pa.Table) -> pa.Table:
        lead, i, j = (table.column(c)[0].as_py() for c in ("lead", "i", "j"))
        prints, own = table.column("print").to_numpy(), table.column("own").to_numpy()
        grams = [np.cumsum(W.unpack(g), dtype=np.uint64) for g in table.column("grams").to_pylist()]
        size = np.array([len(g) for g in grams])
        common = _overlaps(size, np.concatenate(grams))
        linked = 100 * common >= percent * (size[:, None] + size[None] - common)
        earlier = [np.array([x for x in leads if x < lead], np.int64) for leads in table.column("leads").to_pylist()]
        if sum(map(len, earlier)):
            linked &= _overlaps(np.array(list(map(len, earlier))), W.mix(np.concatenate(earlier).view(np.uint64))) == 0
        if i != j:
            linked &= own[:, None] != own[None]
        np.fill_diagonal(linked, False)
        n = linked.sum(1)
        some = np.flatnonzero(n)
        pairs = np.array(_forest(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(np.concatenate([prints[pairs[:, 0]], prints[some]])),
                         "b": pa.concat_arrays([pa.array(prints[pairs[:, 1]], pa.int64()), pa.nulls(len(some), pa.int64())]),
                         "n": pa.array(np.concatenate([np.zeros(len(pairs), np.int64), n[some]]))})

    return dealt.groupBy("lead", "i", "j").applyInArrow(compare, "a long, b long, n long")
