"""Similarity join of token sets, shared by the document and the line join.

A set belongs to an *item* (a 64-bit hash of the whole set, so equal sets are
one item).  Items that share an index key are candidates.  Keys are dealt to
partitions in packed arrays; a partition sorts its keys and returns the lists
of items that share one.  Members of a list are compared with its first item
only; callers then compare what that left open, so a large group of copies
costs about one comparison per member.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkclust.llm.text import mix, slices
from chunkclust.session import checkpoint_root

_ITEM_BITS, _TOKEN_BITS = 19, 44
FREQUENT_BITS = 23
_BUFFER = 1_000_000
#: Tables of up to so many rows and items (eight bytes each) are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 4_000_000


class TokenSets:
    """Distinct tokens of many items, those of each item in one global order: rare ones first, then by hash."""

    def __init__(self, tokens: np.ndarray, off: np.ndarray, rows: np.ndarray, frequent: np.ndarray | None = None):
        """``rows`` names the row of the batch that each item comes from; items without tokens keep an empty set."""
        parts, counts, step = [], [], 1 << _ITEM_BITS
        for a in range(0, len(off) - 1, step):
            o = off[a:a + step + 1]
            t = tokens[o[0]:o[-1]] >> np.uint64(64 - _TOKEN_BITS)
            key = np.repeat(np.arange(len(o) - 1, dtype=np.uint64), np.diff(o)) << np.uint64(_TOKEN_BITS + 1) | t
            if frequent is not None:
                key |= frequent[(t & np.uint64((1 << FREQUENT_BITS) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(_TOKEN_BITS)
            key.sort()
            key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
            counts.append(np.bincount((key >> np.uint64(_TOKEN_BITS + 1)).astype(np.int64), minlength=len(o) - 1))
            parts.append(key & np.uint64((1 << (_TOKEN_BITS + 1)) - 1))
        flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        self.common = (flat >> np.uint64(_TOKEN_BITS)).astype(bool)
        self.tokens = flat & np.uint64((1 << _TOKEN_BITS) - 1)
        self.n = np.concatenate(counts).astype(np.int64) if counts else np.zeros(0, np.int64)
        self.off = np.concatenate(([0], np.cumsum(self.n)))
        self.rows = rows
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.tokens + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64)))
        self.items = mix(sums[self.off[1:]] - sums[self.off[:-1]] + self.n.astype(np.uint64)).view(np.int64)


Extract = Callable[[pa.RecordBatch, np.ndarray | None], TokenSets]
#: Index keys, the item that each belongs to, and how many of its tokens come before the key (0 if unknown).
Keys = Callable[[TokenSets], tuple[np.ndarray, np.ndarray, np.ndarray]]


#: Rows of a narrow table that one file should hold at least.
FILE_ROWS = 50_000


def save(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Writes a table below the shared checkpoint folder and reads it back, which cuts the lineage.

    Where a narrow table has about ``rows`` rows, it is not spread over more
    files than they fill: later steps start one task for each file.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    if rows is not None:
        df = df.coalesce(1 + rows // FILE_ROWS)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(by_doc: DataFrame) -> DataFrame:
    """Marks a saved (doc_id, items) table for broadcast if it holds few rows and items."""
    rows = by_doc.agg(F.count(F.lit(1)) + F.sum(F.size("items"))).first()[0] or 0
    return F.broadcast(by_doc) if rows <= BROADCAST_ROWS else by_doc


def small_ids(table: DataFrame) -> DataFrame:
    """Marks a saved table of a few numbers a row for broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS // 10 else table


class RepeatedTokens:
    """Names the tokens that occur ``least`` times or more in a stretch of some thousand texts."""

    def __init__(self, schema: pa.Schema, least: int = 3):
        self._schema, self._least, self._held, self._n = schema, least, [], 0

    def add(self, tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._held.append(tokens)
        self._n += len(tokens)
        if self._n >= 2 * _BUFFER:
            yield from self.finish()

    def finish(self) -> Iterator[pa.RecordBatch]:
        """One row that has values in ``repeated`` and ``times`` only."""
        if self._n:
            found, n = np.unique(np.concatenate(self._held), return_counts=True)
            keep = n >= self._least
            row = {"repeated": pa.array([found[keep].view(np.int64)]), "times": pa.array([n[keep]])}
            yield pa.RecordBatch.from_arrays([row[f.name] if f.name in row else pa.nulls(1, f.type) for f in self._schema], schema=self._schema)
        self._held, self._n = [], 0


def measured_sets(docs: DataFrame, extract: Extract, name: str) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, line, item, n, bits) of every set, and the table of frequent tokens, from one pass over the texts.

    ``line`` numbers the sets of a slice of texts, in their order.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = None
        for batch in batches:
            for part in slices(batch):
                sets = extract(part, None)
                ids = part.column("doc_id").take(pa.array(sets.rows))
                none = pa.nulls(len(sets.n), pa.list_(pa.int64()))
                out = pa.RecordBatch.from_arrays([ids, pa.array(np.arange(len(sets.n))), pa.array(sets.items), pa.array(sets.n), bitmaps(sets), none, none],
                                                 ["doc_id", "line", "item", "n", "bits", "repeated", "times"])
                tokens = tokens or RepeatedTokens(out.schema)
                yield out
                yield from tokens.add(sets.tokens)
        if tokens:
            yield from tokens.finish()

    kind = docs.schema["doc_id"].dataType.simpleString()
    both = save(docs.mapInArrow(measure, f"doc_id {kind}, line long, item long, n long, bits binary, repeated array<long>, times array<long>"), name)
    return both.where("item is not null").drop("repeated", "times"), frequent_tokens(both.where("item is null"))


def frequent_tokens(stretches: DataFrame, most: int = 500_000) -> np.ndarray:
    """Table that marks the tokens repeated most often within stretches of the corpus.

    It only sets the order and class of tokens; results do not depend on it,
    so its size is fixed.
    """
    top = stretches.select(F.explode(F.arrays_zip("repeated", "times")).alias("t")).groupBy("t.repeated").agg(F.sum("t.times").alias("n")) \
        .orderBy(F.desc("n"), "repeated").limit(most).select("repeated").toPandas()["repeated"].to_numpy(np.int64)
    table = np.zeros(1 << FREQUENT_BITS, bool)
    table[top & ((1 << FREQUENT_BITS) - 1)] = True
    return table


def candidate_lists(docs: DataFrame, extract: Extract, keys: Keys, frequent: np.ndarray, percent: int,
                    order: str | None = None) -> DataFrame:
    """(list_id, members): items that share an index key, those with the smallest ``order`` value first.

    The items of a key are split where no set before can match one behind:
    sizes, in ascending order, jump too far, or too few tokens are left
    behind the shared key.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in slices(batch):
                sets = extract(part, shared.value)
                key, owner, before = keys(sets)
                once = np.zeros(len(sets.items), bool)
                once[np.unique(sets.items, return_index=True)[1]] = True
                key, owner, before = key[once[owner]], owner[once[owner]], before[once[owner]]
                before = np.where(before < 65536, before, 0).astype(np.uint16)
                rank = part.column(order).to_numpy(zero_copy_only=False).astype(np.uint32)[sets.rows[owner]] if order else key[:0].astype(np.uint32)
                held.append((key, sets.items[owner], sets.n[owner].astype(np.uint32), before, rank))
                n += len(key)
                if n >= _BUFFER:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    def packed(held) -> pa.RecordBatch:
        key, *values = (np.concatenate(x) for x in zip(*held))
        to = (key % np.uint64(partitions)).astype(np.int64)
        by = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[by], np.arange(partitions + 1))
        some = np.flatnonzero(np.diff(ends))
        columns = [pa.array([x[by[ends[p]:ends[p + 1]]].tobytes() if len(x) else b"" for p in some], pa.binary()) for x in (key, *values)]
        return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *columns], ["part", "keys", "items", "sizes", "places", "ranks"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        key, item, n, before, rank = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in
                              (("keys", np.uint64), ("items", np.int64), ("sizes", np.uint32), ("places", np.uint16), ("ranks", np.uint32)))
        by = np.lexsort((n, key))
        key, n = key[by], n[by].astype(np.int64)
        new = np.concatenate(([True], key[1:] != key[:-1]))
        # Most tokens that any earlier set of the key can still share.
        shift = np.cumsum(new) << 32
        most = np.maximum.accumulate(n - before[by] + shift) - shift
        group = np.cumsum(new | np.concatenate(([True], 100 * most[:-1] < percent * n[1:])))
        many = np.bincount(group)[group] > 1
        by, group = by[many], group[many]
        if not len(by):
            return
        item, rank = item[by], rank[by] if len(rank) else np.zeros(len(by), np.uint32)
        again = np.lexsort((rank, item, group))
        group, item, rank = group[again], item[again], rank[again]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (item[1:] != item[:-1])))
        group, item, rank = group[new], item[new], rank[new]
        again = np.lexsort((item, rank, group))
        group, item = group[again], item[again]
        starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        size = np.diff(np.append(starts, len(group)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(item.view(np.uint64)), dtype=np.uint64)))
        name = sums[starts + size] - sums[starts] + size.astype(np.uint64)
        shared_by_some = np.flatnonzero(size > 1)
        pick = shared_by_some[np.unique(name[shared_by_some], return_index=True)[1]]
        for a in range(0, len(pick), 10_000):
            chosen = pick[a:a + 10_000]
            n = size[chosen]
            at = np.arange(n.sum()) + np.repeat(starts[chosen] - (np.cumsum(n) - n), n)
            members = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))).astype(np.int32)), pa.array(item[at]))
            yield pa.RecordBatch.from_arrays([pa.array(name[chosen].view(np.int64)), members], ["list_id", "members"])

    dealt = docs.mapInArrow(deal, "part int, keys binary, items binary, sizes binary, places binary, ranks binary").repartition(partitions, "part")
    return dealt.mapInArrow(gather, "list_id long, members array<long>")


#: Members of a list that serve as pivots before what is left is compared in full.
PIVOTS = 4


def pivot_pairs(lists: DataFrame, first: int = 1, last: int = 1) -> DataFrame:
    """(a, b): the members a at places ``first`` to ``last`` of a list, each with every later member b."""
    pivots = lists.where(F.size("members") > first) \
        .select("members", F.posexplode(F.slice("members", first, last - first + 1)).alias("at", "a"))
    return pivots.select("a", F.explode(F.slice("members", F.col("at") + first + 1, F.size("members"))).alias("b")).distinct()


def wanted_sets(docs: DataFrame, wanted: DataFrame, extract: Extract) -> DataFrame:
    """(item, tokens) of the items in ``wanted`` (doc_id, item), computed anew from their texts."""
    by_doc = save(wanted.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = extract(part, None)
                keep = np.flatnonzero(np.isin(sets.items, np.asarray(part.column("items").flatten())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets.items[keep]), pa.array([_packed(sets.tokens[sets.off[i]:sets.off[i + 1]]) for i in keep], pa.binary())],
                    ["item", "tokens"])

    return docs.join(small(by_doc), "doc_id").select("text", "items").mapInArrow(run, "item long, tokens binary").dropDuplicates(["item"])


def bitmaps(sets: TokenSets) -> pa.Array:
    """A bitmap of each item's tokens, with at least four bits per token."""
    width = np.maximum(128, np.int64(1) << np.frexp(np.maximum(4 * sets.n - 1, 0))[1].astype(np.int64))
    off = np.concatenate(([0], np.cumsum(width)))
    bits = np.zeros(off[-1], bool)
    bits[np.repeat(off[:-1], sets.n) + (sets.tokens & np.repeat(width - 1, sets.n).astype(np.uint64)).astype(np.int64)] = True
    return pa.Array.from_buffers(pa.binary(), len(width), [None, pa.py_buffer((off // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits, bitorder="little"))])


def possible_pairs(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs that sizes and bitmaps do not rule out; ``items`` has (item, n, bits).

    A bit that one side alone has stands for a token that the other lacks,
    which bounds the overlap.  No similar pair is lost.
    """

    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i, (n, m, x, y) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("na", "nb", "left", "right")))):
                if 100 * min(n, m) < percent * max(n, m):
                    continue
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                width = min(len(x), len(y))
                x, y = (np.bitwise_or.reduce(v.reshape(-1, width), axis=0) for v in (x, y))
                most = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
                if 100 * most >= percent * (n + m - most):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    full = pairs.join(items.select(F.col("item").alias("b"), F.col("n").alias("nb"), F.col("bits").alias("right")), "b") \
        .join(items.select(F.col("item").alias("a"), F.col("n").alias("na"), F.col("bits").alias("left")), "a")
    return full.select("a", "b", "na", "nb", "left", "right").mapInArrow(rule_out, "a long, b long")


def pairs_across(lists: DataFrame, roots: DataFrame, items: DataFrame, percent: int, block: int = 1000) -> DataFrame:
    """(a, b): members of one list in different groups that sizes and bitmaps do not rule out.

    ``roots`` gives each item's group.  Lists whose members are all in one
    group are done.  The others are compared in blocks of about ``block``
    members, so no task holds a long list and no ruled-out pair becomes a row.
    """
    members = lists.where(F.size("members") > 2).select("list_id", F.explode("members").alias("item")).distinct()
    placed = save(members.join(roots, "item", "left").withColumn("root", F.coalesce("root", "item")), "placed")
    apart = placed.groupBy("list_id").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("size"),
                                          F.min("item").alias("head")) \
        .where("low <> high").select("list_id", "head", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    rows = placed.join(apart, "list_id").join(items.select("item", "n", "bits"), "item")
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("head", "list_id", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "item", "root", "n", "bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = None, []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            key = np.stack([table[c].to_numpy() for c in ("list_id", "x", "y")])
            starts = np.flatnonzero(np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(axis=0))))
            found += [within(table.slice(a, b - a)) for a, b in zip(starts, starts[1:])]
            if sum(x.shape[1] for x in found) > _BUFFER:
                yield once(found)
                found = []
            held = table.slice(starts[-1])
        if held is not None:
            yield once([*found, within(held)])

    def once(found: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def within(group: pa.Table) -> np.ndarray:
        item, root, n, own = (group[c].to_numpy() for c in ("item", "root", "n", "own"))
        raw = [np.frombuffer(x, np.uint64) for x in group["bits"].to_pylist()]
        width = min(map(len, raw))
        bits = np.stack([np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in raw])
        split = group["x"][0].as_py() != group["y"][0].as_py()
        left, right = [], []
        for i in range(len(item) - 1):
            other = np.flatnonzero((root[i + 1:] != root[i]) & (~split | (own[i + 1:] != own[i]))
                                   & (100 * np.minimum(n[i + 1:], n[i]) >= percent * np.maximum(n[i + 1:], n[i]))) + i + 1
            most = np.minimum(n[i] - np.bitwise_count(bits[i] & ~bits[other]).sum(axis=1, dtype=np.int64),
                              n[other] - np.bitwise_count(bits[other] & ~bits[i]).sum(axis=1, dtype=np.int64))
            other = other[100 * most >= percent * (n[i] + n[other] - most)]
            left.append(np.minimum(item[i], item[other]))
            right.append(np.maximum(item[i], item[other]))
        return np.stack([np.concatenate(v) if v else item[:0] for v in (left, right)])

    # Lists of one group of copies often share their smallest item; side by side, their common pairs are named once.
    dealt = rows.repartition("head", "x", "y").sortWithinPartitions("list_id", "x", "y")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _packed(tokens: np.ndarray) -> bytes:
    """Sorted 44-bit tokens in six bytes each."""
    return np.ascontiguousarray(np.sort(tokens)[:, None].view(np.uint8)[:, :6]).tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view(np.uint64)[:, 0]


def verified_pairs(docs: DataFrame, pairs: DataFrame, items: DataFrame, extract: Extract, percent: int) -> DataFrame:
    """The (a, b) pairs that are similar; ``items`` has (item, doc_id, n, bits)."""
    near = save(possible_pairs(pairs, items, percent), "near")
    ends = near.select(F.col("a").alias("item")).union(near.select("b")).distinct()
    sets = save(wanted_sets(docs, items.select("item", "doc_id").join(ends, "item"), extract), "sets")
    return save(similar_pairs(near, sets, percent), "similar")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose sets overlap in ``percent`` of their union or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, x = [], None, None
            for i, (a, left, right) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "left", "right")))):
                n, m = len(left), len(right)
                if 100 * min(n, m) < percent * max(n, m):
                    continue
                x = x if a == last else _unpacked(left)
                last = a
                both = np.concatenate((x, _unpacked(right)))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    full = pairs.join(sets.select(F.col("item").alias("b"), F.col("tokens").alias("right")), "b") \
        .join(sets.select(F.col("item").alias("a"), F.col("tokens").alias("left")), "a")
    return full.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def components(links: DataFrame, rows: int | None = None) -> DataFrame:
    """(item, root) of every linked item: the smallest item it can reach.

    Each step takes the smallest root among neighbours, then the root's own
    root, so long chains close in few steps.  ``rows`` is the number of items
    where it is known.
    """
    both = save(links.select("a", "b").union(links.select("b", "a")).distinct(), "links", rows)
    roots = save(both.groupBy(F.col("a").alias("item")).agg(F.least("item", F.min("b")).alias("root")), "roots", rows)
    while True:
        near = both.join(roots.withColumnRenamed("item", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near.withColumnRenamed("a", "item"), "item").select("item", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        hop = roots.select(F.col("item").alias("root"), F.col("root").alias("next"))
        moved = save(step.join(hop, "root").select("item", "old", F.least("root", "next").alias("root")), "roots", rows)
        roots = moved.select("item", "root")
        if moved.where("old <> root").isEmpty():
            return roots


def shared_tokens(left: list[np.ndarray], right: list[np.ndarray], portion: int = 4096) -> np.ndarray:
    """Number of tokens that each set on the left shares with each on the right.

    Tokens that stand in the same sets count as one with a weight, so copies
    that differ in few places are cheap however long they are.
    """
    n = len(left) + len(right)
    owner = np.repeat(np.arange(n), [len(x) for x in (*left, *right)])
    _, token = np.unique(np.concatenate((*left, *right)), return_inverse=True)
    label = mix(np.arange(1, n + 1, dtype=np.uint64))
    by = np.argsort(token, kind="stable")
    pattern = np.add.reduceat(label[owner[by]], np.flatnonzero(np.diff(token[by], prepend=-1)))
    _, first, same, weight = np.unique(pattern, return_index=True, return_inverse=True, return_counts=True)
    # One token stands for each pattern.
    keep = first[same[token]] == token
    owner, column = owner[keep], same[token[keep]]
    several = np.bincount(column, minlength=len(weight)) > 1
    place = np.cumsum(several) - 1
    owner, column, weight = owner[several[column]], place[column[several[column]]], weight[several]
    by = np.argsort(column, kind="stable")
    owner, column = owner[by], column[by]
    out = np.zeros((len(left), len(right)), np.int64)
    for a in range(0, len(weight), portion):
        i, j = np.searchsorted(column, (a, a + portion))
        has = np.zeros((n, min(portion, len(weight) - a)), np.float32)
        has[owner[i:j], column[i:j] - a] = 1
        out += np.rint((has[:len(left)] * weight[a:a + portion].astype(np.float32)) @ has[len(left):].T).astype(np.int64)
    return out


def link_counts(docs: DataFrame, roots: DataFrame, items: DataFrame, extract: Extract, percent: int, block: int = 250) -> DataFrame:
    """(item, n_links) of every item in ``roots``: how many other items are similar to it.

    Similar items are in one group, so each group's pairs are compared, every
    pair once, in blocks of about ``block`` items.  Tasks return sums per
    item, never pairs.
    """
    groups = roots.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    placed = save(roots.join(groups, "root").join(items.select("item", "doc_id"), "item"), "grouped")
    # Both items of a group of two have one link.
    twos = placed.where("size = 2").select("item", F.lit(1).cast("long").alias("n_links"))
    large = placed.where("size > 2").withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    rows = large.join(wanted_sets(docs, large.select("doc_id", "item"), extract), "item") \
        .withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("root", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "item", "tokens")

    def count(group: pa.Table) -> pa.Table:
        own, x, y = group["own"].to_numpy(), group["x"][0].as_py(), group["y"][0].as_py()
        tokens = [_unpacked(t) for t in group["tokens"].to_pylist()]
        n = np.array([len(t) for t in tokens])
        left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
        common = shared_tokens([tokens[i] for i in left], [tokens[i] for i in right])
        near = 100 * common >= percent * (n[left][:, None] + n[right] - common)
        links = np.zeros(len(own), np.int64)
        links[left] = near.sum(axis=1)
        # In a block compared with itself, every item has met itself.
        links[right] = near.sum(axis=0) - (x == y)
        return pa.table({"item": group["item"], "n_links": pa.array(links)})

    met = rows.groupBy("root", "x", "y").applyInArrow(count, "item long, n_links long")
    return twos.union(met.groupBy("item").agg(F.sum("n_links").alias("n_links")))
