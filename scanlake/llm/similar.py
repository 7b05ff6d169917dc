"""Similarity join on word n-grams by vertical partitioning of a global n-gram order.

All n-grams have one order, the rare ones first.  Two sets that reach the
wanted Jaccard similarity share an n-gram within their first few, which gives
the candidate pairs.  To verify them, the n-gram space is cut into fragments;
overlaps are counted per fragment and summed per pair.

Equal sets are one node.  Sets that share a leading n-gram are first compared
with one of them only; what that links is one component, and only pairs of
different components are compared afterwards.  So a group of many near copies
costs about one comparison each, and no link between components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.components import components
from scanlake.llm.text import lower_ascii, map_batches, pack, slices, unpack, window_hashes, word_hashes
from scanlake.session import run_folder

ORDER_BITS = 20        # the order counts n-grams in this many hashed cells
SEGMENTS = 32
FRAGMENTS = 4
FILTER_BITS = 23       # size of the bitmap that picks texts for verification
SLICE_CHARS = 6_000_000


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-word shingles; of the whole text if it has fewer words."""
    words = word_hashes(lower_ascii(text))
    return np.unique(window_hashes(words, min(n, len(words)))) if len(words) else np.zeros(0, np.uint64)


def set_key(grams: np.ndarray) -> int:
    """One number for a set of shingles."""
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    both = np.array([grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed, initial=np.uint64(0))], np.uint64)
    return int((both * np.array([1, 0x9E3779B97F4A7C15], np.uint64)).sum(dtype=np.uint64).view(np.int64))


def cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """A row per text with the size and key of its set, and per task the n-grams counted by cell."""
    id_type = docs.schema["id"].dataType.simpleString()
    size = (1 << ORDER_BITS) // SEGMENTS

    def run(batches):
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            sets = [shingles(t, n) for t in batch["text"]]
            for grams in sets:
                np.add.at(total, cells(grams), 1)
            yield {"id": batch["id"], "n": [len(s) for s in sets], "node": [set_key(s) for s in sets], "segment": [None] * len(sets), "counts": [None] * len(sets)}
        blank = [None] * SEGMENTS
        yield {"id": blank, "n": blank, "node": blank, "segment": list(range(SEGMENTS)), "counts": [pack(total[i * size:(i + 1) * size], np.int64) for i in range(SEGMENTS)]}

    return map_batches(docs, run, f"id {id_type}, n long, node long, segment int, counts binary", rows=1_000)


def global_order(described: DataFrame) -> np.ndarray:
    """How common each cell is, over all texts: a table of fixed size."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(c, np.int64) for c in table["counts"].to_pylist())
        return pa.table({"segment": pa.array([table["segment"][0].as_py()], pa.int32()), "counts": [pack(total, np.int64)]})

    rows = described.where("segment is not null").select("segment", "counts").groupBy("segment").applyInArrow(add, "segment int, counts binary").collect()
    out = [unpack(r.counts, np.int64) for r in sorted(rows)]
    return np.minimum(np.concatenate(out), (1 << 24) - 1).astype(np.uint32) if out else np.zeros(1 << ORDER_BITS, np.uint32)


def shared_leading(docs: DataFrame, order: np.ndarray, n: int, percent: int, parts: int) -> DataFrame:
    """Leading n-grams that several sets have: (gram, node, size, place in the set's order)."""
    known = docs.sparkSession.sparkContext.broadcast(order)

    def lead(batches):
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for start, end in slices(texts, SLICE_CHARS):
                sets = {set_key(s): s for s in (shingles(t, n) for t in texts[start:end]) if len(s)}
                if sets:
                    yield split(sets)

    def split(sets):
        grams, owners, places = [], [], []
        for i, s in enumerate(sets.values()):
            k = len(s) + (-percent * len(s)) // 100 + 1
            rank = known.value[cells(s)].astype(np.uint64) << np.uint64(40) | s & np.uint64((1 << 40) - 1)
            first = np.argpartition(rank, k - 1)[:k] if k < len(s) else np.arange(len(s))
            grams.append(s[first[np.argsort(rank[first])]])
            owners.append(np.full(len(first), i))
            places.append(np.arange(len(first)))
        g, o, p = map(np.concatenate, (grams, owners, places))
        keys, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
        part = (g % np.uint64(parts)).astype(np.int64)
        by = np.argsort(part, kind="stable")
        out = {k: [] for k in ("part", "grams", "owners", "places", "nodes", "sizes")}
        for at in np.split(by, np.flatnonzero(np.diff(part[by])) + 1):
            used, local = np.unique(o[at], return_inverse=True)
            for k, v in zip(out, (int(part[at[0]]), g[at].tobytes(), pack(np.diff(local, prepend=0), np.int32), pack(p[at], np.int32), keys[used].tobytes(), pack(sizes[used], np.int32))):
                out[k].append(v)
        return out

    def shared(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        g = np.concatenate([np.frombuffer(r["grams"], np.int64) for r in rows])
        owners = [np.cumsum(unpack(r["owners"], np.int32)) for r in rows]
        node = np.concatenate([np.frombuffer(r["nodes"], np.int64)[o] for r, o in zip(rows, owners)])
        size = np.concatenate([unpack(r["sizes"], np.int32)[o] for r, o in zip(rows, owners)])
        place = np.concatenate([unpack(r["places"], np.int32) for r in rows])
        by = np.lexsort((node, g))
        g, node, size, place = g[by], node[by], size[by], place[by]
        new = np.concatenate([[True], (g[1:] != g[:-1]) | (node[1:] != node[:-1])])  # a set may come from several tasks
        g, node, size, place = g[new], node[new], size[new], place[new]
        same = g[1:] == g[:-1]
        keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        return pa.table({"gram": g[keep], "node": node[keep], "size": pa.array(size[keep], pa.int32()), "place": pa.array(place[keep], pa.int32())})

    packed = map_batches(docs.select("text"), lead, "part int, grams binary, owners binary, places binary, nodes binary, sizes binary")
    return packed.groupBy("part").applyInArrow(shared, "gram long, node long, size int, place int")


def may_link(percent: int, a: str, b: str) -> Column:
    """Whether two sets can be similar if this is the first n-gram that they share."""
    most = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return most * (100 + percent) >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def picked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts whose id is in ``ids``, and a few others: a bitmap of fixed size spares the rest a shuffle."""
    cell = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS))
    words = ids.select(cell.alias("c")).groupBy(F.shiftright("c", 5).alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, cast(c % 32 as int))")).alias("bits"))
    bitmap = np.zeros(1 << FILTER_BITS - 5, np.int64)
    for r in words.toLocalIterator():
        bitmap[r.w] = r.bits
    known = docs.sparkSession.sparkContext.broadcast(bitmap.astype(np.uint32))

    @F.arrow_udf("boolean")
    def held(cells: pa.Array) -> pa.Array:
        c = cells.to_numpy(zero_copy_only=False)
        return pa.array((known.value[c >> 5] >> (c & 31).astype(np.uint32) & 1).astype(bool))

    return docs.where(held(cell))


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (a, b) that reach the similarity: overlaps counted per fragment, summed per pair."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = picked(docs, sets.join(nodes, "node").groupBy("node").agg(F.min("id").alias("id")))

    def cut(batches):
        for batch in batches:
            out = {"node": [], "fragment": [], "size": [], "grams": []}
            for s in (shingles(t, n) for t in batch["text"]):
                bounds = np.searchsorted(s, np.arange(1, FRAGMENTS).astype(np.uint64) * np.uint64((1 << 64) // FRAGMENTS))
                for f, grams in enumerate(np.split(s, bounds)):
                    for k, v in zip(out, (set_key(s), f, len(s), grams.view(np.int64))):
                        out[k].append(v)
            yield out

    fragments = map_batches(texts.select("text"), cut, "node long, fragment int, size int, grams array<long>", rows=1_000)
    fragments = fragments.join(nodes, "node", "left_semi").groupBy("node", "fragment").agg(F.first("size").alias("size"), F.first("grams").alias("grams"))
    side = lambda name: fragments.select(F.col("node").alias(name), "fragment", F.col("size").alias(f"{name}_size"), F.col("grams").alias(f"{name}_grams"))
    each = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    counted = (each.join(side("a"), ["a", "fragment"]).join(side("b"), ["b", "fragment"])
               .select("a", "b", "a_size", "b_size", F.size(F.array_intersect("a_grams", "b_grams")).alias("shared")))
    total = counted.groupBy("a", "b", "a_size", "b_size").agg(F.sum("shared").alias("shared"))
    return total.where(F.col("shared") * (100 + percent) >= percent * (F.col("a_size") + F.col("b_size"))).select("a", "b")


def similar_classes(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words are compared with A-Z in lower case; a text of fewer words than a
    shingle has its whole word sequence as the only one.  Returns one row per
    input row: the id, ``n_shingles`` and ``component_id``, the smallest id that
    links reach, its own included.  Null texts and texts without words have an
    empty set and link with nothing.  Intermediate tables go to the shared
    folder.
    """
    spark = docs.sparkSession
    folder, parts = run_folder(spark, "similar"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    describe_sets(docs, shingle).write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    sets = described.where("segment is null").select("id", "n", "node")
    shared_leading(docs, global_order(described), shingle, percent, parts).write.parquet(f"{folder}/leading")
    leading = spark.read.parquet(f"{folder}/leading")

    # One comparison each: with the set for which the shared n-gram comes earliest.
    first = leading.groupBy("gram").agg(F.min(F.struct("place", "node", "size")).alias("p"))
    pairs = leading.alias("x").join(first.select("gram", "p.*").alias("p"), "gram").where((F.col("x.node") != F.col("p.node")) & may_link(percent, "x", "p"))
    ordered = lambda df, a, b: df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct().checkpoint()
    links = verified(ordered(pairs, "x.node", "p.node"), docs, sets, shingle, percent).checkpoint()

    # Then every pair that is not yet in one component.
    found = components(links)
    labelled = leading.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    labelled = labelled.join(open_, "gram", "left_semi")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & may_link(percent, "x", "y")
    more = verified(ordered(labelled.alias("x").join(labelled.alias("y"), apart), "x.node", "y.node"), docs, sets, shingle, percent)
    found = components(links.union(more))

    labelled = sets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.where("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    return labelled.join(least, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))
