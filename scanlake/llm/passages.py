"""Remove passages that occur more than once anywhere in a corpus.

Every text is cut into fixed blocks of ``BLOCK`` words, the anchors.  All
rolling windows of that length probe the anchors of all texts; a block that also
occurs elsewhere is a hit.  A repeated passage of ``WINDOW`` = 2 * ``BLOCK`` - 1
words always holds a whole block, so only windows around hits need a closer
look: hits are extended to maximal repeats by comparing the full windows.

Both comparisons run by content.  A task first merges equal windows of its own
texts, so however often a passage occurs, each task sends it once to the part
that judges its content.  Where it stands is known to be repeated by then, so
these places travel apart from it, spread over all parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import among, covered, map_batches, pack, parts_for, repeated, slices, split_words, unpack, window_hashes, word_hashes

BLOCK = 18
WINDOW = 2 * BLOCK - 1
SLICE_CHARS = 6_000_000
GROUP = "part int, known boolean, prints binary, several binary, wanted binary, texts binary, places binary, keys binary"
RUNS = "row_key long, start int, length int"


def runs(keys: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """Consecutive places of one text as (row_key, start, length)."""
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (places[1:] - places[:-1] > 1)])) if len(keys) else np.zeros(0, int)
    last = np.append(new[1:], len(keys)) - 1
    return {"row_key": keys[new], "start": places[new], "length": places[last] - places[new] + 1 if len(new) else places[new]}


def merged(prints: np.ndarray, part_of: np.ndarray, texts: np.ndarray, places: np.ndarray, wanted: np.ndarray, keys: np.ndarray, kind: type, parts: int) -> Iterator[dict]:
    """Windows of one slice by part: each content once, and where the wanted ones stand.

    ``kind`` is the width of a fingerprint; a narrow one may report a chance
    match, which a later comparison must tell apart.  Wanted places that repeat
    within the slice come as runs in one row marked ``known``, in any part.
    """
    order = np.argsort(part_of, kind="stable")
    cuts = np.flatnonzero(np.diff(part_of[order])) + 1
    found = []
    for at in np.split(order, cuts) if len(order) else []:
        print_, want = prints[at].astype(kind), wanted[at]
        several = repeated(print_)
        found.append(at[want & several])
        ask = at[want & ~several]
        used, local = np.unique(texts[ask], return_inverse=True)
        yield {
            "part": int(part_of[at[0]]),
            "known": False,
            "prints": print_[~several & ~want].tobytes(),
            "several": np.unique(print_[several]).tobytes(),
            "wanted": print_[want & ~several].tobytes(),
            "texts": pack(np.diff(local, prepend=0), np.int32),
            "places": pack(np.diff(places[ask], prepend=0), np.int32),
            "keys": keys[used].tobytes(),
        }
    at = joined(found, np.int64)
    if len(at):
        r = runs(keys[texts[at]], places[at])
        yield {"part": int(prints[0] % np.uint64(parts)), "known": True, "prints": b"", "several": b"", "wanted": b"",
               "texts": pack(r["start"], np.int32), "places": pack(r["length"], np.int32), "keys": r["row_key"].tobytes()}


def find_repeated(groups: DataFrame, kind: type) -> DataFrame:
    """Places whose content occurs more than once, as runs."""
    def match(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        told = [r for r in rows if r["known"]]
        rows = [r for r in rows if not r["known"]]
        several = np.unique(joined([np.frombuffer(r["several"], kind) for r in rows], kind))
        wanted = [np.frombuffer(r["wanted"], kind) for r in rows]
        all_ = np.sort(joined([*wanted, *(np.frombuffer(r["prints"], kind) for r in rows)], kind))
        twice = np.unique(np.concatenate([several, all_[1:][all_[1:] == all_[:-1]]]))
        keys, places = [], []
        for r, w in zip(rows, wanted):
            hit = among(twice, w)
            keys.append(np.frombuffer(r["keys"], np.int64)[np.cumsum(unpack(r["texts"], np.int32))[hit]])
            places.append(np.cumsum(unpack(r["places"], np.int32))[hit])
        found = runs(joined(keys, np.int64), joined(places, np.int64))
        return pa.table({
            "row_key": pa.array(joined([found["row_key"], *(np.frombuffer(r["keys"], np.int64) for r in told)], np.int64)),
            "start": pa.array(joined([found["start"], *(unpack(r["texts"], np.int32) for r in told)], np.int32).astype(np.int32)),
            "length": pa.array(joined([found["length"], *(unpack(r["places"], np.int32) for r in told)], np.int32).astype(np.int32)),
        })

    return groups.groupBy("part").applyInArrow(match, RUNS)


def by_slice(batches, send) -> Iterator[dict[str, list]]:
    for batch in batches:
        texts = [t or "" for t in batch["text"]]
        for start, end in slices(texts, SLICE_CHARS):
            rows = list(send({k: v[start:end] for k, v in batch.items()}))
            if rows:
                yield {k: [r[k] for r in rows] for k in rows[0]}


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def anchor_hits(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks that any rolling window elsewhere equals, as runs of block numbers."""
    def send(batch):
        hashes, texts, places = [], [], []
        for i, text in enumerate(batch["text"]):
            words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
            if len(words) >= WINDOW:
                hashes.append(window_hashes(words, BLOCK))
                texts.append(np.full(len(hashes[-1]), i))
                places.append(np.arange(len(hashes[-1])))
        h, t, p = joined(hashes, np.uint64), joined(texts, np.int64), joined(places, np.int64)
        yield from merged(h >> np.uint64(32), (h % np.uint64(parts)).astype(np.int64), t, p // BLOCK, p % BLOCK == 0, np.array(batch["row_key"], np.int64), np.uint32, parts)

    return find_repeated(map_batches(docs.select("row_key", "text"), lambda b: by_slice(b, send), GROUP), np.uint32)


def sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values, by doubling."""
    size, out = 1, x
    while size * 2 <= n:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:len(x) - n + 1], out[n - size:]) if size < n else out


def repeated_windows(hits: DataFrame, parts: int) -> DataFrame:
    """Extend hits: of the windows that hold a hit block, those that occur more than once.

    Windows go to the part of their smallest block hash, which neighbours mostly
    share, so repeats come back as runs.
    """
    def send(batch):
        hashes, least, texts, places = [], [], [], []
        for i, (text, blocks) in enumerate(zip(batch["text"], batch["hits"])):
            words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
            near = np.zeros(len(words) + BLOCK + 1, np.int64)
            for b in blocks:
                near[max(0, b["start"] * BLOCK - BLOCK + 1)] += 1
                near[(b["start"] + b["length"] - 1) * BLOCK + 1] -= 1
            at = np.flatnonzero(np.cumsum(near)[:max(0, len(words) - WINDOW + 1)])
            if len(at):
                hashes.append(window_hashes(words, WINDOW)[at])
                least.append(sliding_min(window_hashes(words, BLOCK), BLOCK)[at])
                texts.append(np.full(len(at), i))
                places.append(at)
        h, m, t, p = joined(hashes, np.uint64), joined(least, np.uint64), joined(texts, np.int64), joined(places, np.int64)
        yield from merged(h, (m * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)).astype(np.int64) % parts, t, p, np.ones(len(p), bool), np.array(batch["row_key"], np.int64), np.uint64, parts)

    return find_repeated(map_batches(hits, lambda b: by_slice(b, send), GROUP), np.uint64)


def collected(found: DataFrame) -> DataFrame:
    return found.groupBy("row_key").agg(F.collect_list(F.struct("start", "length")).alias("hits"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Drop each word of a ``WINDOW``-word passage that also starts elsewhere in the corpus.

    Returns one row per input row: the id, ``n_words``, ``n_removed``,
    ``kept_sha256`` of the kept words joined by a space, and these as ``kept``
    if ``with_text``.  Null and short texts keep all they have.  Rows repeated
    in full are passages that occur more than once.
    """
    parts = parts_for(docs, text_col)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))
    # Both joins take the same columns, so the texts are shuffled once.
    hits = docs.join(collected(anchor_hits(docs, parts)), "row_key").select("id", "row_key", "text", "hits")
    found = docs.join(collected(repeated_windows(hits, parts)), "row_key", "left").select("id", "text", "hits")

    def remove(batches):
        for batch in batches:
            out = {"id": batch["id"], "n_words": [], "n_removed": [], "kept_sha256": [], "kept": []}
            for text, spans in zip(batch["text"], batch["hits"]):
                words = split_words(text)
                n = len(words)
                if spans:
                    starts = np.zeros(n, bool)
                    for s in spans:
                        starts[s["start"]:s["start"] + s["length"]] = True
                    words = [words[i] for i in np.flatnonzero(~covered(starts, WINDOW, n))]
                kept = b" ".join(words)
                out["n_words"].append(n)
                out["n_removed"].append(n - len(words))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    out["kept"].append(kept.decode("utf-8", "replace"))
            yield out

    id_type = docs.schema["id"].dataType.simpleString()
    return map_batches(found, remove, f"id {id_type}, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text).withColumnRenamed("id", id_col)
