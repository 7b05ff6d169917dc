"""Helpers shared by the corpus operators: words, folds and Arrow mapping."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD_FACTOR = np.uint64(0xD1342543DE82EF95)
PART_BYTES = 50_000_000
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, dtype=np.uint64)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: maximal runs without space, tab, LF, VT, FF or CR.

    ``bytes.split`` cuts at exactly those six characters, unlike ``str.split``.
    """
    return (text or "").encode("utf-8", "surrogatepass").split()


def lower_ascii(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and every other character kept."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def fold(key: Column | str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds`` - 1 for a row key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def slices(texts: list[str], most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive groups of texts with about ``most`` characters each, long texts alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


_worker_caches: list = []


def worker_cache(load: Callable) -> Callable:
    """Keep what ``load`` returns in the Python worker, for later tasks that declare to need it.

    A worker outlives its tasks.  The first task of another operator frees what
    it does not need, so a pipeline's stages do not add up in memory.
    """
    cached = lru_cache(maxsize=2)(load)
    _worker_caches.append(cached)
    return cached


def free_caches(needed: Callable | None = None) -> None:
    unused = [c for c in _worker_caches if c is not needed and c.cache_info().currsize]
    for cached in unused:
        cached.cache_clear()
    if unused:
        gc.collect()
        return_memory()


def return_memory() -> None:
    """Give freed memory back to the system, where Arrow or the C library would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, fn: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]], schema: str, rows: int | None = None,
                needed: Callable | None = None) -> DataFrame:
    """``mapInArrow`` over column dictionaries: ``fn`` gets and yields {column: values}.

    ``rows`` limits how many rows a dictionary holds, where results are large.
    ``needed`` is the ``worker_cache`` that ``fn`` uses.
    """
    spark_schema: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches(needed)
        return_memory()
        for out in fn(b.slice(i, rows).to_pydict() for b in batches for i in range(0, b.num_rows, rows or b.num_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)
            pa.default_memory_pool().release_unused()
        return_memory()

    return df.mapInArrow(run, spark_schema)


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    """factor**0..n modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, factor, np.uint64)]), dtype=np.uint64)


SPAN_CHUNK = 1 << 16
INVERSE_FACTOR = np.uint64(pow(int(BYTE_FACTOR), -1, 1 << 64))
UP, DOWN = _powers(BYTE_FACTOR, SPAN_CHUNK), _powers(INVERSE_FACTOR, SPAN_CHUNK)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word, as ``split_words`` cuts them."""
    space = np.concatenate([[True], IS_SPACE[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte span, the same in every process; spans are in order and apart.

    Spans are cut from a running polynomial sum, started anew every
    ``SPAN_CHUNK`` bytes, so its tables stay small for texts of any length.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN_CHUNK, side="right")))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = (UP, DOWN) if b - a <= SPAN_CHUNK else (_powers(f, b - a) for f in (BYTE_FACTOR, INVERSE_FACTOR))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(BYTE_CODES[raw[a:b]] * up[:b - a], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return _mix(out)


def word_hashes(data: bytes) -> np.ndarray:
    return hash_spans(np.frombuffer(data, np.uint8), *word_spans(data))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes, put together from runs of 1, 2, 4 and so on."""
    count = max(0, len(words) - n + 1)
    total, done, size, run = np.zeros(count, np.uint64), 0, 1, words
    while count and size <= n:
        if n & size:
            total += run[done:done + count] * _power(done)
            done += size
        if size * 2 <= n:
            run = run[:-size] + run[size:] * _power(size)
        size *= 2
    return _mix(total + np.uint64(n))


def _power(k: int) -> np.uint64:
    return np.uint64(pow(int(WORD_FACTOR), k, 1 << 64))


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(hits: np.ndarray, n: int, size: int) -> np.ndarray:
    """True for each of ``size`` words that lies in a window of ``n`` words marked in ``hits``."""
    delta = np.zeros(size + 1, np.int32)
    at = np.flatnonzero(hits)
    delta[at] += 1
    delta[at + n] -= 1
    return np.cumsum(delta[:-1]) > 0


def text_udf(fn: Callable[[list[str | None]], dict[str, list]], schema: str, rows: int = 1_000, needed: Callable | None = None):
    """A column function from texts to a struct, computed for whole Arrow batches.

    Used where every other column of a table must stay as it is.  ``needed`` is
    the ``worker_cache`` that ``fn`` uses.
    """
    spark_schema: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def run(texts: pa.Array) -> pa.Array:
        free_caches(needed)
        parts = []
        for i in range(0, max(len(texts), 1), rows):
            out = fn(texts.slice(i, rows).to_pylist())
            parts.append(pa.StructArray.from_arrays([pa.array(out[f.name], f.type) for f in arrow], fields=list(arrow)))
        return_memory()
        return pa.concat_arrays(parts)

    return run


def among(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True where a value occurs in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def parts_for(docs: DataFrame, text_col: str = "text") -> int:
    """Into how many parts to deal fingerprints of these texts, so that each part fits in memory.

    At least one per shuffle partition, and one for every ``PART_BYTES`` of text.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)


def pack(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)
