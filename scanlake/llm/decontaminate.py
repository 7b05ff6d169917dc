"""Benchmark decontamination: find benchmark passages in texts, quoted in part or edited.

Every item is cut into overlapping pieces, and a text holds the item if it holds
one of them with few edits.  A piece of m characters with at most e edits still
shares m - q + 1 - q*e character q-grams with the original (the q-gram lemma),
and these lie on nearby diagonals.  So shared q-grams are sorted by diagonal
band; where enough of them lie close together, the pieces there are verified by
banded alignment, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import slices, text_udf

Q = 7
PIECE, STEP = 50, 10      # characters of a piece, and from one piece to the next
EDIT_PERCENT = 10         # edits allowed per hundred characters of a piece
LEAST_CHARS = 12          # shorter items are too short to identify
BAND = PIECE * EDIT_PERCENT // 100 + 1
TABLE_BITS = 24           # at most, for the table that tells benchmark q-grams
BLOCK_CHARS = 4_000_000   # benchmark text searched for in one pass
SLICE_CHARS = 1 << 19     # text searched at once
MOST_SHARED = 4_000_000   # shared q-grams held at once
NOTHING, ANYTHING = 0xFFFFFFFF, 0xFFFFFFFE  # codes that equal no character, and every one
LEAK = "array<struct<item_id: string, start: int, edits: int>>"


def normalize(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def qgrams(c: np.ndarray) -> np.ndarray:
    """Rolling hash of every 7 consecutive characters, from those of 2 and 4."""
    if len(c) < Q:
        return c[:0]
    two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    two ^= two >> np.uint32(15)
    four = two[:-2] * np.uint32(0x85EBCA6B) + two[2:]
    four ^= four >> np.uint32(13)
    seven = four[:-3] * np.uint32(0xC2B2AE35) + four[3:]
    seven ^= seven >> np.uint32(16)
    return seven * np.uint32(0x27D4EB2F)


def joined(texts: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array, each followed by a gap that equals no character, and where each starts."""
    blank = np.full(gap, NOTHING, np.uint32)
    starts = np.cumsum([0, *(len(t) + gap for t in texts)])
    return np.concatenate([part for t in texts for part in (t, blank)]), starts[:-1]


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from low to below high, for many pairs, and the pair that it belongs to."""
    n = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) - (np.cumsum(n) - n - low)[owner], owner


@dataclass
class Benchmark:
    """One block of benchmark items, indexed by q-gram."""

    ids: list[str]
    texts: list[str]
    starts: np.ndarray = field(init=False)

    def __post_init__(self):
        text, self.starts = joined([codes(t) for t in self.texts], PIECE)
        self.size = len(text)
        sizes = np.array([len(t) for t in self.texts])
        length = np.minimum(sizes, PIECE)
        budget = np.minimum(length * EDIT_PERCENT // 100, (length - Q) // Q)
        self.need = length - Q + 1 - Q * budget
        self.span = length - Q + budget
        self.room = Q * budget
        # Pieces start every few characters; the last one ends with the item.
        at = [np.append(np.arange(0, n - m, STEP), n - m) for n, m in zip(sizes, length)]
        self.piece_item = np.repeat(np.arange(len(at)), [len(a) for a in at])
        self.piece_at = np.concatenate(at) + self.starts[self.piece_item]
        self.piece_budget = budget[self.piece_item]
        self.middle = self.piece_at + length[self.piece_item] // 2
        self.pieces = text[np.minimum(self.piece_at + np.arange(PIECE)[:, None], len(text) - 1)]
        self.pieces[np.arange(PIECE)[:, None] >= length[self.piece_item]] = ANYTHING
        inside, _ = ranges(self.starts, self.starts + sizes - Q + 1)
        grams = qgrams(text)[inside]
        order = np.argsort(grams, kind="stable")
        self.at = inside[order]
        self.keys, first = np.unique(grams[order], return_index=True)
        self.first = np.append(first, len(grams))
        bits = min(TABLE_BITS, len(grams).bit_length() + 4)
        self.shift = np.uint32(32 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[grams >> self.shift] = True

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(piece, diagonal, edits) of every piece found; the diagonal is the first of its band."""
        grams = qgrams(text)
        hits = np.flatnonzero(self.table[grams >> self.shift])
        key = np.minimum(np.searchsorted(self.keys, grams[hits]), len(self.keys) - 1)
        same = self.keys[key] == grams[hits]
        hits, key = hits[same], key[same]
        low, high = self.first[key], self.first[key + 1]
        if (high - low).sum() > MOST_SHARED and len(text) > 8 * PIECE:
            half = len(text) // 2
            piece, diagonal, edits = self.places(text[half:])
            return tuple(map(np.concatenate, zip(self.places(text[:half + 2 * PIECE]), (piece, diagonal + half, edits))))
        posting, owner = ranges(low, high)
        # Bands of two halves, each half overlapping the next: any run of
        # diagonals as wide as the budget lies whole in one of them.
        text_at = hits[owner]
        shifted = text_at - self.at[posting] + (self.size + BAND)
        band = shifted // BAND
        keys = band << 24 | text_at << 4 | shifted - band * BAND
        keys = np.concatenate([keys, keys - (1 << 24) + BAND])
        keys.sort()
        # First by what holds for every item, then by each item's own numbers.
        least = int(self.need.min())
        dense = np.flatnonzero(keys[least - 1:] - keys[:max(0, len(keys) - least + 1)] < int(self.span.max()) + 1 << 4)
        band, text_at = keys[dense] >> 24, keys[dense] >> 4 & (1 << 20) - 1
        at = text_at - (band * BAND + (keys[dense] & 15)) + (self.size + BAND)
        item = np.searchsorted(self.starts, at, "right") - 1
        last = dense + self.need[item] - 1
        enough = last < len(keys)
        enough[enough] = keys[last[enough]] - keys[dense[enough]] < self.span[item[enough]] + 1 << 4
        band, at, item = band[enough], at[enough], item[enough]
        # A piece that is here has the first of its shared q-grams at one of these places.
        piece, owner = ranges(np.searchsorted(self.piece_at, at - self.room[item], "left"), np.searchsorted(self.piece_at, at, "right"))
        found = np.unique(piece << 40 | band[owner])
        piece, diagonal = found >> 40, (found & (1 << 40) - 1) * BAND - self.size - BAND
        edits = self.edits(piece, text, diagonal)
        good = edits <= self.piece_budget[piece]
        return piece[good], diagonal[good], edits[good]

    def edits(self, piece: np.ndarray, text: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Fewest edits that turn each piece into a stretch of text within its band of diagonals."""
        width = 2 * BAND
        padded = np.concatenate([np.full(2 * PIECE, NOTHING, np.uint32), text, np.full(2 * PIECE, NOTHING, np.uint32)])
        cells = self.piece_at[piece] + diagonal + 2 * PIECE + np.arange(width)[:, None]
        cost = np.zeros((width, len(piece)), np.int8)
        for i in range(PIECE):
            char = self.pieces[i, piece]
            step = cost + ((padded[cells + i] != char) & (char != ANYTHING))
            np.minimum(step[:-1], cost[1:] + 1, out=step[:-1])
            for k in range(1, width):
                np.minimum(step[k], step[k - 1] + 1, out=step[k])
            cost = step
        return cost.min(axis=0)

    def leaks(self, texts: list[str]) -> list[list[dict]]:
        """Items found in each normalised text, each at the place that holds most of its pieces."""
        out = [[] for _ in texts]
        for start, end in slices(texts, SLICE_CHARS):
            each = [codes(t) for t in texts[start:end]]
            whole, starts = joined(each, BAND)
            found = set()
            for at in range(0, len(whole), SLICE_CHARS):
                piece, diagonal, edits = self.places(whole[at:at + SLICE_CHARS + 2 * PIECE])
                diagonal = diagonal + at
                owner = np.searchsorted(starts, self.middle[piece] + diagonal + BAND, "right") - 1
                found.update(zip(*(x.tolist() for x in (owner, self.piece_item[piece], diagonal, piece, edits))))
            places: dict[tuple[int, int, int], tuple[int, int]] = {}
            for *place, _, edits in found:
                n, total = places.get(tuple(place), (0, 0))
                places[tuple(place)] = n - 1, total + edits
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for (text, item, diagonal), score in places.items():
                best[text, item] = min(best.get((text, item), (0, 0, 0)), (*score, diagonal))
            for (text, item), (_, _, diagonal) in sorted(best.items()):
                edits, at = align(codes(self.texts[item]), each[text], int(self.starts[item] + diagonal - starts[text]))
                out[start + text].append({"item_id": self.ids[item], "start": at, "edits": edits})
        return out


def align(item: np.ndarray, text: np.ndarray, diagonal: int) -> tuple[int, int]:
    """Fewest edits that turn the whole item into a stretch of text near a diagonal, and where that starts.

    Characters of the item that the text lacks count as edits.
    """
    reach = PIECE + len(item) * EDIT_PERCENT // 100
    first, width = diagonal - reach, 2 * (reach + BAND)
    padded = np.full(len(item) + width, NOTHING, np.uint32)
    low, high = max(first, 0), min(first + len(padded), len(text))
    padded[low - first:high - first] = text[low:high]
    # Cell k of row i: item[:i] against text ending at first + i + k, as edits and, below them, the start.
    edit = 1 << 32
    offsets = np.arange(width) * edit
    cost = np.arange(width)
    for i, char in enumerate(item):
        step = cost + (padded[i:i + width] != char) * edit
        step[:-1] = np.minimum(step[:-1], cost[1:] + edit)
        cost = np.minimum.accumulate(step - offsets) + offsets
    edits, start = divmod(int(cost.min()), edit)
    return edits, max(0, first + start)


def blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size; items of fewer than ``LEAST_CHARS`` characters are left out."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        text = normalize(row[1])
        if len(text) < LEAST_CHARS:
            continue
        if texts and size + len(text) > block_chars:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(text)
        size += len(text)
    if texts:
        yield Benchmark(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               name: str = "leaks", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The table with a column ``name``: benchmark items found in each whole text.

    A text holds an item if it holds any 50 characters of it, or the whole of a
    shorter one, with at most a tenth of them edited.  Each entry has the item's
    id, where it starts in the normalised text and how many edits the whole item
    has there, missing characters included.  Null and empty texts hold none; an
    empty benchmark finds none; items of fewer than 12 characters are too short
    to identify.  Every row and column of ``docs`` stays, repeated rows included.
    """
    found = [F.from_json(F.lit("[]"), LEAK)]
    for block in blocks(benchmark, item_id_col, item_text_col, block_chars):
        known = docs.sparkSession.sparkContext.broadcast(block)

        def search(texts: list[str | None], known=known) -> dict[str, list]:
            return {"found": known.value.leaks([normalize(t) for t in texts])}

        found.append(text_udf(search, f"found {LEAK}")(F.col(text_col))["found"])
    return docs.withColumn(name, F.concat(*found))
