"""Quality rules on repetition: how much of a text lies in duplicated word n-grams and lines.

Rolling 64-bit hashes of several n-gram lengths are compared within each text.
Every character of a duplicated n-gram counts once, however many duplicates
overlap it.  Each text is judged alone, so the job is one narrow pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from scanlake.llm.text import IS_SPACE, covered, hash_spans, map_batches, repeated, window_hashes, word_spans

# Largest accepted share of characters inside duplicated n-grams, by length in words.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
MIN_WORDS = 10
BASE_WINDOW = 5
BASE_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, line_share double, ngram_shares array<double>")


def duplicate_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line: how many, and their characters."""
    seen: set[str] = set()
    count = chars = 0
    for line in text.split("\n"):
        if line in seen:
            count += 1
            chars += len(line)
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    return count, chars


def measure(text: str | None, ngram_limits: dict[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT) -> tuple:
    """The figures of one text, in the order of ``COLUMNS``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    starts, ends = word_spans(data)
    chars = np.concatenate([[0], np.cumsum(((raw & 0xC0) != 0x80) & ~IS_SPACE[raw])])
    widths = chars[ends] - chars[starts]
    words, total = hash_spans(raw, starts, ends), int(chars[-1])
    n = len(words)
    shares, repeat_words, least = [], 0, n + 1
    for length in sorted({BASE_WINDOW, *ngram_limits}):
        hits = repeated(window_hashes(words, length)) if length < least else np.zeros(0, bool)
        if not hits.any():  # then no longer n-gram repeats either
            least = min(least, length)
            shares += [0.0] * (length in ngram_limits)
            continue
        inside = covered(hits, length, n)
        if length == BASE_WINDOW:
            repeat_words = int(inside.sum())
        if length in ngram_limits:
            shares.append(float(widths[inside].sum() / max(total, 1)))
    dup_lines, dup_chars = duplicate_lines(text or "")
    line_share = dup_chars / max(len(text or ""), 1)
    failed = n < MIN_WORDS or 100 * repeat_words > BASE_PERCENT * n
    within = line_share <= line_limit and all(s <= ngram_limits[k] for s, k in zip(shares, sorted(ngram_limits)))
    return n, total, sum(map(data.count, (bytes([c]) for c in SYMBOLS))), dup_lines, repeat_words, failed, not failed and within, line_share, shares


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text by its repetition.

    Returns one row per input row with the id and ``COLUMNS``.  A null or empty
    text has no words and fails.  Repeated rows give repeated results; other
    columns are ignored.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches):
        for batch in batches:
            rows = [measure(text) for text in batch[text_col]]
            yield {id_col: batch[id_col]} | {name: [r[i] for r in rows] for i, name in enumerate(names)}

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, {COLUMNS}")
