"""Token counts of whole texts: batches of equal size through the tokenizer's own library, lengths only.

Texts are cut where no token can cross, so a batch holds about the same number
of bytes whether it comes from one long text or from many short ones.  Within a
batch every distinct piece is encoded once, and common pieces are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import worker_cache

BATCH_BYTES = 1_000_000
SECTION_CHARS = BATCH_BYTES // 4  # never more bytes than a batch
KEPT_PIECES = 200_000  # remembered per Python worker
KEPT_LENGTH = 40       # longer pieces are rarely seen again

# Before a single space, tab or line feed.
BETWEEN_WORDS = r"(?<=\S)(?=[ \t\n]\S)"
# A single space, taken out, for models that put one before every text themselves.
SPACE = r"(?<=[!-~]) (?=[!-~])"
# After an ideographic comma or full stop that a kana or an ideograph follows.
AFTER_STOP = r"(?<=[、。])(?=[ぁ-ゖ一-鿿])"


class TokenCounter:
    """Counts tokens with a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model)."""

    def __init__(self, path: str):
        self.encode, cuts = self._library(path)
        self.cuts = re.compile(cuts)
        self.known: dict[str, int] = {}

    @staticmethod
    def _library(path: str) -> tuple[Callable[[list[str]], list[int]], str]:
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            return lambda texts: list(map(len, model.encode(texts, num_threads=1))), SPACE
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import tokenizers
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))), f"{BETWEEN_WORDS}|{AFTER_STOP}"

    def sections(self, text: str) -> Iterator[str]:
        """The text in parts of about ``SECTION_CHARS`` characters, cut only where tokens end."""
        start = 0
        while len(text) - start > SECTION_CHARS:
            cut = self.cuts.search(text, start + SECTION_CHARS)
            if cut is None:
                break
            yield text[start:cut.start()]
            start = cut.end()
        yield text[start:]

    def count(self, texts: list[str | None]) -> list[int]:
        out = [0] * len(texts)
        batch: list[tuple[int, str]] = []
        size = 0
        for i, text in enumerate(texts):
            for section in self.sections(text or ""):
                batch.append((i, section))
                size += len(section.encode("utf-8", "surrogatepass"))
                if size >= BATCH_BYTES:
                    self._add(out, batch)
                    batch, size = [], 0
        self._add(out, batch)
        return out

    def _add(self, out: list[int], batch: list[tuple[int, str]]) -> None:
        """Add the lengths of a batch's sections to the counts of their texts."""
        pieces = [self.cuts.split(section) for _, section in batch]
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        for (i, _), found in zip(batch, pieces):
            out[i] += sum(map(self.known.__getitem__, found))
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del self.known[piece]
        if len(self.known) > KEPT_PIECES:  # frequent pieces come early, so the first half stays
            self.known = dict(islice(self.known.items(), KEPT_PIECES // 2))


@worker_cache
def load_counter(path: str) -> TokenCounter:
    """One counter per Python worker, so what it remembers serves many tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2_048, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """The table with a struct ``name``: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    Counts are those of its library without added begin or end tokens; strings
    of special tokens inside a text count as the library counts them.  A null
    text is empty: no bytes, no tokens.  Texts may be of any length; only a run
    without a place to cut is encoded in one piece.  Every row and column of
    ``docs`` stays, repeated rows included.
    """
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(load_counter(tokenizer).count(texts.to_pylist()), pa.int64())

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    counts = docs.withColumn(name, counted(F.col(text_col)))
    return counts.withColumn(name, F.struct(n_bytes.alias("n_bytes"), F.col(name).alias("n_tokens"), (F.col(name) > limit).alias("over_limit")))
