"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

A boundary between two symbols disappears only when a merge rule joins the
tokens on both sides.  How much text to the right can decide that is limited by
the rule list alone (see ``sufficient_lookahead``), so a long run of letters is
encoded through a fixed window: tokens that end early enough are final and are
emitted, the rest stays in the window.  Memory depends on the rules, not on the
length of the text.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame

from scanlake.llm.text import map_batches, worker_cache

# Split pattern of the byte-level format when the file names no pattern itself.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], width: dict[str, int]) -> int:
    """Symbols right of a boundary that suffice to decide whether it survives.

    Rule (u, v) removes a boundary only if v stands right of it.  That can fail
    only when an earlier rule took the end of v away, that is a rule whose left
    part is v or lies on v's right edge.  The bound of a rule is therefore the
    width of v plus the largest bound of such earlier rules.
    """
    right: dict[str, str] = {}
    reach: dict[str, int] = defaultdict(int)
    most = 0
    for u, v in merges:
        edge, beyond = v, reach[v]
        while edge in right:
            edge = right[edge]
            beyond = max(beyond, reach[edge])
        bound = width[v] + beyond
        reach[u] = max(reach[u], bound)
        right.setdefault(u + v, v)
        most = max(most, bound)
    return most + 1


class Codec:
    """Encoder and decoder for a ``tokenizers`` JSON file of a BPE model."""

    def __init__(self, path: str, window: int = 256, cache_size: int = 100_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, {t: max(1, len(t.removesuffix(self.suffix))) for t in self.vocab})
        self.window = self.lookahead + window
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in (self.vocab | self.special).items()}
        kinds = {n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"] or {"type": ""}])}
        self.nfc, self.lower = "NFC" in kinds, "Lowercase" in kinds
        pattern = next((p["pattern"]["Regex"] for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.pieces = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.byte_level = bool(spec["decoder"])
        symbols = byte_symbols()
        self.to_symbols = dict(enumerate(symbols))
        self.to_byte = {c: b for b, c in enumerate(symbols)}
        self.cache_size = cache_size
        self.cache: dict[str, str] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merge rules to a short run of symbols: lowest rank first, leftmost on ties."""
        rank = self.rank
        ranks = [rank.get(pair, NO_RANK) for pair in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == NO_RANK:
                break
            i = ranks.index(best)
            symbols[i] += symbols.pop(i + 1)
            ranks.pop(i)
            if i:
                ranks[i - 1] = rank.get((symbols[i - 1], symbols[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank.get((symbols[i], symbols[i + 1]), NO_RANK)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word of any length, emitted as soon as they are stable."""
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= self.window:
                done, stable = 0, len(held) - self.lookahead
                for token in self.merge(held.copy()):
                    if done + len(token) > stable:
                        break
                    done += len(token)
                    yield token
                del held[:done]
        if held:
            held[-1] += self.suffix
            yield from self.merge(held)

    def tokens(self, piece: str) -> list[str]:
        symbols = list(piece.encode("utf-8", "replace").decode("latin-1").translate(self.to_symbols))
        if len(symbols) < self.window:
            symbols[-1] += self.suffix
            return self.merge(symbols)
        return list(self.stream(symbols))

    def encode_pieces(self, text: str) -> Iterator[str]:
        """The ids of each piece of the text, joined by a space."""
        start = 0
        for mark in self.specials.finditer(text):
            yield from self._plain(text[start:mark.start()])
            yield str(self.special[mark[0]])
            start = mark.end()
        yield from self._plain(text[start:] if start else text)

    def _plain(self, text: str) -> list[str]:
        if self.nfc:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            text = text.replace("Σ", "σ").lower()  # letter by letter, without the word-final form
        pieces, cache = self.pieces(text), self.cache
        for piece in set(pieces).difference(cache):
            cache[piece] = " ".join([str(self.vocab[t]) for t in self.tokens(piece)])
        out = [cache[piece] for piece in pieces]
        if len(cache) > self.cache_size:  # frequent words come early, so the first half stays
            self.cache = dict(islice(cache.items(), self.cache_size // 2))
        return out

    def encode(self, text: str) -> list[int]:
        return [int(i) for ids in self.encode_pieces(text) for i in ids.split()]

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text for token ids, piece by piece.

        Files with a byte-level decoder give the original characters: bytes that
        do not yet complete a character are held back until the next token.
        Files without a decoder give the tokens themselves with a space between.
        """
        if not self.byte_level:
            ids, gap = iter(ids), ""
            while some := list(islice(ids, 4_096)):
                yield gap + " ".join(map(self.token.__getitem__, some))
                gap = " "
            return
        state = Utf8State()
        for i in ids:
            token = self.token[i]
            if token in self.special:
                yield state.end() + token
            else:
                yield state.feed(bytes(map(self.to_byte.__getitem__, token)))
        yield state.end()

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.decode_stream(ids))


class Utf8State:
    """Turns a stream of byte strings into text, holding an unfinished character back."""

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, cut) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                    cut -= back
                break
            if lead < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def end(self) -> str:
        text, self.held = self.held.decode("utf-8", "replace"), b""
        return text


@worker_cache
def load_codec(path: str) -> Codec:
    """One codec per Python worker, so its cache of frequent words serves many tasks."""
    return Codec(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode each whole text, decode it again and describe both.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    Returns one row per input row: the id, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by a space), ``decoded_sha256``, and ``token_ids`` if
    ``with_ids``.  A null text counts as empty: no tokens, hashes of the empty
    string.  Repeated rows give repeated results; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        codec = load_codec(tokenizer)
        for batch in batches:
            out = {id_col: batch[id_col], "n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "token_ids": []}
            for text in batch[text_col]:
                ids = " ".join(codec.encode_pieces(text or ""))
                decoded = codec.decode(map(int, ids.split()))
                out["n_tokens"].append(ids.count(" ") + bool(ids))
                out["ids_sha256"].append(hashlib.sha256(ids.encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    out["token_ids"].append(np.fromstring(ids, np.int32, sep=" "))
            yield out

    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return map_batches(docs.select(id_col, text_col), run, schema, rows=500, needed=load_codec)
