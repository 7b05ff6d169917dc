"""Secret scanning with a trigram index: only texts that can match a rule are searched for it.

Each rule's regular expression is turned into a Boolean query over trigrams that
every match must contain.  A batch of texts is indexed by those trigrams
(case-folded), the posting sets are combined as the query says, and the regular
expression runs on the remaining candidates.  A rule without mandatory trigrams
scans every text: one linear pass tells which texts match at all.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import slices, text_udf, worker_cache

MAX_EXACT = 64  # alternatives that are followed as exact strings; beyond that a query only gets weaker


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    regex: re.Pattern = field(init=False, compare=False)
    query: object = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "regex", re.compile(self.pattern, re.ASCII))
        object.__setattr__(self, "query", trigram_query(self.pattern))


def trigram_query(pattern: str) -> object:
    """Trigrams that a match must contain: True (none), a trigram, or ("and" | "or", parts)."""
    clauses, exact = _walk(_parser.parse(pattern, re.ASCII))
    return _join("and", [*clauses, _of_strings(exact)])


def _join(op: str, parts: list) -> object:
    neutral = op == "and"
    if not neutral and (True in parts or not parts):
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else (op, tuple(parts))


def _of_strings(strings: set[str]) -> object:
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2) if s[i:i + 3].isascii()]) for s in sorted(strings)])


def _walk(items) -> tuple[list, set[str]]:
    """Clauses for what lies before, and the exact strings that may end the matched text."""
    clauses: list = []
    ends = {""}

    def follow(more: set[str]) -> None:
        nonlocal ends
        if len(ends) * len(more) > MAX_EXACT:
            stop()
        ends = {a + b for a in ends for b in more} if len(more) <= MAX_EXACT else {""}

    def stop() -> None:
        nonlocal ends
        clauses.append(_of_strings(ends))
        ends = {""}

    for op, arg in items:
        if op is sre.LITERAL:
            follow({chr(arg).lower()})
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
            follow({chr(a).lower() for _, a in arg})
        elif op is sre.SUBPATTERN or op is sre.BRANCH:
            branches = [arg[-1]] if op is sre.SUBPATTERN else arg[1]
            found = [_walk(b) for b in branches]
            if not any(c for c, _ in found):
                follow(set().union(*(e for _, e in found)))
            else:
                stop()
                clauses.append(_join("or", [_join("and", [*c, _of_strings(e)]) for c, e in found]))
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            least, most, what = arg
            inner, strings = _walk(what)
            if not inner and most == 1:
                follow(strings | {""} if least == 0 else strings)
            else:
                for _ in range(min(least, 3) if not inner else 0):
                    follow(strings)
                stop()
                clauses.extend(inner if least else [])
        elif op not in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
            stop()
    return [c for c in clauses if c is not True] or ([True] if True in clauses else []), ends


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
KEY_NAME = r"(?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?"
TO_END = rf"(?s:(?:(?!-----).)*)-----END {KEY_NAME}-----"
# Without an END line: its header lines and long runs of base64, and a last line of base64 alone.
GAP = r"(?:\s|\\[nr])"
KEY_TEXT = (rf"(?:{GAP}*[A-Za-z0-9+/=]{{16,}})?(?:{GAP}+(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n]*|[A-Za-z0-9+/=]{{16,}}))*"
            r"(?:\n[A-Za-z0-9+/=]+(?=\s*(?:\n|\Z)))?")
MORE_RULES = (
    Rule("private_key", f"-----BEGIN {KEY_NAME}-----(?:{TO_END}|{KEY_TEXT})"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def mandatory(query: object) -> set[str]:
    """All trigrams that a query asks about."""
    if isinstance(query, tuple):
        return set().union(*map(mandatory, query[1]))
    return {query} if isinstance(query, str) else set()


@worker_cache
def numbering(rules: tuple[Rule, ...]) -> tuple[dict[str, int], np.ndarray]:
    """Numbers from 1 for the trigrams of all rules, and a table from three packed bytes to them."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*(mandatory(r.query) for r in rules))), 1)}
    table = np.zeros(1 << 24, np.uint16)
    for trigram, i in numbers.items():
        table[int.from_bytes(trigram.encode(), "little")] = i
    return numbers, table


class TrigramIndex:
    """Inverted index over some texts: for each trigram of the rules, the texts that hold it."""

    def __init__(self, texts: list[str], rules: tuple[Rule, ...]):
        self.texts = texts
        self.numbers, table = numbering(rules)
        parts = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        raw = np.frombuffer(b"\0\0".join([*parts, b""]), np.uint8).astype(np.uint32)
        ends = np.cumsum([len(p) + 2 for p in parts])
        found = table[raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)]
        at = np.flatnonzero(found)
        self.postings = np.zeros((len(self.numbers) + 1, len(texts)), bool)
        self.postings[found[at], np.searchsorted(ends, at, side="right")] = True

    def matching(self, rule: Rule) -> np.ndarray:
        """Texts that may match a rule."""
        if rule.query is True:
            return pc.match_substring_regex(pa.array(self.texts, pa.large_string()), rule.pattern).to_numpy(zero_copy_only=False)
        return self.candidates(rule.query)

    def candidates(self, query: object) -> np.ndarray:
        if query is True:
            return np.ones(len(self.texts), bool)
        if isinstance(query, str):
            return self.postings[self.numbers[query]]
        op, parts = query
        return (np.logical_and if op == "and" else np.logical_or).reduce([self.candidates(p) for p in parts])


def find_spans(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text: (start, rule number, end) of every match, in order; positions in code points."""
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in slices(texts):
        index = TrigramIndex(texts[start:end], rules)
        for number, rule in enumerate(rules):
            for i in start + np.flatnonzero(index.matching(rule)):
                for m in rule.regex.finditer(texts[i]):
                    if len(m[rule.group]) >= rule.least:
                        spans[i].append((m.start(), number, m.end()))
    for found in spans:
        found.sort()
    return spans


def scan_texts(texts: list[str | None], rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, n_base: int = len(BASE_RULES)) -> dict[str, list]:
    found = find_spans([t or "" for t in texts], rules)
    told = [[(n, f"{rules[n].kind}:{a}:{b}") for a, n, b in spans] for spans in found]
    return {
        **{f"n_{rules[k].kind}": [sum(n == k for n, _ in t) for t in told] for k in range(n_base)},
        "base_sha256": [hashlib.sha256(",".join(s for n, s in t if n < n_base).encode()).hexdigest() for t in told],
        "spans": [",".join(s for _, s in t) for t in told],
        "redacted": [redact(t, spans) for t, spans in zip(texts, found)],
    }


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, n_base: int = len(BASE_RULES),
                 text_col: str = "text", name: str = "secrets") -> DataFrame:
    """The table with a struct ``name``: the secrets of every whole text.

    Its fields are ``n_<kind>`` of the first ``n_base`` rules, ``base_sha256`` of
    their spans, ``spans`` of all rules as ``kind:start:end`` joined by commas,
    and ``redacted``, the text with each span replaced by ``[secret]``.  A null
    text counts as empty but stays null in ``redacted``.  Every row and column
    of ``docs`` stays, repeated rows included.
    """
    counts = "".join(f"n_{r.kind} long, " for r in rules[:n_base])
    scan = text_udf(lambda texts: scan_texts(texts, rules, n_base), f"{counts}base_sha256 string, spans string, redacted string", needed=numbering)
    return docs.withColumn(name, scan(F.col(text_col)))


def redact(text: str | None, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str | None:
    """The text with every span, overlapping ones joined, replaced by ``mask``."""
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
