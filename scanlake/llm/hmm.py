"""A hidden Markov language model over words, trained on the whole corpus.

Latent states emit word classes: each frequent word is a class of its own, all
others share classes by their ending.  A word is then drawn from its class by
its smoothed count, so the model gives an exact probability to any text.
Baum-Welch statistics are added up across partitions; the scaled forward
recursion gives the likelihood.

Counts of frequent words are summed per class and stay small.  Every other
word's count comes from a shuffle by word, in which each task first merges its
own texts, and goes back as partial sums: packed per group of texts that were
merged together, and added up there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import hash_spans, lower_ascii, map_batches, pack, parts_for, slices, unpack, word_spans
from scanlake.session import run_folder

FREQUENT = 2_000       # words with a class of their own
ENDINGS = 256          # classes of the other words
STATES = 4
ROUNDS = 5             # Baum-Welch rounds over all training texts
ADD = 0.1              # added to every word count
SLICE_TOKENS = 400_000
END = FREQUENT + ENDINGS


def classify(text: str | None, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and class of every word of a text; ``frequent`` holds sorted hashes."""
    data = lower_ascii(text)
    starts, ends = word_spans(data)
    raw = np.frombuffer(data, np.uint8)
    hashes = hash_spans(raw, starts, ends)
    classes = np.zeros(len(hashes), np.int64)
    if len(hashes):
        last = raw[ends - 1].astype(np.int64) * 31 + raw[np.maximum(ends - 2, starts)] * 7 + np.minimum(ends - starts, 8) * 13
        classes = FREQUENT + last % ENDINGS
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
            classes = np.where(frequent[at] == hashes, at, classes)
    return hashes, classes


@dataclass
class Hmm:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def run(self, texts: list[np.ndarray], learn: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-likelihood of each class sequence and, to learn, the expected counts.

        Texts advance side by side, the longest first, so that each step works
        on those that still go on.
        """
        size = np.array([len(t) for t in texts])
        order = np.argsort(-size, kind="stable")
        alive = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")  # texts longer than t
        offset = np.concatenate([[0], np.cumsum(alive)])
        symbols = np.empty(offset[-1], np.int64)
        for rank, i in enumerate(order):
            symbols[offset[:size[i]] + rank] = texts[i]
        emitted = self.emit.T[symbols]
        scale = np.empty(len(symbols))
        forward = np.empty_like(emitted) if learn else None
        log = np.zeros(len(texts))
        state = np.broadcast_to(self.start, (len(texts), len(self.start)))
        for t, n in enumerate(alive):
            a, b = offset[t], offset[t + 1]
            state = (state[:n] @ self.move if t else state[:n]) * emitted[a:b]
            s = scale[a:b] = state.sum(axis=1)
            state = state / s[:, None]
            if learn:
                forward[a:b] = state
            else:
                log[:n] += np.log(s)
        if not learn:
            out = np.empty(len(texts))
            out[order] = log
            return out, None
        moves = np.zeros_like(self.move)
        weight = np.empty_like(forward)
        for t in range(len(alive) - 1, -1, -1):
            a, b, n = offset[t], offset[t + 1], alive[t]
            back = np.ones((n, len(self.start)))
            if t + 1 < len(alive):
                c, d, m = offset[t + 1], offset[t + 2], alive[t + 1]
                ahead = emitted[c:d] * later / scale[c:d, None]
                back[:m] = ahead @ self.move.T
                moves += forward[a:a + m].T @ ahead
            weight[a:b] = forward[a:b] * back
            later = back
        emits = np.array([np.bincount(symbols, w, minlength=self.emit.shape[1]) for w in weight.T])
        return log, np.concatenate([weight[:alive[0] if len(alive) else 0].sum(axis=0), (moves * self.move).ravel(), emits.ravel()])

    def updated(self, counts: np.ndarray) -> Hmm:
        """The model that the expected counts make likeliest, lightly smoothed."""
        k = len(self.start)
        parts = counts[:k] + 1e-2, counts[k:k + k * k].reshape(k, k) + 1e-2, counts[k + k * k:].reshape(k, -1) + 1e-2
        return Hmm(*(p / p.sum(axis=-1, keepdims=True) for p in parts))


def first_estimate(counts: np.ndarray) -> Hmm:
    """States that last, each with the corpus's class frequencies, set apart by noise."""
    emit = (counts + 0.1) * np.exp(np.random.default_rng(3).normal(0, 1, (STATES, len(counts))))
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    return Hmm(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=1, keepdims=True))


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the commonest words, counted over all texts and merged within tasks first."""
    def run(batches):
        for batch in batches:
            found = [t or "" for t in batch["text"]]
            for start, end in slices(found, 8_000_000):
                word, n = np.unique(np.concatenate([classify(t, np.zeros(0, np.uint64))[0] for t in found[start:end]]), return_counts=True)
                yield {"word": word.view(np.int64), "n": n}

    counts = map_batches(texts.select("text"), run, "word long, n long", rows=10_000).groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))


def token_slices(texts: list[np.ndarray]):
    """Groups of texts with about ``SLICE_TOKENS`` tokens, of similar length."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    group, size = [], 0
    for i in order:
        if group and size + len(texts[i]) > SLICE_TOKENS:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(texts[i])
    if group:
        yield group


def sum_counts(df: DataFrame, fn, size: int) -> np.ndarray:
    """Add up one vector of ``size`` numbers per task."""
    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            total += fn(batch)
        at = np.flatnonzero(total)
        yield {"i": at.tolist(), "v": total[at].tolist()}

    out = np.zeros(size)
    for r in map_batches(df, run, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect():
        out[r.i] = r.v
    return out


def sequences(batch: dict[str, list]) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint16).astype(np.int64) for s in batch["symbols"]]


def starts_of(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    if len(keys[0]) == 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))


def rare_word_sums(docs: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """What the words outside ``frequent`` add to each text, from their counts in all training texts.

    Texts travel as merged groups: a word goes once from each group, with its
    count there and the texts that hold it.  Rows with ``bundle`` answer one
    group: for each text in ``keys`` the sum of log10(count + ADD) over its
    words of this part, and how many of them training knows.  Rows with
    ``class``: its ``n`` distinct training words.
    """
    names = ("part", "bundle", "words", "classes", "trained", "held", "texts", "times", "keys")

    def send(batches):
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for start, end in slices(texts, 8_000_000):
                yield merge(texts[start:end], np.array(batch["train"][start:end], bool), np.array(batch["row_key"][start:end], np.int64))

    def merge(texts, train, keys):
        found = [classify(t, frequent) for t in texts]
        h, c = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        t = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        rare = c >= FREQUENT
        h, c, t = h[rare], c[rare], t[rare]
        order = np.argsort(h, kind="stable")  # texts stay in order within a word
        h, c, t = h[order], c[order], t[order]
        first = starts_of(h, t)
        times = np.diff(np.append(first, len(h)))
        h, c, t = h[first], c[first], t[first]
        part = (h % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        out = {name: [] for name in names}
        bundle = int(keys[0])
        for p in np.flatnonzero(np.diff(cuts)):
            at = order[cuts[p]:cuts[p + 1]]
            word = starts_of(h[at])
            used, local = np.unique(t[at], return_inverse=True)
            row = (int(p), bundle, h[at][word].tobytes(), pack(c[at][word] - FREQUENT, np.uint8), pack(np.add.reduceat(times[at] * train[t[at]], word), np.uint32),
                   pack(np.diff(np.append(word, len(at))), np.uint32), pack(local, np.uint32), pack(times[at], np.uint32), keys[used].tobytes())
            for name, value in zip(names, row):
                out[name].append(value)
        return out

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        words = [np.frombuffer(r["words"], np.uint64) for r in rows]
        known, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, np.concatenate([unpack(r["trained"], np.uint32) for r in rows]), len(known))
        kinds = np.zeros(len(known), np.int64)
        kinds[place] = np.concatenate([unpack(r["classes"], np.uint8) for r in rows])
        distinct = np.bincount(kinds[total > 0], minlength=ENDINGS)
        classes = np.flatnonzero(distinct)
        out = {"bundle": [], "keys": [], "sums": [], "seen": []}
        start = 0
        for r, w in zip(rows, words):
            c = np.repeat(total[place[start:start + len(w)]], unpack(r["held"], np.uint32))
            start += len(w)
            local, times = unpack(r["texts"], np.uint32), unpack(r["times"], np.uint32)
            size = len(r["keys"]) // 8
            out["bundle"].append(r["bundle"])
            out["keys"].append(r["keys"])
            out["sums"].append(np.bincount(local, times * np.log10(c + ADD), size).tobytes())
            out["seen"].append(pack(np.bincount(local, times * (c > 0), size), np.uint32))
        blank, none = [None] * len(rows), [None] * len(classes)
        return pa.table({
            "bundle": pa.array(out["bundle"] + none, pa.int64()),
            **{k: pa.array(out[k] + none, pa.binary()) for k in ("keys", "sums", "seen")},
            "class": pa.array(blank + classes.tolist(), pa.int32()),
            "n": pa.array(blank + distinct[classes].tolist(), pa.int64()),
        })

    schema = "part int, bundle long, words binary, classes binary, trained binary, held binary, texts binary, times binary, keys binary"
    return map_batches(docs.select("row_key", "text", "train"), send, schema).groupBy("part").applyInArrow(count, "bundle long, keys binary, sums binary, seen binary, class int, n long")


def unbundled(answers: DataFrame) -> DataFrame:
    """Add up the answers to each group of texts: (row_key, log_sum, n)."""
    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys, local = np.unique(np.concatenate([np.frombuffer(r["keys"], np.int64) for r in rows]), return_inverse=True)
        sums = np.bincount(local, np.concatenate([np.frombuffer(r["sums"]) for r in rows]), len(keys))
        seen = np.bincount(local, np.concatenate([unpack(r["seen"], np.uint32) for r in rows]), len(keys))
        return pa.table({"row_key": keys, "log_sum": sums, "n": seen.astype(np.int64)})

    return answers.where("bundle is not null").groupBy("bundle").applyInArrow(add, "row_key long, log_sum double, n long")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Unigram and hidden-Markov log10 probability of every whole text, trained on those not held out.

    Texts are lower-cased (A-Z); their tokens are the words and one end.  One
    row per input row: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``.  A null
    text is empty and has the end only.  Repeated rows count as often as they
    stand there.  Intermediate tables go to the shared folder.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), (~held_out).alias("train"), F.xxhash64(id_col, text_col).alias("row_key"))
    frequent = frequent_words(docs.where("train"))

    def symbols(batches):
        for batch in batches:
            yield {k: batch[k] for k in ("id", "row_key", "train")} | {
                "symbols": [np.append(classify(t, frequent)[1], END).astype(np.uint16).tobytes() for t in batch["text"]]}

    id_type = docs.schema["id"].dataType.simpleString()
    map_batches(docs.select("id", "row_key", "train", "text"), symbols, f"id {id_type}, row_key long, train boolean, symbols binary").write.parquet(f"{folder}/symbols")
    texts = spark.read.parquet(f"{folder}/symbols")
    rare_word_sums(docs, frequent, parts_for(docs)).write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")

    counts = sum_counts(texts.where("train").select("symbols"), lambda b: np.bincount(np.concatenate(sequences(b)), minlength=END + 1), END + 1)
    distinct = (counts > 0).astype(float)
    distinct[FREQUENT:END] = 0
    for r in rare.where("class is not null").groupBy("class").agg(F.sum("n").alias("n")).collect():
        distinct[FREQUENT + r["class"]] = r.n
    total = counts.sum()

    model = first_estimate(counts)
    size = STATES + STATES ** 2 + STATES * (END + 1)
    for _ in range(ROUNDS if total else 0):
        def learn(batch, model=model):
            all_texts = sequences(batch)
            return sum(model.run([all_texts[i] for i in group], learn=True)[1] for group in token_slices(all_texts))

        model = model.updated(sum_counts(texts.where("train").select("symbols"), learn, size))

    # Per class, what a token adds besides its own count: nothing more for a
    # rare word, whose count comes with the sums, and all of it for the others.
    whole = np.log10(total + ADD * (distinct.sum() + 1))
    is_rare = (np.arange(END + 1) >= FREQUENT) & (np.arange(END + 1) < END)
    base = np.where(is_rare, 0, np.log10(counts + ADD)) - whole
    within = np.where(is_rare, -np.log10(counts + ADD * (distinct + 1)), 0)
    seen = (~is_rare & (counts > 0)).astype(int)

    def forward(batches):
        for batch in batches:
            all_texts = sequences(batch)
            logs = np.zeros(len(all_texts))
            for group in token_slices(all_texts):
                logs[group] = model.run([all_texts[i] for i in group])[0] / np.log(10)
            yield {"id": batch["id"], "row_key": batch["row_key"], "held_out": [not t for t in batch["train"]], "copies": [1] * len(all_texts),
                   "n_tokens": [len(s) for s in all_texts], "n_known": [int(seen[s].sum()) for s in all_texts],
                   "base_score": [float(base[s].sum()) for s in all_texts], "score": [float(x + within[s].sum()) for x, s in zip(logs, all_texts)]}

    scored = map_batches(texts, forward, f"id {id_type}, row_key long, held_out boolean, copies long, n_tokens long, n_known long, base_score double, score double")
    sums = unbundled(rare).select(
        F.lit(None).cast(id_type).alias("id"), "row_key", F.lit(None).cast("boolean").alias("held_out"), F.lit(0).alias("copies"), F.lit(0).alias("n_tokens"),
        F.col("n").alias("n_known"), F.col("log_sum").alias("base_score"), F.col("log_sum").alias("score"))
    each = scored.unionByName(sums).groupBy("row_key").agg(
        F.first("id", ignorenulls=True).alias("id"), F.first("held_out", ignorenulls=True).alias("held_out"), *[F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base_score", "score")])
    share = lambda c: F.col(c) / F.col("copies")
    return each.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.col("id").alias(id_col), "held_out", share("n_tokens").cast("long").alias("n_tokens"), share("n_known").cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), share("base_score").alias("base_score"), share("score").alias("score"))
