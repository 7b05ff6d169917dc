"""Spelling variants, token counts and whitening against brute force on small rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest

from scanlake.llm import token_counts
from scanlake.llm.spelling import spelling_variants
from scanlake.llm.token_counts import TokenCounter, count_tokens
from scanlake.llm.whitening import eigenvectors, whiten


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(rows, ratio=10):
    count = collections.Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            count[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v.encode()), default=None)
        form[w] = best if best and count[best] >= ratio * count[w] else None
    out = {}
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, count[w], len(near[w]), count[form[w]] if form[w] else None)
    return out


def test_spelling_variants(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abcé") for _ in range(r.randrange(6, 10))) for _ in range(150)] + ["aaaaaaa", "aaaaaaaa", "ÀÉÎÕÜßÿ×", "Computer", "letters"]
    for w in words[::3]:  # slips made up for this test
        i = r.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + "z" + w[i:], w[:i] + "q" + w[i + 1:]]
    chain = ["mountain"] * 300 + ["mountaim"] * 25 + ["mountzim"] * 2
    rows = [(i, " ".join(r.choices(words, k=80) + r.sample(chain, 20))) for i in range(80)]
    rows += [(None, "letters, letters; LETTERS"), (100, None), (101, ""), (102, "a1b 2"), (3, rows[3][1]), (103, "x" * 50_000)]
    out = spelling_variants(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")).collect()
    want = brute_variants(rows)
    assert len(out) == len(want)
    assert {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in out} == want
    assert any(f and f != root for f, root, *_ in want.values())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(name, monkeypatch):
    monkeypatch.setattr(token_counts, "SECTION_CHARS", 300)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 2_000)
    path, r = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(6)
    parts = ["a", "B", "9", " ", " ", "\n", "\t", "  ", "'s", "'", "。", "、", "日本", "か", "゙", "́", "Σ", "é", "<|endoftext|>", "<s>", "\xa0", "ing", "the ", "!!"]
    texts = [None, "", " ", "x" * 5_000] + ["".join(r.choices(parts, k=r.randrange(1, 600))) for _ in range(300)]
    if name.endswith(".model"):
        want = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])
    else:
        want = pytest.importorskip("tokenizers").Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert TokenCounter(path).count(texts) == [len(w) for w in want]


def test_token_count_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "one é"), (2, None), (2, None), (3, "word " * 2_048), (4, "word " * 300_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_tokens int")
    out = count_tokens(docs, path).select("doc_id", "n_tokens", "tokens.*").orderBy("doc_id").collect()
    assert [tuple(x) for x in out] == [(1, 0, 6, 2, False), (2, 0, 0, 0, False), (2, 0, 0, 0, False), (3, 0, 10_240, 2_048, False), (4, 0, 1_500_000, 300_000, True)]
    assert count_tokens(docs.limit(0), path).count() == 0


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(60, 60)))[0]
    for values in (np.linspace(5, 1, 60), np.r_[9, 4 + 1e-7 * np.arange(20), np.full(20, 2.0), np.geomspace(1, 1e-6, 19)]):
        a = (basis * values) @ basis.T
        a = (a + a.T) / 2
        found, x = eigenvectors(a)
        assert np.abs(x.T @ x - np.eye(60)).max() < 1e-13
        assert np.abs(a @ x - x * found).max() < 1e-13 * 60
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-12)


def test_whitening(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(5, data[5].tolist(), 0)]
    bad = [(900, None, 0), (901, [None] + data[0].tolist()[1:], 0), (902, [float("nan")] * 12, 0), (903, [float("-inf")] * 12, 0), (904, [], 0), (905, [1.0], 0)]
    out = whiten(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, n int").repartition(5)).collect()
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100_000
    n = len(x)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert len(out) == n * 8
    for r in out:
        assert abs(r.whitened) == pytest.approx(abs(want[r.vec_id][r.component - 1]), abs=1e-8)
        assert (r.n, r.deviation) == (n, exact[r.vec_id])
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
        assert r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in same) == [(i, c, 0, None, 0.0) for i in (1, 2) for c in (1, 2)]
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
