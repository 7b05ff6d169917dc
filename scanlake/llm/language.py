"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by TF-IDF.
Document frequencies come from all training texts.  The weights are fitted by
follow-the-regularised-leader with an elastic-net penalty on a bounded sample
of labelled rows, and a temperature fitted on held-back rows of that sample
calibrates the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import map_batches, text_udf

BITS = 15
LETTER = regex.compile(r"\p{L}").search
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 1_000  # expected rows per language that the weights are fitted on


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in a lower-cased text."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    two = c[:-1] * np.uint32(0x01000193) + c[1:]
    three = two[:-1] * np.uint32(0x01000193) + c[2:]
    out = np.zeros(1 << BITS, np.int64)
    for n, codes in enumerate((c, two, three), 1):
        out += np.bincount((codes + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS), minlength=1 << BITS)
    return out


def document_frequencies(texts: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """Texts in all, and texts per hashed n-gram, summed within tasks before the shuffle."""
    def run(batches):
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in batch[text_col]:
                total[:-1] += ngram_counts(text or "") > 0
                total[-1] += 1
        at = np.flatnonzero(total)
        yield {"feature": at.tolist(), "n": total[at].tolist()}

    rows = map_batches(texts.select(text_col), run, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    out = np.zeros((1 << BITS) + 1, np.int64)
    for r in rows:
        out[r.feature] = r.n
    return int(out[-1]), out[:-1]


@dataclass
class LanguageModel:
    """Fitted weights; ``predict`` judges one text."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        x = (1 + np.log(counts[at])) * self.idf[at]
        return at, x / max(np.linalg.norm(x), 1e-12)

    def logits(self, at: np.ndarray, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[at] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` with 0 for a text without a letter."""
        if not text or not LETTER(text) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.logits(*self.features(ngram_counts(text))) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 2, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> None:
    """Follow the regularised leader, one row at a time, per-coordinate learning rates."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, y = rows[i]
            p = softmax(model.logits(at, x))
            p[y] -= 1
            g = np.outer(x, p)
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * model.weights[at]
            n[at] = more
            model.weights[at] = np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(more)) / alpha + l2))
            model.bias -= 0.05 * p


def calibrate(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> float:
    """The temperature that makes held-back labels likeliest."""
    if not rows:
        return 1.0
    logits, y = np.array([model.logits(at, x) for at, x, _ in rows]), [y for *_, y in rows]
    loss = {t: -np.log(softmax(logits / t)[range(len(y)), y] + 1e-300).sum() for t in np.geomspace(0.05, 5, 60)}
    return float(min(loss, key=loss.get))


def train(labelled: DataFrame, key: Column, sample_per_language: int = SAMPLE_PER_LANGUAGE, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on texts with a language.

    ``key`` identifies a row and only decides which rows the bounded sample
    takes: about ``sample_per_language`` of each language.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull())
    total, df = document_frequencies(labelled, text_col)
    sizes = {r[lang_col]: r["count"] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    model = LanguageModel(languages, np.log((1 + total) / (1 + df)) + 1, np.zeros((1 << BITS, len(languages))), np.zeros(len(languages)))
    if not languages:
        return model
    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, sample_per_language / sizes[lang]))])[F.col(lang_col)]
    sample = labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))

    def run(batches):
        for batch in batches:
            found = [(c := ngram_counts(t or ""), np.flatnonzero(c)) for t in batch[text_col]]
            yield {"at": [at.astype(np.int32).tobytes() for _, at in found], "n": [c[at].astype(np.int32).tobytes() for c, at in found], "lang": batch[lang_col]}

    rows = []
    for r in sorted(map_batches(sample.select(text_col, lang_col), run, "at binary, n binary, lang string").collect()):
        counts = np.zeros(1 << BITS, np.int64)
        counts[np.frombuffer(r["at"], np.int32)] = np.frombuffer(r["n"], np.int32)
        rows.append((*model.features(counts), languages.index(r["lang"])))
    held = rows[::5] if len(rows) >= 50 else []
    fit_ftrl(model, [r for i, r in enumerate(rows) if i % 5 or not held])
    model.temperature = calibrate(model, held)
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """The table with a struct ``name``: ``lang_pred`` and its probability ``score``.

    Null texts and texts without a letter get ``und`` and 0.  Every row and
    column of ``docs`` stays, repeated rows included.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: n-gram table times languages

    def run(texts):
        found = [known.value.predict(t) for t in texts]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return docs.withColumn(name, text_udf(run, "lang_pred string, score double")(F.col(text_col)))
