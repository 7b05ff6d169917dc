"""Toxicity by compression distance: which of two Zstandard dictionaries shortens a text's windows more.

One dictionary holds what marks toxic training texts, the other what is common
in ordinary ones.  Every word of a text, with room around it, is a window; the
bytes that the toxic dictionary saves against the ordinary one are its
evidence.  A text's strongest window and its share of telling windows are held
against thresholds calibrated on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import lower_ascii, map_batches

SAMPLE_ROWS = 12_000      # expected labelled texts that dictionaries and thresholds are fitted on
TOXIC_BYTES, ORDINARY_BYTES = 8_192, 65_536
MIN_TOXIC_TEXTS = 5       # texts that must hold a word before it enters the toxic dictionary
MIN_RATIO = 10            # how much likelier it must be in a toxic text
TELLING = 4               # bytes saved from which a window counts as telling
ROOM = b" " * 24          # zstd finds no match in a block's last bytes, so a window ends in filler
CACHE = 400_000


def fill(words: list[bytes], size: int) -> bytes:
    """Dictionary content from words, the first ones last, where references are shortest."""
    total, kept = 0, []
    for word in words:
        total += len(word) + 1
        if total > size:
            break
        kept.append(word)
    return b" " + b" ".join(reversed(kept)) + b" "


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibrated weights of the evidence."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def __post_init__(self):
        self.saved: dict[bytes, int] = {}
        self.compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights, "saved": {}, "compressors": []}

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each word; words seen before are looked up."""
        if not self.compressors:
            params = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=64, dict_size=ORDINARY_BYTES, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            for content in (self.ordinary, self.toxic):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=params)
                self.compressors.append(zstandard.ZstdCompressor(compression_params=params, dict_data=known))
        saved = self.saved
        if new := list(set(words).difference(saved)):
            windows = [b" " + word + ROOM for word in new]
            ordinary, toxic = (map(len, c.multi_compress_to_buffer(windows, threads=1)) for c in self.compressors)
            saved.update(zip(new, (a - b for a, b in zip(ordinary, toxic))))
        out = np.array([saved[w] for w in words] or [0])
        if len(saved) > CACHE:  # frequent words come early, so the first half stays
            self.saved = dict(islice(saved.items(), CACHE // 2))
        return out

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Strongest window, telling windows (log), and their share in percent (log)."""
        found = self.evidence(lower_ascii(text).split())
        telling = int((found >= TELLING).sum())
        return float(min(max(found.max(), 0), 16)), float(np.log1p(telling)), float(np.log1p(100 * telling / len(found)))

    def score(self, text: str | None) -> float:
        return float(sigmoid(np.dot(self.weights, (1.0, *self.features(text)))))


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge keeps separable data finite."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit dictionaries and thresholds on about ``sample_rows`` of the labelled texts.

    Without toxic or without ordinary texts every score is the share of toxic labels.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    n = labels.count()
    part = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int((1 << 20) * min(1.0, sample_rows / max(n, 1))))
    # At most about sample_rows rows of two numbers: small on any executor.
    sample = docs.select(id_col, text_col).join(F.broadcast(part), id_col)

    def words(batches):
        for batch in batches:
            rows = [(w, y) for text, y in zip(batch[text_col], batch["toxic"]) for w in set(lower_ascii(text).split())] + [(None, y) for y in batch["toxic"]]
            yield {"word": [w for w, _ in rows], "toxic": [y for _, y in rows]}

    counts = (map_batches(sample.select(text_col, "toxic"), words, "word binary, toxic int").groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).persist())
    sizes = counts.where("word is null").collect()
    bad, good = (sizes[0].bad, sizes[0].good) if sizes else (0, 0)
    if not bad or not good:
        counts.unpersist()
        return ToxicityModel(b" ", b" ", (float(np.log((bad + 0.5) / (good + 0.5))), 0.0, 0.0, 0.0))
    marks = (F.col("bad") >= MIN_TOXIC_TEXTS) & (F.col("bad") / bad >= MIN_RATIO * (F.col("good") + 1) / good)
    counts = counts.where("word is not null")
    toxic = counts.where(marks).orderBy(F.desc("bad"), "word").limit(TOXIC_BYTES // 2).collect()
    ordinary = counts.where(~marks).orderBy(F.desc("good"), "word").limit(ORDINARY_BYTES // 2).collect()
    model = ToxicityModel(fill([bytes(r.word) for r in toxic], TOXIC_BYTES), fill([bytes(r.word) for r in ordinary], ORDINARY_BYTES))
    counts.unpersist()

    def features(batches):
        for batch in batches:
            yield {"x": [list(model.features(t)) for t in batch[text_col]], "y": batch["toxic"]}

    rows = map_batches(sample.select(text_col, "toxic"), features, "x array<double>, y int").collect()
    x = np.array([[1.0, *r.x] for r in rows])
    model.weights = tuple(map(float, fit_logistic(x, np.array([r.y for r in rows]))))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every whole text.

    One row per input row.  Null and empty texts hold no window and get the
    score of a text without evidence.  Repeated rows give repeated results.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def run(batches):
        for batch in batches:
            scores = [known.value.score(t) for t in batch[text_col]]
            yield {id_col: batch[id_col], "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, score double, predicted int")
