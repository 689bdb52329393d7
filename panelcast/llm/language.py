"""Tell the language of documents from averaged embeddings of hashed letter groups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus

#: Rows of the embedding table, its width, and the lengths of letter groups in bytes.
BUCKETS, WIDTH, GRAMS = 1 << 14, 16, (2, 3, 4)
#: Labelled documents that are fitted, about; all if there are fewer.  Every fifth of them calibrates instead.
TRAINING_ROWS = 3000
#: Share of accepted calibration documents that must be right.
PRECISION = 0.995
UNKNOWN = "und"


def gram_rows(text: str) -> np.ndarray:
    """Table row of every group of neighbouring bytes of the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    found = []
    for n in GRAMS:
        h = np.full(max(0, len(codes) - n + 1), n, np.uint32)
        for k in range(n):
            h = (h ^ codes[k:k + len(h)]) * np.uint32(0x01000193)
        found.append((h ^ h >> np.uint32(15)) % np.uint32(BUCKETS))
    return np.concatenate(found)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Scores per table row and language: embeddings times the linear layer."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        counts = np.bincount(gram_rows(text), minlength=BUCKETS).astype(np.float32)
        return softmax((counts @ self.scores / counts.sum() + self.bias) * self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(features: np.ndarray, labels: list[str], epochs: int = 12, batch: int = 16, rate: float = 8.0) -> LanguageModel:
    """Train embeddings and softmax by stochastic gradient descent, then calibrate.

    ``features`` are shares of table rows per document.  The temperature is the one
    with the least log loss on rows kept aside, and ``accept_from`` the least
    confidence above which the wanted share of them is right.
    """
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    aside, learn = order[::5], np.setdiff1d(order, order[::5])
    learn = learn if len(learn) else order
    table = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    linear, bias = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(learn)
        for k in range(0, len(learn), batch):
            rows = learn[k:k + batch]
            x = features[rows]
            hidden = x @ table
            error = softmax(hidden @ linear + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ linear.T
            linear -= step * 0.1 * hidden.T @ error
            bias -= step * 0.01 * error.sum(0)
            used = np.flatnonzero(x.any(0))
            table[used] -= step * 10 * x[:, used].T @ back
    model = LanguageModel(languages, table @ linear, bias)
    logits = features[aside] @ model.scores + bias
    losses = {t: -np.log(softmax(logits * t)[np.arange(len(aside)), y[aside]] + 1e-12).mean() for t in 2.0 ** np.arange(-4, 5)}
    model.temperature = min(losses, key=losses.get)
    chances = softmax(logits * model.temperature)
    sure, right = chances.max(1), chances.argmax(1) == y[aside]
    ranked = np.argsort(-sure)
    good = np.flatnonzero(np.cumsum(right[ranked]) / np.arange(1, len(ranked) + 1) >= PRECISION)
    model.accept_from = float(sure[ranked[good[-1]]]) if len(good) else 1.0
    return model


def train(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on about ``rows`` documents with ``text`` and ``lang``, chosen by a hash of doc_id.

    Whole texts are counted on the executors; only counts reach the driver.  None
    if no document has both.
    """
    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        def packed(text: str) -> bytes:
            at, n = np.unique(gram_rows(text), return_counts=True)
            return np.concatenate((at, np.minimum(n, 65535))).astype("<u2").tobytes()
        return texts.map(packed)

    chosen = documents.where("lang is not null and text is not null and length(text) > 0").select(
        "lang", "text", F.xxhash64("doc_id").alias("order"))
    found = corpus.chosen_by_hash(chosen, "order", rows).select("order", "lang", counts("text").alias("n")).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["order"], r["lang"]))
    features = np.zeros((len(found), BUCKETS), np.float32)
    for row, (_, _, n) in zip(features, found):
        at, n = np.frombuffer(n, "<u2").reshape(2, -1)
        row[at] = n / n.sum(dtype=np.float64)
    return fit(features, [r["lang"] for r in found])


def with_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add a struct column ``language`` (``lang_pred``, ``score``, ``accepted``).

    ``score`` is the calibrated probability of the best language, which is
    accepted from the model's threshold on.  Texts that are null or have no letter
    are ``und`` with score 0, as is every text if there is no model.  An existing
    column ``language`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for text in texts:
            if known is None or not has_letter(text):
                rows.append((UNKNOWN, 0.0, False))
                continue
            chances = known.probabilities(text)
            best = int(chances.argmax())
            rows.append((known.languages[best], float(chances[best]), bool(chances[best] >= known.accept_from)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return documents.withColumn("language", predict.asNondeterministic()("text"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language, judged from its text by a model that saw no held-out document."""
    documents = corpus.read(spark, root, "documents")
    kept_out = corpus.held_out(F.col("doc_id"))
    model = train(documents.where(~kept_out))
    found = with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", kept_out.alias("held_out"), "language.lang_pred", "language.score", "language.accepted")
