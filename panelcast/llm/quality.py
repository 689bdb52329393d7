"""Score the quality of documents with weighted rules over statistics of their text."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import log1p
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus

#: Labelled documents that are fitted, about; all if there are fewer.
TRAINING_ROWS = 4000
#: Score from which a document counts as good.
GOOD_FROM = 0.3
TREES, DEPTH, LEAST_ROWS = 30, 3, 10


CAPITALS, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
MARKS = string.punctuation.encode()

STATISTICS = ("length", "word_length", "symbols", "capitals", "digits", "distinct_words", "repeated_words",
              "distinct_lines", "line_length")


def statistics(text: str | None) -> tuple[float, ...]:
    """Values of ``STATISTICS`` for a whole text; a null text counts as empty.

    Shares of symbols, capitals and digits count ASCII characters.
    """
    text = text or ""
    raw, words, lines = text.encode(), text.split(" "), text.split("\n")
    size = max(len(raw), 1)

    def share_of(characters: bytes) -> float:
        return 1 - len(raw.translate(None, characters)) / size if raw else 0.0

    return (log1p(len(text)), len(text) / len(words), share_of(MARKS), share_of(CAPITALS), share_of(DIGITS),
            len(set(words)) / len(words), sum(map(eq, words, islice(words, 1, None))) / len(words),
            len(set(lines)) / len(lines), log1p(len(text) / len(lines)))


Condition = tuple[str, bool, float]  # statistic, whether it must be above, threshold


@dataclass
class RuleModel:
    """Conjunctions of conditions with a weight each, added up in a logistic score."""

    rules: list[tuple[tuple[Condition, ...], float]]
    bias: float

    def score(self, stats: dict[str, Column]) -> Column:
        """The model as one column expression over statistics."""
        def holds(c: Condition) -> Column:
            return stats[c[0]] > c[2] if c[1] else stats[c[0]] <= c[2]

        terms = [F.lit(self.bias)]
        terms += [F.when(reduce(Column.__and__, map(holds, conditions)), weight).otherwise(0.0)
                  for conditions, weight in self.rules]
        while len(terms) > 1:  # added in pairs: a flat tree is planned and compiled with less memory
            terms = [reduce(Column.__add__, terms[k:k + 2]) for k in range(0, len(terms), 2)]
        return 1 / (1 + F.exp(-terms[0]))


def tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], rng: np.random.Generator) -> set[tuple[Condition, ...]]:
    """Conditions on the way to every node of one small regression tree."""
    found: set[tuple[Condition, ...]] = set()

    def grow(rows: np.ndarray, path: tuple[Condition, ...]) -> None:
        if path:
            found.add(tuple(sorted(path)))
        if len(path) == DEPTH or len(rows) < 2 * LEAST_ROWS or y[rows].min() == y[rows].max():
            return
        best = (0.0, 0, 0.0)
        for f in rng.choice(len(names), (len(names) + 1) // 2, replace=False):
            order = rows[np.argsort(x[rows, f], kind="stable")]
            values, total = x[order, f], np.cumsum(y[order])
            n = np.arange(1, len(order))
            gain = total[:-1] ** 2 / n + (total[-1] - total[:-1]) ** 2 / (len(order) - n) - total[-1] ** 2 / len(order)
            gain[(values[1:] == values[:-1]) | (n < LEAST_ROWS) | (len(order) - n < LEAST_ROWS)] = 0
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (float(gain[k]), int(f), float((values[k] + values[k + 1]) / 2))
        gain, f, threshold = best
        if gain > 1e-9:
            above = x[rows, f] > threshold
            grow(rows[~above], (*path, (names[f], False, threshold)))
            grow(rows[above], (*path, (names[f], True, threshold)))

    grow(np.arange(len(y)), ())
    return found


def applied(rules: list[tuple[Condition, ...]], x: np.ndarray, names: list[str]) -> np.ndarray:
    """Whether each rule holds for each row, as 0 or 1."""
    out = np.ones((len(x), len(rules)), np.float32)
    for column, rule in zip(out.T, rules):
        for name, above, threshold in rule:
            column *= (x[:, names.index(name)] > threshold) == above
    return out


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights with an absolute penalty, by accelerated proximal gradient steps until they settle."""
    weights = moved = np.zeros(x.shape[1] + 1)
    design = np.hstack((x, np.ones((len(x), 1)))).astype(np.float64)
    vector = np.ones(design.shape[1])
    for _ in range(20):  # largest eigenvalue, for the step size
        vector = design.T @ (design @ vector)
        vector /= np.linalg.norm(vector)
    rate = 4 * len(y) / np.linalg.norm(design @ vector) ** 2
    shrink = np.append(np.full(x.shape[1], penalty * rate), 0)
    t = 1.0
    for _ in range(steps):
        step = moved - rate * (design.T @ (1 / (1 + np.exp(-(design @ moved))) - y)) / len(y)
        new = np.sign(step) * np.maximum(np.abs(step) - shrink, 0)
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        settled = np.abs(new - weights).max() < 1e-4
        moved, weights, t = new + (t - 1) / after * (new - weights), new, after
        if settled:
            break
    return weights[:-1], float(weights[-1])


def fit(x: np.ndarray, y: np.ndarray, names: list[str]) -> RuleModel:
    """Rules from trees on random halves of the rows, then the few weights that matter.

    Each tree is fitted to what the trees before it left unexplained.  The penalty is
    the one with the least log loss on every fifth row.  With one class only, or
    without rows, the score is the same for all documents.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if len(y) < 4 * LEAST_ROWS or y.min() == y.max():
        return RuleModel([], start)
    rng, rules, rest = np.random.default_rng(11), set(), y - y.mean()
    for _ in range(TREES):
        rows = rng.choice(len(y), (len(y) + 1) // 2, replace=False)
        new = tree_rules(x[rows], rest[rows], names, rng)
        if new:
            held = applied(sorted(new), x, names)
            rest = rest - 0.3 * held @ np.linalg.lstsq(held[rows], rest[rows], rcond=None)[0]
        rules |= new
    ordered = sorted(rules)
    held = applied(ordered, x, names)
    first = {column.tobytes(): i for i, column in reversed(list(enumerate(held.T)))}
    once = sorted(first.values())  # rules that hold for the same rows count once
    ordered, held = [ordered[i] for i in once], held[:, once]
    aside = np.arange(len(y)) % 5 == 0

    def loss(penalty: float) -> float:
        weights, bias = lasso(held[~aside], y[~aside], penalty)
        chance = np.clip(1 / (1 + np.exp(-(held[aside] @ weights + bias))), 1e-6, 1 - 1e-6)
        return float(-np.where(y[aside] == 1, np.log(chance), np.log(1 - chance)).mean())

    weights, bias = lasso(held, y, min((1e-2, 3e-3, 1e-3, 3e-4), key=loss))
    return RuleModel([(r, float(w)) for r, w in zip(ordered, weights) if abs(w) > 1e-3], bias)


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, and score (0 to 1, higher is better).

    The model learns ``labels.quality`` from about ``training_rows`` documents that
    are not held out, chosen by a hash of doc_id.  Null texts score like empty ones.
    """
    names = list(STATISTICS)

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=names)

    measured = corpus.written(documents.select(
        "doc_id", corpus.held_out(F.col("doc_id")).alias("held_out"), measure.asNondeterministic()("text").alias("s")).select(
        "doc_id", "held_out", "s.*"), "statistics")
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    learned = measured.where(~F.col("held_out")).join(known, "doc_id").withColumn("order", F.xxhash64("doc_id", *names))
    rows = corpus.chosen_by_hash(learned, "order", training_rows).select("order", *names, "quality").toPandas()
    rows = rows.sort_values(["order", "quality"])
    model = fit(rows[names].to_numpy(), rows["quality"].to_numpy("float64"), names)
    return measured.select("doc_id", "held_out", model.score({n: F.col(n) for n in names}).alias("score"))


def good_documents(documents: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """``documents`` without those that score below ``good_from``; rows without a doc_id stay."""
    name = corpus.free_name(documents, "bad")
    bad = score_quality(documents, labels).where(F.col("score") < good_from).select(F.col("doc_id").alias(name)).distinct()
    return documents.join(bad, F.col("doc_id") == F.col(name), "left_anti")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: a quality score and whether it counts as good."""
    scored = score_quality(corpus.read(spark, root, "documents"), corpus.read(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
