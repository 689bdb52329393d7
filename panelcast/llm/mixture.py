"""Choose how often to use each document so that domains reach their target share of tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import corpus
from panelcast.llm.language import softmax
from panelcast.llm.shingles import mixed, shingle_set

#: Hashed words the classifier weighs, and labelled documents that are fitted, about; all if there are fewer.
BUCKETS, TRAINING_ROWS = 1 << 16, 8000
#: Documents in which a word must stand to be weighed.
LEAST_DOCUMENTS = 5
#: Steps of the rate fit at most, and the share by which a step must lower the loss for another to follow.
STEPS, TOLERANCE = 40, 1e-3

#: Wanted share of tokens of each domain of labelled documents.
TARGETS = {"standard": 0.97, "low_quality": 0.03, "toxic": 0.0}
#: How often a document of a scarce domain may be used.
MOST = 4.0


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, words: np.ndarray) -> np.ndarray:
        return softmax(self.weights[words].sum(0) + self.bias)


def word_rows(text: str | None) -> np.ndarray:
    """Table row of each distinct word of a text."""
    return np.unique(mixed(shingle_set(text, 1)) % np.uint64(BUCKETS)).astype(np.int64)


def summed(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of ``values`` in each of ``n`` groups."""
    return np.stack([np.bincount(groups, v, n) for v in values.T], axis=1)


def fit(rows: list[np.ndarray], labels: list[str], epochs: int = 10, batch: int = 32, decay: float = 2e-5) -> DomainModel:
    """Linear softmax over the words present, by stochastic gradients scaled per word."""
    domains = sorted(set(labels))
    y = np.searchsorted(domains, labels)
    common = np.bincount(np.concatenate(rows), minlength=BUCKETS) >= LEAST_DOCUMENTS
    rows = [r[common[r]] for r in rows]
    share = np.bincount(y) / len(y)
    weights, seen = np.zeros((BUCKETS, len(domains))), np.full((BUCKETS, len(domains)), 1e-2)
    bias = np.log(share)
    rng = np.random.default_rng(5)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for k in range(0, len(order), batch):
            chosen = order[k:k + batch]
            at = np.concatenate([rows[i] for i in chosen])
            of = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            error = softmax(bias + summed(of, weights[at], len(chosen)))
            error[np.arange(len(chosen)), y[chosen]] -= 1
            used, back = np.unique(at, return_inverse=True)
            gradient = summed(back, error[of], len(used)) / len(chosen) + decay * weights[used]
            seen[used] += gradient ** 2
            weights[used] -= 0.1 * gradient / np.sqrt(seen[used])
    return DomainModel(domains, weights, bias)


def train(documents: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DomainModel | None:
    """Fit on about ``rows`` documents whose doc_id ``labelled`` gives a ``domain``, chosen by hash."""
    known = labelled.where("domain is not null and doc_id is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = corpus.chosen_by_hash(known.withColumn("order", F.xxhash64("doc_id")), "order", rows).select("doc_id", "domain")

    @F.pandas_udf("binary")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([word_rows(t).astype("<u2").tobytes() for t in texts])

    # The chosen ids are few by the bound above, so the texts stay where they are.
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "domain", words("text").alias("words")).collect()
    found.sort(key=lambda r: (r["doc_id"], r["words"]))
    if not found:
        return None
    return fit([np.frombuffer(r["words"], "<u2").astype(np.int64) for r in found], [r["domain"] for r in found])


def with_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """doc_id, n_tokens (words between white space) and ``posteriors``, in the model's order of domains."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, posteriors array<double>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        return pd.DataFrame([(len(t.encode().split()) if t else 0, known.posteriors(word_rows(t))) for t in texts],
                            columns=["n_tokens", "posteriors"])

    return documents.select("doc_id", judge.asNondeterministic()("text").alias("p")).select("doc_id", "p.*")


def replayed(posteriors: np.ndarray, moves: list[np.ndarray], most: float) -> np.ndarray:
    """Rates after the given gradient steps, each followed by a return into 0 to ``most``."""
    rates = np.ones(len(posteriors))
    for move in moves:
        rates = np.clip(rates - posteriors @ move, 0, most)
    return rates


def fit_rates(judged: DataFrame, targets: np.ndarray, most: float = 1.0) -> list[np.ndarray]:
    """Gradient steps that lead to each document's rate (see ``replayed``).

    They minimise the squared relative errors of the domains' expected tokens, with
    rates from 0 to ``most``.  Only one sum per domain and task comes to the driver in a
    step.  The domain with the largest target is to be used once; the others follow
    from it.
    """
    names = [f"d{k}" for k in range(len(targets))]

    def expected(moves: list[np.ndarray]) -> np.ndarray:
        def sums(batches):
            for batch in batches:
                if len(batch):
                    p = np.stack(batch["posteriors"])
                    total = (replayed(p, moves, most) * batch["n_tokens"].to_numpy()) @ p
                    yield pd.DataFrame([total], columns=names)
        found = judged.select("n_tokens", "posteriors").mapInPandas(sums, ", ".join(f"{n} double" for n in names))
        return np.asarray(found.agg(*(F.coalesce(F.sum(n), F.lit(0.0)) for n in names)).first(), float)

    moves: list[np.ndarray] = []
    base = now = expected(moves)
    main = int(targets.argmax())
    wanted = base[main] / max(targets[main], 1e-12) * targets
    if most <= 1:
        wanted = np.minimum(wanted, base)
    scale, before = np.maximum(base, 1.0), np.inf
    for _ in range(STEPS):
        error = (now - wanted) / scale
        loss = float((scale * error ** 2).sum())
        if loss >= (1 - TOLERANCE) * before:
            break
        before = loss
        moves.append(error)
        now = expected(moves)
    return moves


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float = MOST) -> DataFrame:
    """One row per document: doc_id, n_tokens, domain (the likeliest), rate, copies, and the chance of each domain.

    ``copies`` is the rate rounded up or down by a hash of doc_id, so that its mean is
    the rate.  Domains without labelled documents are left out of the targets; with no
    labelled document at all every rate is 1.  Null and empty texts have no tokens and
    are judged by the shares of the domains alone.
    """
    model = train(documents, labelled.where(F.col("domain").isin(*targets)))
    if model is None:
        return documents.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(None).cast("string").alias("domain"),
                                F.lit(1.0).alias("rate"), F.lit(1).alias("copies"), F.lit(None).cast("map<string,double>").alias("domains"))
    judged = corpus.written(with_posteriors(documents, model), "posteriors")
    moves = fit_rates(judged, np.asarray([targets[d] for d in model.domains]), most)

    @F.pandas_udf("double")
    def rate(posteriors: pd.Series) -> pd.Series:
        return pd.Series(replayed(np.stack(posteriors), moves, most) if len(posteriors) else [], dtype="float64")

    best = F.array_position("posteriors", F.array_max("posteriors")).cast("int")
    luck = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    names = F.array(*map(F.lit, model.domains))
    rated = judged.select("doc_id", "n_tokens", F.element_at(names, best).alias("domain"),
                          rate.asNondeterministic()("posteriors").alias("rate"),
                          F.map_from_arrays(names, "posteriors").alias("domains"))
    return rated.select("doc_id", "n_tokens", "domain", "rate", F.floor(F.col("rate") + luck).cast("int").alias("copies"), "domains")


def reached_shares(rates: DataFrame, targets: dict[str, float]) -> DataFrame:
    """One row per domain: its share of all tokens before mixing, the one wanted, and the one that the rates reach.

    ``rates`` are those of ``mixing_rates``; a document counts for each domain by its chance.
    """
    wanted = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
    had, used = F.col("chance") * F.col("n_tokens"), F.col("chance") * F.col("rate") * F.col("n_tokens")
    sums = rates.select("*", F.explode("domains").alias("of", "chance")).groupBy(F.col("of").alias("domain")).agg(F.sum(had).alias("had"), F.sum(used).alias("used"))
    of_all = lambda c: F.try_divide(c, F.sum(c).over(Window.partitionBy()))  # a few rows, one for each domain
    return sums.select("domain", of_all("had").alias("share_before"), wanted[F.col("domain")].alias("share_wanted"),
                       of_all("used").alias("share_reached"))


def mixed_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float = MOST) -> DataFrame:
    """``documents``, each as often as ``mixing_rates`` says; rows without a doc_id stay once."""
    rates = mixing_rates(documents, labelled, targets, most).where("copies <> 1 and doc_id is not null")
    of, copies = corpus.free_name(documents, "of"), corpus.free_name(documents, "copies")
    found = rates.groupBy(F.col("doc_id").alias(of)).agg(F.max("copies").alias(copies))
    joined = documents.join(found, F.col("doc_id") == F.col(of), "left").withColumn(copies, F.coalesce(copies, F.lit(1)))
    repeated = joined.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
    return repeated.drop(of, copies)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``domain`` of labelled documents: toxic, else low_quality, else standard."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "standard").alias("domain"))


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its likeliest domain and how often to use it to reach ``TARGETS``."""
    rates = mixing_rates(corpus.read(spark, root, "documents"), labelled_domains(corpus.read(spark, root, "labels")), TARGETS)
    return rates.drop("domains")
