"""Rank documents for queries by their terms, reading postings from the strongest down.

An index holds documents in blocks.  Within a block every term has a posting list;
for a search the lists are sorted by what a posting adds to a score.  They are
read step by step while each document's score lies between a lower bound (what was
read) and an upper bound (as if every list that hasn't named it yet named it next).
Reading stops when no document with an open interval can reach the last place.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import corpus
from panelcast.session import checkpoint_dir

#: Terms after which a block of documents is closed; the document that reaches it stays whole.
BLOCK_TERMS = 1 << 22
#: Different terms of queries that are searched for together.
QUERY_TERMS = 1 << 20
#: Postings read from every list before the bounds are first compared.
FIRST_READ = 256

INDEX = "block long, term binary, n_docs long, n_terms long, docs binary, counts binary"
#: Stands for a missing doc_id inside a block.
NO_ID = -2 ** 63

#: A term is a run of ASCII letters and digits and all characters beyond ASCII.  Only A-Z are
#: lower-cased; every other byte becomes a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None, size: int = 1 << 20):
    """Lists of the terms of ``text`` in order, from about ``size`` bytes each."""
    raw, start = (text or "").encode().translate(TERM_BYTES), 0
    while start < len(raw):
        end = raw.find(b" ", start + size)
        end = end if end > 0 else len(raw)
        yield raw[start:end].split()
        start = end


def write_index(documents: DataFrame, path: str, block_terms: int = BLOCK_TERMS) -> None:
    """Index ``text`` of all ``documents`` under ``path``.

    One row is one term in one block: the documents that hold it, by their number
    in the block, and how often.  The row without ``term`` lists the block's
    documents and their lengths.  Null and empty texts have no terms.  Rows that
    share a ``doc_id`` are documents of their own.
    """
    def blocks(batches):
        task, number = TaskContext.get().partitionId(), count()
        known, ids, found = defaultdict(count().__next__), [], []

        def closed():
            block = (task << 32) + next(number)
            lengths = np.array([len(f) for f in found], "<i8")
            yield pd.DataFrame({"block": [block], "term": [None], "n_docs": [int((lengths > 0).sum())],
                                "n_terms": [int(lengths.sum())], "docs": [np.array(ids, "<i8").tobytes()],
                                "counts": [lengths.tobytes()]})
            # One number for each occurrence: its term, then its document.
            held = np.concatenate(found).astype("int64") * len(ids) + np.repeat(np.arange(len(ids)), lengths)
            pairs, counts = np.unique(held, return_counts=True)
            term, docs = np.divmod(pairs, len(ids))
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            ends = np.append(starts[1:], len(term))
            docs, counts, names = docs.astype("<i4"), counts.astype("<i4"), list(known)
            totals = np.add.reduceat(counts, starts, dtype="int64") if len(starts) else starts
            for i in range(0, len(starts), 1 << 16):
                s, e = starts[i:i + (1 << 16)], ends[i:i + (1 << 16)]
                yield pd.DataFrame({
                    "block": block, "term": [names[t] for t in term[s]], "n_docs": e - s, "n_terms": totals[i:i + (1 << 16)],
                    "docs": [docs[a:b].tobytes() for a, b in zip(s, e)],
                    "counts": [counts[a:b].tobytes() for a, b in zip(s, e)]})

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                numbers = [np.fromiter(map(known.__getitem__, part), "int32", len(part)) for part in terms(text)]
                ids.append(doc_id)
                found.append(np.concatenate(numbers) if numbers else np.zeros(0, "int32"))
                size += len(found[-1])
                if size >= block_terms:
                    yield from closed()
                    known, ids, found, size = defaultdict(count().__next__), [], [], 0
        if ids:
            yield from closed()

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    rows = documents.select(doc_id, F.col("text").cast("string").alias("text"))
    rows.mapInPandas(blocks, INDEX).write.parquet(path)


def top_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sum of gains above 0, and these sums; equal ones by ascending id.

    ``lists`` are pairs of documents, as numbers into ``ids``, and their gains in
    falling order.  A list names a document once at most.
    """
    lower, depth, step = np.zeros(len(ids), "int64"), 0, FIRST_READ
    while True:
        for docs, gains in lists:
            lower[docs[depth:depth + step]] += gains[depth:depth + step]
        depth, step = depth + step, depth + step
        # What each list can still add: its next gain, or nothing at its end.
        ahead = [int(gains[depth]) if depth < len(gains) else 0 for _, gains in lists]
        upper = lower + sum(ahead)
        for (docs, _), gain in zip(lists, ahead):
            if gain:
                upper[docs[:depth]] -= gain
        last = np.partition(lower, -k)[-k] if len(lower) > k else 0
        able = np.flatnonzero(upper >= max(last, 1))
        if (upper[able] == lower[able]).all():
            best = able[np.lexsort((ids[able], -lower[able]))[:k]]
            return best, lower[best]


def query_terms(queries: DataFrame, item: str) -> DataFrame:
    """One row per query and term: ``item``, ``term`` and ``times``."""
    def counted(batches):
        for batch in batches:
            rows = [(i, t, n) for i, text in zip(batch["item"], batch["text"])
                    for t, n in Counter(t for part in terms(text) for t in part).items()]
            yield pd.DataFrame(rows, columns=["item", "term", "times"])

    kind = queries.schema[item].dataType.simpleString()
    return (queries.select(F.col(item).alias("item"), F.col("text").cast("string").alias("text"))
            .mapInPandas(counted, f"item {kind}, term binary, times long"))


def search(spark: SparkSession, path: str, queries: DataFrame, item: str = "item_id", k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index under ``path`` for each row of ``queries``:
    ``item``, rank, doc_id and score.

    A term that few documents hold weighs more; its repetitions add less and less,
    and less in long documents.  A score is above 0; equal scores rank by ascending
    doc_id.  Queries without such a document, null and empty ones give no rows.
    Rows that share ``item`` are one query, the terms of both counting.

    Every block finds its own best documents, exactly, and the best of these win.
    """
    index = spark.read.schema(INDEX).parquet(path)
    asked = query_terms(queries, item).groupBy("item", "term").agg(F.sum("times").alias("times"))
    asked = corpus.written(asked, "query-terms")
    total = index.where("term IS NULL").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = total[0] or 0, total[1] or 0

    wanted = asked.select("term").distinct()
    postings = corpus.written(index.join(wanted, "term", "left_semi").select(*index.columns), "postings")
    held = postings.groupBy("term").agg(F.sum("n_docs").alias("held"))
    asked = asked.join(held, "term")
    lengths = index.where("term IS NULL")

    # The queries come in groups of a bounded number of terms, each of which meets all blocks.
    groups = -(-asked.count() // QUERY_TERMS)
    found = None
    for group in range(groups):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).toPandas()
        best = postings.unionByName(lengths).groupBy("block").applyInPandas(
            _searcher(part, n_docs, n_terms, k), f"item {asked.schema['item'].dataType.simpleString()}, doc_id long, score long")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = asked.select("item", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))


def _searcher(asked: pd.DataFrame, n_docs: int, n_terms: int, k: int):
    """A function that finds the best documents of one block for the queries in ``asked``."""
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
              for t, held in zip(asked["term"], asked["held"])}
    queries = [(name, list(zip(rows["term"], rows["times"]))) for name, rows in asked.groupby("item", dropna=False)]

    def best(block: pd.DataFrame) -> pd.DataFrame:
        head = block[block["term"].isna()].iloc[0]
        ids, lengths = np.frombuffer(head["docs"], "<i8"), np.frombuffer(head["counts"], "<i8")
        # Python's integers, for the product can pass 64 bits.
        norm = np.array([8 * (25 + 75 * int(n) * n_docs // n_terms) for n in lengths], "int64") if n_terms else lengths
        lists = {}
        for term, docs, counts in block.loc[block["term"].notna(), ["term", "docs", "counts"]].itertuples(index=False):
            if weight.get(term):
                docs, counts = np.frombuffer(docs, "<i4"), np.frombuffer(counts, "<i4").astype("int64")
                gains = weight[term] * (1_000_000_000 * counts // (1000 * counts + norm[docs]))
                order = np.argsort(-gains, kind="stable")
                lists[term] = docs[order], gains[order]
        rows = []
        for name, words in queries:
            own = [(lists[t][0], lists[t][1] * times) for t, times in words if t in lists]
            if own:
                docs, scores = top_documents(own, ids, k)
                rows.append(pd.DataFrame({"item": name, "doc_id": ids[docs], "score": scores}))
        return pd.concat(rows) if rows else pd.DataFrame({"item": [], "doc_id": [], "score": []})

    return best


def ranked_search_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each benchmark item best: item_id, rank, doc_id and score."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/search-index-{uuid.uuid4().hex}"
    write_index(corpus.read(spark, root, "documents"), path)
    return search(spark, path, corpus.read(spark, root, "benchmark"), k=k)
