"""Group documents whose sets of word shingles overlap, without comparing all pairs.

Texts with equal sets are one node.  Nodes meet in buckets keyed by two least
hashes, so texts of similarity s share a bucket with probability
``1 - (1 - s²) ** KEYS`` (0.9999998 at 0.85).  In each bucket a signature tree
finds the exact links that connect its nodes.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus
from panelcast.llm.components import components
from panelcast.llm.id_filter import matching
from panelcast.llm.shingles import least_hashes, mixed, shingle_set
from panelcast.llm.signature_tree import Components, links

KEYS = 12
#: Keys used before texts already connected are left out of the other buckets.
FIRST_KEYS = 2
#: Nodes of one bucket compared in one task.  Larger buckets are cut into blocks of about
#: this many, and every two blocks meet, so no link is lost and no task holds them all.
BLOCK = 4096
#: Texts whose shingles leave a Python worker together.
ROWS_AT_ONCE = 500


def _described(documents: DataFrame, size: int) -> DataFrame:
    @F.pandas_udf("n_shingles long, digest binary, keys array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, size)
            if len(found):
                least = least_hashes(found, 2 * KEYS)
                keys = mixed(mixed(least[::2]) ^ least[1::2]) + np.arange(KEYS, dtype=np.uint64)
                # Two sums over the mixed set stand for the set itself.
                digest = np.asarray([mixed(found).sum(), mixed(found ^ least[0]).sum()]).tobytes()
                rows.append((len(found), digest, keys.view(np.int64)))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "keys"])

    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), describe.asNondeterministic()("text").alias("s"))
    return corpus.written(found.select("doc_id", "s.*"), "described")


def _links(members: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Edges (a, b) that connect what is similar within each bucket of ``members``.

    ``members`` has key, node, label (equal for nodes known to be connected) and
    n_blocks of the bucket; ``sets`` has node and its shingles.
    """
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1),
                        lambda x: F.struct(F.least(own, x).alias("x"), F.greatest(own, x).alias("y")))
    dealt = members.join(sets, "node").withColumn("meets", F.explode(meets)).select(
        F.xxhash64("key", "meets").alias("task"), "node", "label", "shingles")

    def search(batches):
        rows = (r for b in batches for r in zip(b["task"], b["node"], b["label"], b["shingles"]) if r[3])
        for _, group in groupby(rows, key=lambda r: r[0]):
            _, nodes, labels, shingles = zip(*group)
            if len(nodes) < 2:
                continue
            found = [np.frombuffer(s, np.uint64) for s in shingles]
            orders = [np.asarray([s[0] for s in found]), np.asarray([s[-1] for s in found])]
            joined = links(found, similarity, np.asarray(labels), orders)
            if joined:
                groups = Components(np.arange(len(nodes)))
                for i, j in joined:
                    groups.join(i, j)
                pairs = [(nodes[i], nodes[groups.find(i)]) for i in range(len(nodes)) if groups.find(i) != i]
                yield pd.DataFrame(pairs, columns=["a", "b"])

    n = corpus.partitions(members)
    return dealt.repartition(n, "task").sortWithinPartitions("task", "node").mapInPandas(search, "a long, b long")


def near_copies(documents: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked if the intersection of their sets of ``size``-word shingles is
    at least ``similarity`` of the union; ``component_id`` is the smallest doc_id
    reachable by links, the document itself included.  Null, empty and wordless
    texts have no shingles and no links.  Rows that share a doc_id count as one
    document for links.  Rows without a doc_id get no component.
    """
    rows = _described(documents, size)
    named = rows.where("digest is not null and doc_id is not null")
    distinct = corpus.written(named.groupBy("digest", "n_shingles").agg(
        F.min(F.struct("doc_id", "keys")).alias("first")).select("digest", "n_shingles", "first.*"), "distinct")
    placed = distinct.select(F.col("doc_id").alias("node"), F.posexplode("keys").alias("k", "key"))
    shared = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = corpus.written(placed.join(shared, "key").select(
        "key", "k", "node", F.ceil(F.col("n") / BLOCK).cast("long").alias("n_blocks")), "members")

    def shingles(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at:at + ROWS_AT_ONCE]
                found = [shingle_set(t, size).tobytes() for t in part["text"]]
                yield pd.DataFrame({"node": part["node"].array, "shingles": found})

    nodes = members.select("node").distinct()
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = corpus.written(matching(texts, nodes, "node").mapInPandas(shingles, "node long, shingles binary"), "sets")

    first = members.where(F.col("k") < FIRST_KEYS).withColumn("label", F.col("node"))
    edges = components(_links(first, sets, similarity))
    labelled = members.where(F.col("k") >= FIRST_KEYS).join(
        edges.withColumnRenamed("component", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    more = _links(labelled.join(apart, "key", "left_semi"), sets, similarity)
    found = components(edges.toDF("a", "b").unionByName(more))

    grouped = distinct.select("digest", "n_shingles", F.col("doc_id").alias("node")).join(found, "node", "left").select(
        "digest", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    linked = named.select("doc_id", "digest", "n_shingles").join(grouped, ["digest", "n_shingles"]).select(
        "doc_id", "n_shingles", "component_id")
    alone = rows.where("digest is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def one_of_each(documents: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """``documents`` with only the smallest doc_id of each group of near copies.

    Rows without a doc_id or without words stay.
    """
    name = corpus.free_name(documents, "extra")
    extra = near_copies(documents, size, similarity).where("component_id < doc_id").select(F.col("doc_id").alias(name)).distinct()
    return documents.join(extra, F.col("doc_id") == F.col(name), "left_anti")


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of four-word shingles, and its group at a similarity of 0.85."""
    return near_copies(corpus.read(spark, root, "documents"), 4, Fraction(85, 100))
