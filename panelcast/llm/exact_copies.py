"""Group documents with equal text, new batches against snapshots that never change."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus, fuse_filter

#: Characters that do not make two texts different.
BLANKS = " \t\n\x0b\x0c\r"
#: Distinct digests behind one filter.
FILTER_KEYS = 50_000

EXACT = ("digest", "n_bytes")


def digests(documents: DataFrame) -> DataFrame:
    """One small row per document: ``digest`` (SHA-256) and ``n_bytes`` of its text without
    blanks, and ``rank``, which is least for the document to keep: most code points in
    the original text, then the smallest doc_id.  Null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, BLANKS, "")
    return documents.select(
        "doc_id", F.unhex(F.sha2(bare, 256)).alias("digest"), F.octet_length(bare).alias("n_bytes"),
        F.struct((-F.char_length(text)).alias("by_length"), F.col("doc_id").isNull().alias("no_id"),
                 F.col("doc_id").alias("keep_id")).alias("rank"))


def groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text: the best ``rank`` and the number of documents."""
    return rows.groupBy(*EXACT).agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("group_size"))


def snapshot_filters(snapshot: DataFrame, n_buckets: int) -> DataFrame:
    """One filter per bucket of the digests of an immutable snapshot's groups."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy("int64").view("uint64")
        return pd.DataFrame({"bucket": rows["bucket"].head(1), "filter": [fuse_filter.build(keys)]})

    return _keyed(snapshot, n_buckets).select("bucket", "key").groupBy("bucket").applyInPandas(
        build, "bucket long, filter binary")


def screen(incoming: DataFrame, filters: DataFrame, n_buckets: int) -> DataFrame:
    """The incoming groups with ``known``: False if the snapshot certainly lacks their text."""
    keyed = _keyed(incoming, n_buckets).select(
        "bucket", "key", *EXACT, F.col("rank.*"), "group_size")

    def look_up(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        keys = rows.pop("key").to_numpy("int64").view("uint64")
        known = fuse_filter.maybe_in(held["filter"].iloc[0], keys) if len(held) else np.zeros(len(rows), bool)
        return rows.drop(columns="bucket").assign(known=known)

    schema = ("digest binary, n_bytes int, by_length int, no_id boolean, keep_id long, group_size long, known boolean")
    screened = keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(look_up, schema)
    return screened.select(*EXACT, F.struct("by_length", "no_id", "keep_id").alias("rank"), "group_size", "known")


def _keyed(found: DataFrame, n_buckets: int) -> DataFrame:
    return found.withColumn("key", F.xxhash64("digest")).withColumn("bucket", F.pmod("key", F.lit(n_buckets)))


def merge_batch(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch (both from ``groups``).

    Repeats inside the batch are one incoming group already.  Groups that the
    snapshot's filters let through meet its groups in exact buckets, where the full
    digest and the length in bytes are compared; the others are new texts and are
    not shuffled again.
    """
    n_buckets = ceil(max(snapshot.count(), 1) / FILTER_KEYS)
    screened = corpus.written(screen(incoming, snapshot_filters(snapshot, n_buckets), n_buckets), "screened")
    suspects = screened.where("known").drop("known")
    exact = snapshot.unionByName(suspects).groupBy(*EXACT).agg(
        F.min("rank").alias("rank"), F.sum("group_size").alias("group_size"))
    return exact.unionByName(screened.where("not known").drop("known"))


def exact_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: which document of its group of equal texts stays, and the group's size.

    The table is taken as a stored snapshot and a new batch of about the same size,
    told apart by a hash of doc_id.
    """
    rows = corpus.written(digests(corpus.read(spark, root, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")), "digests")
    new = F.xxhash64("doc_id") % 2 == 0
    snapshot = corpus.written(groups(rows.where(~new)), "snapshot")
    merged = merge_batch(snapshot, groups(rows.where(new)))
    found = rows.select("doc_id", *EXACT).join(merged, list(EXACT))
    keep = F.col("rank.keep_id")
    return found.select("doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
