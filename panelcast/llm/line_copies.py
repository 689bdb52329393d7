"""Drop lines that many documents repeat, keeping one occurrence of each."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Code points of a line's key, and documents holding it, from which it counts as repeated.
MIN_LENGTH, MIN_DOCUMENTS = 40, 5
#: Bits of the filters for each line, up to a size that fits every executor.  Beyond it
#: more lines are suspected and shuffled; what is dropped stays the same.
BITS_PER_LINE, MAX_BITS = 16, 1 << 27
SEGMENT_BITS = 1 << 19
#: Tasks whose filters are combined before the last step.
FIRST_MERGE = 64
#: A repeated line is frequent if more than one in this many suspected lines is a copy of it.
FREQUENT = 1000


def long_line_digests(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """Digests of the different long lines, without blanks at their ends and with A-Z in lower case."""
    keys = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)))
    keys = F.filter(keys, lambda x: F.char_length(x) >= min_length)
    # Strings are told apart by hashing, binary values only by comparing each with all others.
    digests = F.array_distinct(F.transform(keys, lambda x: F.md5(F.translate(x, UPPER, UPPER.lower()))))
    return F.transform(digests, F.unhex)


def _dropper(min_length: int):
    """Function of texts and the digests of lines to drop that gives what stays and how many lines went."""
    @F.pandas_udf("text string, n long")
    def drop(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        def left(text, gone):
            if gone is None:
                return None, 0
            gone, lines = set(gone), text.split("\n")
            keys = (line.strip(BLANKS) for line in lines)
            kept = [line for line, key in zip(lines, keys)
                    if len(key) < min_length or hashlib.md5(key.encode().lower()).digest() not in gone]
            return "\n".join(kept), len(lines) - len(kept)
        return pd.DataFrame([left(*row) for row in zip(texts, drops)], columns=["text", "n"])
    return drop


def _bits(rows: pd.Series, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filter bits for each digest of each row."""
    both = np.frombuffer(b"".join(b"".join(r) for r in rows), "<u8").reshape(-1, 2)
    return tuple((both[:, k] % np.uint64(n_bits)).astype(np.int64) for k in (0, 1))


def repeated_filter(digests: DataFrame, n_bits: int) -> bytes:
    """Bloom filter of the digests that may stand in two or more rows of ``digests``.

    Each task fills two filters, for digests seen once and seen twice.  A digest
    counts as seen twice, too, if the once-seen filters of two tasks hold it.
    """
    def fill(batches):
        once, twice = np.zeros(n_bits, bool), np.zeros(n_bits, bool)
        for batch in batches:
            a, b = _bits(batch["lines"], n_bits)
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            again = once[a] & once[b]
            again[1:] |= (a[1:] == a[:-1]) & (b[1:] == b[:-1])
            for x in (a, b):
                twice[x[again]] = True
                once[x] = True
        for k in range(0, n_bits, SEGMENT_BITS):
            if once[k:k + SEGMENT_BITS].any():
                yield pd.DataFrame({"segment": [k // SEGMENT_BITS], "once": [_packed(once[k:k + SEGMENT_BITS])],
                                    "twice": [_packed(twice[k:k + SEGMENT_BITS])]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once = twice = np.zeros(SEGMENT_BITS // 8, np.uint8)
        for o, t in zip(rows["once"], rows["twice"]):
            o, t = _unpacked(o), _unpacked(t)
            twice = twice | t | (once & o)
            once = once | o
        return pd.DataFrame({"segment": rows["segment"].head(1), "once": [zlib.compress(once, 1)],
                             "twice": [zlib.compress(twice, 1)]})

    schema = "segment long, once binary, twice binary"
    filled = digests.mapInPandas(fill, schema)
    part = (F.spark_partition_id() % FIRST_MERGE).alias("part")
    merged = filled.select("*", part).groupBy("segment", "part").applyInPandas(merge, schema)
    merged = merged.groupBy("segment").applyInPandas(merge, schema)
    held = np.zeros(n_bits // 8, np.uint8)
    for row in merged.select("segment", "twice").toLocalIterator():
        at = row["segment"] * SEGMENT_BITS // 8
        held[at:at + SEGMENT_BITS // 8] = _unpacked(row["twice"])
    return held.tobytes()


def _packed(bits: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(bits, bitorder="little"), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8)


def repeated_lines(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each doc_id the digests of its lines that are to go (``drops``).

    Lines with a key of at least ``min_length`` code points that at least
    ``min_documents`` documents hold stay only in the largest doc_id among them.
    """
    spark = documents.sparkSession
    digests = corpus.written(documents.select(
        "doc_id", long_line_digests(F.col("text"), min_length).alias("lines")).where("size(lines) > 0"), "lines")
    n_lines = digests.agg(F.sum(F.size("lines"))).first()[0] or 0
    n_bits = min(MAX_BITS, max(SEGMENT_BITS, 1 << (n_lines * BITS_PER_LINE - 1).bit_length()))
    shared = spark.sparkContext.broadcast(repeated_filter(digests.select("lines"), n_bits))

    def suspected(batches):
        held = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            a, b = _bits(batch["lines"], n_bits)
            known = (held[a >> 3] >> (a & 7).astype(np.uint8) & held[b >> 3] >> (b & 7).astype(np.uint8) & 1).astype(bool)
            flat = [d for r in batch["lines"] for d in r]
            ids = batch["doc_id"].repeat(batch["lines"].str.len())
            yield pd.DataFrame({"doc_id": ids.array[known], "line": [flat[i] for i in np.flatnonzero(known)]})

    suspects = digests.where("doc_id is not null").mapInPandas(suspected, "doc_id long, line binary")
    suspects = corpus.written(suspects, "suspects")
    repeated = (suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
                .where(F.col("n") >= min_documents))
    # At most FREQUENT lines are frequent, so they fit in memory, and no task gets all rows of one.
    frequent = F.col("n") * FREQUENT > suspects.count()
    common = F.broadcast(repeated.where(frequent))
    others = suspects.join(common, "line", "left_anti").join(repeated.where(~frequent), "line")
    extra = suspects.join(common, "line").unionByName(others).where("doc_id <> keeper")
    return extra.groupBy("doc_id").agg(F.collect_set("line").alias("drops"))


def without_repeated_lines(documents: DataFrame, min_length: int = MIN_LENGTH,
                           min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    Null and empty texts are one empty line.  Documents without a doc_id keep all
    their lines and do not count as holders.  Rows that share a doc_id each count as a
    holder and lose the same lines.  Existing columns ``n_lines`` and ``n_dropped`` are replaced.
    """
    drops = repeated_lines(documents, min_length, min_documents).withColumnRenamed("doc_id", "of_doc")
    name = corpus.free_name(documents, "drops")
    text = F.coalesce(F.col("text"), F.lit(""))
    joined = documents.join(drops.withColumnRenamed("drops", name), F.col("doc_id") == F.col("of_doc"), "left")
    # Only texts that lose lines go through Python.
    left = _dropper(min_length)(F.when(F.col(name).isNotNull(), text), F.col(name))
    found = joined.withColumn(name, left).withColumn("n_lines", F.size(F.split(text, "\n")).cast("long"))
    return (found.withColumn("n_dropped", F.col(f"{name}.n")).withColumn("text", F.coalesce(F.col(f"{name}.text"), text))
            .drop(name, "of_doc"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many go as repeated, and a digest of the text that stays."""
    documents = corpus.read(spark, root, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    left = without_repeated_lines(documents)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
