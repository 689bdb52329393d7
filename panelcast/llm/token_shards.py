"""Write documents as token ids into shard files and read them back."""

from __future__ import annotations

import uuid
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus
from panelcast.llm.vocabulary import tokenizer_path, word_ids
from panelcast.llm.wavelet import WaveletMatrix
from panelcast.session import checkpoint_dir

#: Tokens after which a shard is closed; the document that reaches it stays whole.
SHARD_TOKENS = 1 << 20
END_ID = 2
#: Encoded words that a Python worker remembers.  Fewer take less memory and more time; the ids are the same.
REMEMBERED = 1 << 20

SHARDS = "part int, offset long, n_tokens long, doc_ids binary, lengths binary, matrix binary"
#: Stands for a missing doc_id inside a shard.
NO_ID = -2 ** 63


def write_shards(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS, remembered: int = REMEMBERED) -> None:
    """Encode ``text`` and write it to ``path`` in ascending order of ``doc_id``.

    Each document is its ids without special tokens, then ``end_id``; null and
    empty texts are that id alone.  One file is one shard: a wavelet matrix of
    its ids beside the ids and lengths of its documents.  Rows without ``doc_id``
    come first; rows that share one are all written, next to each other.  Other
    columns are not stored.
    """
    n = corpus.partitions(documents)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    rows = documents.select(doc_id, F.col("text").cast("string").alias("text"))
    bounds = rows.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.25 / n) if n > 1 else []

    @F.pandas_udf("part int, ids binary")
    def encode(texts: pd.Series, doc_ids: pd.Series) -> pd.DataFrame:
        memory = word_ids(tokenizer, remembered)
        end = np.asarray([end_id], memory.dtype).tobytes()
        parts = np.searchsorted(bounds, doc_ids.to_numpy("float64"), "right")
        return pd.DataFrame({"part": parts.astype("int32"), "ids": [memory.encode(t or "") + end for t in texts]})

    def shards(batches):
        memory = word_ids(tokenizer, remembered)
        item = np.dtype(memory.dtype).itemsize
        width = (max(memory.tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length()
        part, offset, size, held = 0, 0, 0, []

        def closed():
            ids = np.frombuffer(b"".join(ids for _, ids in held), memory.dtype)
            return pd.DataFrame({
                "part": [part], "offset": [offset], "n_tokens": [size],
                "doc_ids": [np.asarray([d for d, _ in held], "<i8").tobytes()],
                "lengths": [np.asarray([len(ids) // item for _, ids in held], "<i8").tobytes()],
                "matrix": [WaveletMatrix.of(ids, width).to_bytes()]})

        for batch in batches:
            for part, doc_id, ids in zip(batch["part"], batch["doc_id"], batch["ids"]):
                held.append((doc_id, ids))
                size += len(ids) // item
                if size >= shard_tokens:
                    yield closed()
                    offset, size, held = offset + size, 0, []
        if held:
            yield closed()

    encoded = rows.select("doc_id", encode.asNondeterministic()("text", "doc_id").alias("e")).select("doc_id", "e.*")
    ordered = encoded.repartitionById(n, F.col("part")).sortWithinPartitions("doc_id", "ids")
    ordered.mapInPandas(shards, SHARDS).write.option("maxRecordsPerFile", 1).parquet(path)


def read_shards(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Documents from shard files: doc_id, start (ids of all documents before it), n_tokens,
    and ``ids`` as little-endian unsigned 32-bit integers, or with ``checksums`` only their CRC-32, ``ids_crc32``."""
    stored = spark.read.schema(SHARDS).parquet(path)
    # One number per part goes through the driver; there are as many as shuffle partitions.
    totals = stored.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    starts = dict(zip((r[0] for r in totals), accumulate([0, *(r[1] for r in totals)])))

    def documents(batches):
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix.from_bytes(row.matrix).all().astype("<u4", copy=False)
                lengths = np.frombuffer(row.lengths, "<i8")
                ends = np.cumsum(lengths)
                texts = (ids[a:b] for a, b in zip(ends - lengths, ends))
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row.doc_ids, "<i8"), "start": starts[row.part] + row.offset + ends - lengths,
                    "n_tokens": lengths, column: [zlib.crc32(t) if checksums else t.tobytes() for t in texts]})

    column, kind = ("ids_crc32", "long") if checksums else ("ids", "binary")
    read = stored.mapInPandas(documents, f"doc_id long, start long, n_tokens long, {column} {kind}")
    return read.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def encode_corpus(documents: DataFrame, tokenizer: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """Write ``documents`` as shards under the shared checkpoint folder and list what they hold:
    doc_id, start, n_tokens and the CRC-32 of the ids."""
    spark = documents.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-shards-{uuid.uuid4().hex}"
    write_shards(documents, path, tokenizer or tokenizer_path("word_bpe_49k.json"), remembered=remembered)
    return read_shards(spark, path, checksums=True)


def token_shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document as the shard files hold it: position, length and checksum of its ids."""
    return encode_corpus(corpus.read(spark, root, "documents"))
