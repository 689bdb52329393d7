"""Deal records into weighted shards by rendezvous hashing, and number them within each shard.

Every shard draws a waiting time for every key: an exponential variable with the
shard's weight as its rate, drawn by hashing key and shard number.  The shortest
wait wins.  A new shard, or a higher weight, can only win keys; all others stay
where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import corpus
from panelcast.session import checkpoint_dir

SHARDS = 24
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to, from 0; shards of weight 0 get nothing.

    The result depends on the key's text form and the weights alone.  A null key
    is a key like any other.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("no shard has a weight above 0")
    runners = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                        for i, w in enumerate(weights) if w > 0])

    def wait(runner: Column) -> Column:
        # The upper 53 bits of the hash, as a number strictly between 0 and 1.
        drawn = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), runner["shard"]), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.log(drawn) / runner["weight"]).alias("wait"), runner["shard"].alias("shard"))

    return F.array_min(F.transform(runners, wait))["shard"]


def write_shards(documents: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id",
                 files: int | None = None) -> None:
    """Write ``documents`` to ``path``, one folder ``shard=N`` for each shard.

    All columns are kept; one that is named ``shard`` is replaced.  Each shard has
    up to ``files`` files, by default so many that the session's shuffle partitions
    are used.  Rows go to a file by key and text, so a key that many different
    texts share doesn't fill a single file.  Rows without key or text are written
    like all others; an empty table gives an empty folder.
    """
    files = files or -(-corpus.partitions(documents) // len(weights))
    salt = F.pmod(F.xxhash64(F.lit("file"), F.col(key), F.col("text")), F.lit(files))
    dealt = documents.withColumn("shard", shard_of(F.col(key), weights))
    (dealt.repartitionById(files * len(weights), (F.col("shard") * files + salt).cast("int"))
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Records of the shards under ``path`` with ``shard`` and ``slot``, their place in it from 0 without gaps.

    A slot is the record's row in its file behind the rows of the shard's files
    before it, so no record moves to be numbered.  A column ``slot`` is replaced.
    ``schema`` lists the columns to expect, ``shard`` included; without it, it is
    taken from the files, of which there must be one.
    """
    stored = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    file, row = corpus.free_name(stored, "file"), corpus.free_name(stored, "row")
    placed = stored.withColumns({file: F.col("_metadata.file_path"), row: F.col("_metadata.row_index")})
    rows, before = corpus.free_name(placed, "rows"), corpus.free_name(placed, "before")
    earlier = Window.partitionBy("shard").orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", file).agg(F.count(F.lit(1)).alias(rows))
               .select(file, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(before)))
    return placed.join(offsets, file).withColumn("slot", F.col(before) + F.col(row)).drop(file, row, before)


def record_shard_report(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Write all documents into ``shards`` equal shards and list what these hold.

    ``grown_shard`` is where a document would be with one more shard.
    """
    documents = corpus.read(spark, root, "documents").select(F.col("doc_id").cast("long"), "text")
    path = f"{checkpoint_dir(spark).rstrip('/')}/record-shards-{uuid.uuid4().hex}"
    write_shards(documents, path, [1.0] * shards)
    return read_shards(spark, path, "doc_id long, text string, shard int").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
