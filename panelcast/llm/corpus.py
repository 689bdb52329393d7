"""Reading corpus tables and writing intermediate ones where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import checkpoint_dir

#: Documents whose id hashes to remainder 0 are kept out of every training set.
HELD_OUT_FOLDS = 5


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again, so that no later
    step computes it twice and a lost executor costs nothing of it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def chosen_by_hash(df: DataFrame, order: str, rows: int) -> DataFrame:
    """All of ``df``, or if it has more than ``rows`` rows, about so many: those with the least
    ``order``, a column of 64-bit hashes.  Never more than twice as many, so they fit in the driver."""
    n = df.count()
    return df if n <= rows else df.where(F.col(order) < -2 ** 63 + 2 ** 64 * rows // n).limit(2 * rows)


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
