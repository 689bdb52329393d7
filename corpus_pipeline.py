"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

``run(spark, root)`` applies ``STAGES`` to the table ``documents`` under ``root``.
Each stage gets the documents that the one before it kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import corpus
from panelcast.llm.contamination import without_benchmark
from panelcast.llm.mixture import TARGETS, labelled_domains, mixed_documents
from panelcast.llm.near_copies import one_of_each
from panelcast.llm.quality import good_documents
from panelcast.llm.token_shards import encode_corpus


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, corpus.read(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without long passages of the benchmark."""
    return without_benchmark(docs, corpus.read(spark, root, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents at the rates that bring each labelled domain to its share of tokens.

    None is used twice: the stages before this one took copies out.
    """
    return mixed_documents(docs, labelled_domains(corpus.read(spark, root, "labels")), TARGETS, most=1.0)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Position, length and checksum of every document in the token files written."""
    # Workers still hold memory of the stages before.
    return encode_corpus(docs, remembered=1 << 17)


STAGES = [("quality", drop_low_quality), ("near_copies", drop_near_copies), ("benchmark", drop_contaminated),
          ("mixture", mix_domains), ("tokens", write_tokens)]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = corpus.read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = corpus.written(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
