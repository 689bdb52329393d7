"""Count tokens of documents of any length by splicing encoded, overlapping chunks."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus
from panelcast.llm.vocabulary import PIECE, TokenCounts, token_counts, tokenizer_path

#: Code points encoded at once, and the overlap with which two chunks first meet.
CHUNK, OVERLAP = 1 << 15, 1 << 8
CONTEXT = 512


def encoded(text: str, memory: TokenCounts) -> tuple[list[int], list[int]]:
    """Offsets at which a piece of ``text`` starts, and the tokens before each of them."""
    pieces = PIECE.findall(text)
    return ([0, *accumulate(map(len, pieces))], [0, *accumulate(map(memory.__getitem__, pieces))])


def count_tokens(text: str, memory: TokenCounts, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in overlapping chunks when it is longer than one.

    Two neighbouring chunks are spliced at an offset where both start a token and
    where white space follows other text.  The split pattern starts anew there
    whatever stands before, so the tokens after it are those of the whole text.
    If the overlap holds no such offset it is doubled, up to the whole text.
    """
    if len(text) <= chunk:
        return encoded(text, memory)[1][-1]
    total, start = 0, 0  # start: where the tokens counted so far end
    while start < len(text):
        end = start + chunk
        while True:
            left, before = encoded(text[start:end], memory)
            if end >= len(text):
                return total + before[-1]
            first = max(start, end - overlap)
            right, _ = encoded(text[first:end + overlap], memory)
            splice = common_start(text, start, left, first, right, end)
            if splice:
                total += before[bisect_left(left, splice - start)]
                start = splice
                break
            overlap *= 2
            end = max(end, start + overlap)
    return total


def common_start(text: str, a: int, left: list[int], b: int, right: list[int], end: int) -> int | None:
    """Last offset of ``text`` before ``end`` that starts a piece in both chunks, away from their starts."""
    starts = {b + x for x in right[1:]}
    return next((a + x for x in reversed(left[1:-1]) if a + x in starts and a + x < end), None)


def with_token_counts(documents: DataFrame, tokenizer: str, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` under the byte-level vocabulary file ``tokenizer``.

    Special strings inside a text count as the library's default has it; no
    begin or end token is added.  Null and empty texts have 0 tokens.  A column
    ``name`` is replaced if it exists.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        memory = token_counts(tokenizer)
        return pd.Series([count_tokens(t, memory) if t else 0 for t in texts], dtype="int64")

    return documents.withColumn(name, count.asNondeterministic()(F.col("text")))


def token_count_report(spark: SparkSession, root: str, tokenizer: str | None = None,
                       context: int = CONTEXT) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``context`` tokens."""
    documents = corpus.read(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = with_token_counts(documents, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
