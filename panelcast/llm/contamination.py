"""Find benchmark passages in documents with a multi-pattern search over words."""

from __future__ import annotations

import pickle
from collections import defaultdict
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import corpus

#: Words of a benchmark item that must follow each other in a document.
WINDOW = 13
#: A document is contaminated when at least one word in this many lies in a benchmark window.
ONE_WORD_IN = 20
#: Bytes of benchmark text compiled into one search table; more text makes more tables.
TABLE_BYTES = 16 << 20

#: Bytes of UTF-8 text: A-Z in lower case, all ASCII but letters and digits as a space.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any other characters beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber tables for word windows of one length.

    ``shift`` tells for a block of two words how far the window may move before
    that block could end a pattern again; blocks in no pattern move it by a whole
    window.  Where the shift is 0, ``buckets`` lists the patterns with that last
    block and that first word, and each is compared with the text directly.
    """

    def __init__(self, length: int, patterns: dict[tuple[int, ...], list[int]]):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[int, ...], int] = {}
        self.buckets: dict[tuple[int, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.buckets[pattern[-self.block:] + pattern[:1]].append((pattern, items))

    def search(self, text: list[int], hits: set[int], found: set[int]) -> None:
        """Add the positions of words inside occurrences, and the items these belong to."""
        length, block, shift, end, n = self.length, self.block, self.shift, self.length, len(text)
        while end <= n:
            if text[end - 1] < 0:  # a word of no benchmark item
                end += length
                continue
            last = tuple(text[end - block:end])
            move = shift.get(last, length - block + 1)
            if not move:
                move = 1
                for pattern, items in self.buckets.get((*last, text[end - length]), ()):
                    if tuple(text[end - length:end]) == pattern:
                        hits.update(range(end - length, end))
                        found.update(items)
            end += move


class BenchmarkSearch:
    """All windows of a set of benchmark items, one table per window length."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        lengths: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if ids else 0):
                lengths[size][tuple(ids[start:start + size])].append(item)
        self.tables = [WindowSearch(size, patterns) for size, patterns in sorted(lengths.items())]

    def search(self, text: str | None) -> tuple[int, list[int], list[int]]:
        """(number of words, positions of words inside windows, items found) of one text."""
        get, hits, found = self.vocabulary.get, set(), set()
        ids = [get(w, -1) for w in words(text)]
        for table in self.tables:
            table.search(ids, hits, found)
        return len(ids), sorted(hits), sorted(i for i in found if i is not None)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add a struct column ``overlap`` telling how much of ``text`` lies in benchmark windows.

    Fields: ``n_words``; ``n_hit``, the words inside any occurrence of ``window``
    consecutive words of an item (an item of fewer words counts as one window);
    ``items``, the ids found; ``contaminated``.  Null or wordless texts have no
    hits, null or wordless items match nothing, items without an id mark words
    but are not listed, and repeated items count once.  An existing column
    ``overlap`` is replaced; all other columns are kept.

    Only benchmark text is broadcast, in tables of a bounded size; each further
    table is one more pass over the texts within the same stage.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tables = max(1, ceil(total / TABLE_BYTES))
    results = []
    for k in range(n_tables):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_tables)) == k)
        results.append(_search(spark, part, window)(F.col("text")))
    kept = [c for c in documents.columns if c.lower() != "overlap"]
    searched = documents.select(*kept, F.array(*results).alias("overlap"))
    n_words, n_hit = F.col("overlap")[0]["n_words"], F.size(F.array_distinct(F.flatten("overlap.hits"))).cast("long")
    return searched.withColumn("overlap", F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"),
        F.array_distinct(F.flatten("overlap.items")).alias("items"),
        ((n_hit > 0) & (n_hit * ONE_WORD_IN >= n_words)).alias("contaminated")))


def _search(spark: SparkSession, items: DataFrame, window: int):
    tables = BenchmarkSearch([tuple(r) for r in items.distinct().collect()], window)
    shared = spark.sparkContext.broadcast(pickle.dumps(tables))

    @F.pandas_udf("n_words long, hits array<int>, items array<long>")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = pickle.loads(shared.value)
        return pd.DataFrame([found.search(t) for t in texts], columns=["n_words", "hits", "items"])

    return search.asNondeterministic()


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with."""
    name = corpus.free_name(documents, "overlap")
    searched = find_benchmark(documents.withColumnRenamed("overlap", name), benchmark)
    kept = searched.where(~F.col("overlap.contaminated")).drop("overlap")
    return kept.withColumnRenamed(name, "overlap") if "overlap" in documents.columns else kept


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark windows, the items found, and the verdict."""
    documents = corpus.read(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark(documents, corpus.read(spark, root, "benchmark"))
    names = F.array_sort(F.transform("overlap.items", lambda i: i.cast("string")))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit",
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "overlap.contaminated")
