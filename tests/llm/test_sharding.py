"""Rendezvous sharding: shares by weight, few moves, gapless slots, and whole records read back."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from panelcast.llm.record_shards import read_shards, record_shard_report, shard_of, write_shards


def shards(spark, weights, keys=20000):
    return {r[0]: r[1] for r in spark.range(keys).select("id", shard_of(F.col("id"), weights)).collect()}


def test_shares_follow_weights(spark):
    counts = Counter(shards(spark, [1.0, 2.0, 0.0, 5.0]).values())
    assert counts[2] == 0
    for shard, share in ((0, 1 / 8), (1, 2 / 8), (3, 5 / 8)):
        assert abs(counts[shard] / 20000 - share) < 0.015


def test_changes_move_records_only_into_the_grown_shard_or_out_of_the_removed_one(spark):
    before = shards(spark, [1.0] * 24)
    grown, heavier, removed = shards(spark, [1.0] * 25), shards(spark, [1.0] * 3 + [2.0] + [1.0] * 20), \
        shards(spark, [1.0] * 5 + [0.0] + [1.0] * 18)
    moved = [k for k in before if before[k] != grown[k]]
    assert 600 < len(moved) < 1000 and {grown[k] for k in moved} == {24}
    assert {heavier[k] for k in before if before[k] != heavier[k]} == {3}
    assert {before[k] for k in before if before[k] != removed[k]} == {5}


def test_records_come_back_whole_with_gapless_slots(spark, documents, tmp_path):
    texts = [None, "", "ü" * 9, "same", "same"] * 300
    table = documents(texts, [None if i % 7 == 0 else i // 2 for i in range(1500)]).withColumn("slot", F.lit("own"))
    write_shards(table.withColumn("Shard", F.lit("x")), str(tmp_path / "s"), [1.0, 3.0, 1.0], files=4)
    stored = read_shards(spark, str(tmp_path / "s")).collect()
    key = lambda r: (str(r["doc_id"]), str(r["text"]))
    assert sorted(map(key, stored)) == sorted(map(key, table.collect()))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in stored:
        slots[r["shard"]].append(r["slot"])
        homes[r["doc_id"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_report(spark, documents, tmp_path):
    documents(["é", None, "", "x"]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in record_shard_report(spark, str(tmp_path)).collect()}
    assert [rows[i]["size"] for i in range(4)] == [10, 8, 8, 9]
    assert rows[1]["text_crc32"] == rows[2]["text_crc32"] == 0 and rows[3]["text_crc32"] == 0x8CDC1683
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows.values())


def test_an_empty_table_gives_no_rows(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert record_shard_report(spark, str(tmp_path)).collect() == []
