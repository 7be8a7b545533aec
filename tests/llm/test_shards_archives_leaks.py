"""Shards, archives and benchmark leaks."""

import gzip
import hashlib
import random

from pyspark import SparkContext
from pyspark.core.broadcast import Broadcast

from bracketry.llm import decontamination, sharding, warc
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def test_shards_are_equal_and_slots_gapless(spark):
    keys = spark.range(1003).selectExpr("IF(id < 300, NULL, id) AS k", "id AS shard", "'x' AS cell")
    rows = sharding.assign_shards(keys, "k", 8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(keys.limit(0), "k", 8).count() == 0


def test_most_rows_stay_when_the_table_grows(spark):
    small, large = ({r.id: r.shard for r in sharding.assign_shards(spark.range(n).toDF("id"), "id", 8).collect()} for n in (2000, 2100))
    assert sum(small[i] == large[i] for i in small) > 0.8 * len(small)


def pages(spark):
    body = "<p>" + "same page " * 20 + "</p>"
    rows = [(3, "http://a\r\nX: y", body), (1, None, body), (2, "http://b", "short"), (4, "http://b", "short"), (5, "u", None), (6, "u", prose(9, 9000))]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS digest"), rows


def test_archives_give_back_every_page(spark, tmp_path):
    table, rows = pages(spark)
    warc.archive_pages(table, str(tmp_path / "w"))
    records = warc.read_warc(spark, str(tmp_path / "w"))
    got = {r.key: r for r in records.select("*", warc.page_key("record_id").alias("key"), warc.page_key("refers_to").alias("first")).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        data = (html or "").encode()
        assert got[key].payload_bytes == len(data) and got[key].payload_digest == hashlib.sha256(data).hexdigest()
        assert got[key].payload == (None if key == 3 else data)
    assert (got[3].record_type, got[3].first, got[4].record_type) == ("revisit", 1, "response")
    assert records.filter("record_type = 'revisit'").count() == 1
    assert {r.payload for r in warc.read_warc(spark, str(tmp_path / "w"), payload=False).collect()} == {None}


def test_plain_and_foreign_archives_are_read(spark, tmp_path):
    # Two records written by hand, once plain and once as ordinary gzip members.
    record = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    made = [record.format("resource", 1).encode(), record.format("metadata", 2).encode()]
    (tmp_path / "a.warc").write_bytes(b"".join(made))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, made)))
    rows = warc.read_warc(spark, str(tmp_path))
    assert sorted((r.record_type, bytes(r.payload)) for r in rows.collect()) == [("metadata", b"hello")] * 2 + [("resource", b"hello")] * 2
    assert rows.filter("record_id IN ('<urn:x:2>')").count() == 2


def test_edited_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    items = [(i, prose(50 + i, 15 + 2 * i)) for i in range(20)] + [(20, "too short"), (21, None)]
    texts, want = [], set()
    for i, item in items[:20]:
        words = item.split()
        for _ in range(len(words) // 5):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(99)}"
        texts.append(f"{prose(90 + i, 40)} {' '.join(words).upper()}, {prose(120 + i, 40)}")
        want.add((i + 1, i))
    docs = documents(spark, [*texts, *ODD_TEXTS, "a text too short to tell"], extra="item_id")
    table = spark.createDataFrame(items, "item_id long, text string")
    leaks = decontamination.find_leaks(docs, table)
    found = {(r.doc_id, r.item_id) for r in leaks.collect()}
    assert found <= want and len(found) >= 19
    assert decontamination.drop_leaks(docs, leaks).count() == docs.count() - len(found)
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0
    assert decontamination.find_leaks(spark.createDataFrame([], SCHEMA), table).count() == 0


def test_one_pass_of_benchmark_items_is_held_at_a_time(spark, monkeypatch):
    texts = [prose(seed, 12) for seed in range(20, 32)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    held, most = [], []
    share, destroy = SparkContext.broadcast, Broadcast.destroy

    def shared(context, value):
        held.append(share(context, value))
        most.append(len(held))
        return held[-1]

    def destroyed(broadcast, blocking=False):
        held.remove(broadcast)
        destroy(broadcast, blocking)

    monkeypatch.setattr(SparkContext, "broadcast", shared)
    monkeypatch.setattr(Broadcast, "destroy", destroyed)
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 6)
    monkeypatch.setattr(decontamination, "PASS_BYTES", 300)
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(i + 1, i, 0) for i in range(12)]
    assert len(most) > 2 and max(most) == 1 and not held
