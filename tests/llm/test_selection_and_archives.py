"""Clusters, resampling and web archives against plain readings of their rules, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillcast.llm import archives, centroid_clusters, resampling

VECTORS = "id long, vector array<double>, cluster string"


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(i % 5, 0.8) for _ in range(6)], None) for i in range(200)]
    rows += [(200 + i, rows[0][1], None) for i in range(60)]
    odd = [None, [], [1.0] * 5, [float("inf")] * 6, [float("nan")] * 6, [None, *[1.0] * 5]]
    table = spark.createDataFrame(rows + [(300 + i, v, "x") for i, v in enumerate(odd)], VECTORS)
    found = {r["id"]: r for r in centroid_clusters.clustered_vectors(table, clusters=4, rounds=7, dimensions=6).collect()}

    points = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:4]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(7):
        members = {k: [v for v in points.values() if nearest(v)[1] == k] for k in range(4)}
        centroids = [[sum(x) // len(m) for x in zip(*m)] if (m := members[k]) else centroids[k] for k in range(4)]
    expected = {i: nearest(v) for i, v in points.items()}
    assert {i: (r["distance"], r["cluster"]) for i, r in found.items()} == expected
    inertia = Counter()
    for distance, cluster in expected.values():
        inertia[cluster] += distance
    for r in found.values():
        assert r["centroid"] == centroids[r["cluster"]]
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values()))


def test_clusters_of_few_or_huge_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1e300, -1e300], "")], VECTORS)
    rows = centroid_clusters.clustered_vectors(few, dimensions=2).collect()
    assert len(rows) == 2 and all(r["distance"] == 0 for r in rows)
    assert centroid_clusters.clustered_vectors(few.where("id > 2"), dimensions=2).count() == 0


FEATURE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def feature_buckets(text: str | None) -> tuple[int, list[int]]:
    words = FEATURE_WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    runs = (" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("frequent", [resampling.FREQUENT_WORDS, 3])
def test_resampling_equals_direct_checksums(spark, monkeypatch, frequent):
    monkeypatch.setattr(resampling, "FREQUENT_WORDS", frequent)
    draw = random.Random(11)
    # Invented words, made up for the test.
    known = ["".join(draw.choices("abdeÉß漢9", k=draw.randint(1, 9))) for _ in range(300)]
    texts = {i: draw.choice(" \n-,").join(draw.choices(known, k=draw.randint(1, 60))) for i in range(400)}
    texts |= {400: None, 401: "", 402: " .\n", 403: "One", 404: "one TWO", 405: "x" * 9000 + " Y " + "z" * 70, 406: texts[7], 407: texts[7]}
    target = [" ".join(draw.choices(known[:40], k=50)) for _ in range(6)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id long, text string, rank int, weight int")
    found = {r["doc_id"]: r for r in resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()}

    features = {i: feature_buckets(t) for i, t in texts.items()}
    s = Counter(b for _, own in features.values() for b in own)
    t = Counter(b for text in target for b in feature_buckets(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    weight = {i: sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in own) for i, (_, own) in features.items()}
    score = {}
    for i in texts:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score[i] = weight[i] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    longer = sorted((i for i in texts if features[i][0] >= 20), key=lambda i: (-score[i], i))
    rank = {i: k + 1 for k, i in enumerate(longer[: 30 * len(longer) // 100])}
    assert len(found) == len(texts) and len(rank) > 50
    for i, r in found.items():
        assert (r["n_words"], r["n_features"]) == (features[i][0], len(features[i][1]))
        assert (r["weight"], r["score"], r["rank"]) == (weight[i], score[i], rank.get(i))


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words " * 20), (2, None)], "doc_id long, text string")
    none = docs.where("doc_id > 2")
    assert resampling.resampled(none, docs).count() == 0
    assert {r["doc_id"]: r["rank"] for r in resampling.resampled(docs, none, percent=100).collect()} == {1: 1, 2: None}


# Pages and addresses are made up for the test; one page quotes an archive record.
LONG = "<p>" + "né " * 600
PAGES = [
    (1, "https://www.site.example.org:8080/a?b=c", LONG),
    (2, "http://site.example.org/a", LONG),
    (3, "HTTP://WWW.SITE.example.org/a?b=c", LONG),
    (4, "not a url", "short"),
    (5, None, "short"),
    (6, "http://x.example.org/\r\nWARC-Type: revisit", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n" * 40),
    (7, "http://x.example.org", None),
    (8, "", ""),
    (9, "http://x.example.org/ end", "\r\n\r\n"),
]


def pages_table(spark, rows=PAGES):
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return table.select("*", F.timestamp_seconds(F.col("page_id") % 3).alias("captured_at"), F.lit(1).alias("refers_to"))


def test_archives_read_back_as_written(spark, scratch):
    path = archives.write_archives(pages_table(spark), scratch)
    found = {r["page_id"]: r for r in archives.read_archives(spark, path).collect()}
    assert len(found) == len(PAGES)
    for page, url, html in PAGES:
        payload, row = (html or "").encode(), found[page]
        refers_to = 3 if page in (1, 2) else None
        assert (row["record_type"], row["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
        assert row["payload"] == (None if refers_to else payload)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["url"] == (re.sub(r"[\r\n]", " ", url) if url else None)
    assert archives.read_archives(spark, archives.write_archives(pages_table(spark).where("page_id > 9"), scratch)).count() == 0


def test_records_stay_whole_wherever_the_reader_fills_its_buffer(spark, scratch):
    # Payloads that end in line breaks or in the start of a record, at every place of a buffer.
    ends = ["\r\n", "\r\n\r\n", "WARC/1.1\r\n", "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:", "W"]
    rows = [(i, None, "x" * (i % 907) + ends[i % 5]) for i in range(20_000)]
    path = archives.write_archives(pages_table(spark, rows).coalesce(1), scratch)
    found = archives.read_archives(spark, path).select("page_id", F.col("payload").cast("string").alias("html")).collect()
    assert sorted((r["page_id"], r["html"]) for r in found) == [(i, html) for i, _, html in rows]


def test_capture_history_is_in_order_over_all_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "CAPTURES_PER_MERGE", 100)
    draw = random.Random(5)
    # A third of all captures are of one page.
    rows = [(i, f"http://h{draw.choice([0, 0, draw.randrange(40)])}.example.org/é", f"page {i}") for i in draw.sample(range(900), 900)]
    history = archives.archived_pages(pages_table(spark, rows).repartition(6), scratch)
    found = [(r["url_key"], r["captured_at"], r["page_id"]) for r in history.collect()]
    assert history.rdd.getNumPartitions() > 5
    assert found == sorted(found) and len(found) == len(rows)
    assert found[0][0] == "org,example,h0)/é"


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(6)
    for n in range(12):
        runs = [sorted(draw.choices(range(50), k=draw.randint(0, 9))) for _ in range(n)]
        assert [*archives.LoserTree([iter(r) for r in runs])] == sorted(x for r in runs for x in r)
