"""Keep captured web pages in WARC archives, with an index of every page's history.

Pages become WARC 1.1 records. Of captures with the same long payload one holds
it and the others are revisit records that point to it, so a payload is stored
once. Spark's text writer makes the archives: a record is one row and the blank
lines that end it are the row's end. So files appear whole or not at all when
executors are lost, and any storage that Spark knows will do. Every record begins
with the id of its archive set, which no payload can foresee, so that line tells
the text reader where records begin. Archives are compressed: the reader takes a
file record by record and never cuts it, which it could not do safely between
records that are told apart by more than one byte.

The index is built by an external merge. Captures are sorted in local runs and
written; the runs are dealt by ranges of URL key, time and page, and each task
merges what it gets with a loser tree. Partitions follow each other in order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.storage import stored
from tillcast.operators.joins import size_checked_join
from tillcast.sources.tables import run_folder

# Shorter payloads are stored every time.
SHARED_BYTES = 1000
CAPTURES_PER_MERGE = 250_000
VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: Column) -> Column:
    """``url`` with its host's labels reversed, so that a site's pages sort together: ``org,example)/page``.

    Scheme and port are left out; a text without a host stays as it is, and null is empty.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.coalesce(F.when(host == "", url).otherwise(F.concat(reversed_host, F.lit(")"), rest)), F.lit(""))


def with_payload_holder(pages: DataFrame) -> DataFrame:
    """``pages`` with digest and size of the payload, and ``refers_to``: the page that holds the same payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    measured = pages.select(
        "page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("html"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"),
        F.sha2(payload, 256).alias("content"),
    )
    shared = measured.where(F.col("payload_bytes") >= SHARED_BYTES).groupBy("content")
    holders = shared.agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = size_checked_join(measured, holders, "content", "left")
    return joined.withColumn("refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder")))


def record_parts(archive_set: str) -> tuple[Column, Column]:
    """The HTTP response of a page, and the WARC record around the column ``response``, up to the blank lines that end it."""

    def page(key: str) -> Column:
        return F.concat(F.lit("<page:"), F.col(key).cast("string"), F.lit(">"))

    def fields(*named: tuple[str, Column]) -> Column:
        # A field without a value is left out.
        return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in named))

    revisit = F.col("refers_to").isNotNull()
    # Line breaks and other control characters would end a header field.
    target = F.regexp_replace("url", r"[\x00-\x1F\x7F]", " ")
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        fields(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes"))),
        F.lit("\r\n"),
        F.when(revisit, F.lit("")).otherwise(F.col("html")),
    )
    utc = F.to_utc_timestamp("captured_at", F.current_timezone())
    header = fields(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", page("page_id")),
        ("WARC-Date", F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        ("WARC-Target-URI", target),
        ("WARC-Refers-To", page("refers_to")),
        ("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("response")),
    )
    return response, F.concat(F.lit(first_line(archive_set)), header, F.lit("\r\n"), F.col("response"))


def first_line(archive_set: str) -> str:
    return f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{archive_set}>\r\n"


def write_archives(pages: DataFrame, folder: str) -> str:
    """Write ``pages`` as WARC files into a new folder below ``folder``, and return its path.

    ``pages`` has page_id (never null), url, html and captured_at (a timestamp);
    other columns are ignored. Null html is an empty payload; a null url or time
    is left out of the record. Of pages with equal payloads of ``SHARED_BYTES``
    or more, the one with the largest id holds the payload; rows that repeat this
    id hold it too.
    """
    archive_set = str(uuid.uuid4())
    response, whole = record_parts(archive_set)
    rows = with_payload_holder(pages).withColumn("response", response).select(whole.alias("value"))
    path = os.path.join(folder, archive_set)
    rows.write.option("lineSep", END).option("compression", "gzip").text(path)
    return path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`write_archives` wrote to ``path``.

    One row for each: page_id, url, captured_at, record_type, refers_to,
    payload_bytes and payload_digest (both of the full payload) and payload
    (null for a revisit).
    """
    start = first_line(os.path.basename(path.rstrip("/")))
    # Nothing stands before the first record of a file.
    lines = spark.read.option("lineSep", start).text(path).where("value <> ''")
    records = lines.select(F.col("value").cast("binary").alias("record"), F.substring_index("value", END, 1).alias("header"))

    def field(name: str, pattern: str = "([^\r\n]*)", source: str = "header") -> Column:
        return F.nullif(F.regexp_extract(source, rf"(?md)^{name}: {pattern}\r?$", 1), F.lit(""))

    # The block follows the header's blank line and is as long as the header says.
    block = F.substring(F.col("record"), F.octet_length("header") + 5, field("Content-Length", "([0-9]+)").cast("int"))
    parts = records.select("header", block.alias("block")).withColumn("http", F.substring_index(F.col("block").cast("string"), END, 1))
    payload = F.substring(F.col("block"), F.octet_length("http") + 5, F.octet_length("block"))
    kind = field("WARC-Type")
    read = parts.select("header", "http", kind.alias("record_type"), F.when(kind == "response", payload).alias("payload"))
    return read.select(
        field("WARC-Record-ID", "<page:(-?[0-9]+)>").cast("bigint").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Date").cast("timestamp").alias("captured_at"),
        "record_type",
        field("WARC-Refers-To", "<page:(-?[0-9]+)>").cast("bigint").alias("refers_to"),
        # A response is measured anew; a revisit states what it left out.
        F.coalesce(F.octet_length("payload"), field("Content-Length", "([0-9]+)", "http")).cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), field("WARC-Payload-Digest", "sha1:([0-9a-f]*)")).alias("payload_digest"),
        "payload",
    )


class LoserTree:
    """Merges sorted runs: every inner node keeps the loser of a match, so a new head plays only its own path."""

    def __init__(self, runs: list[Iterator]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * len(runs)
        # Winners from the leaves up to the root.
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.before(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def before(self, a: int, b: int) -> bool:
        """An ended run loses every match."""
        return self.heads[b] is None or (self.heads[a] is not None and self.heads[a] <= self.heads[b])

    def __iter__(self) -> Iterator:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self.before(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merged_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition in order; its rows arrive as sorted runs, one after another."""
    found = [*batches]
    if not found:
        return
    table = pa.Table.from_batches(found)
    columns = (table["url_key"], table["captured_at"].cast(pa.int64()), table["page_id"])
    keys = [*zip(*(c.to_pylist() for c in columns), range(len(table)))]
    # A run ends where the next key is smaller.
    ends = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    runs = [iter(keys[a:b]) for a, b in zip([0, *ends], [*ends, len(keys)])]
    order = np.fromiter((key[-1] for key in LoserTree(runs)), dtype=np.int64, count=len(keys))
    yield from table.take(pa.array(order)).combine_chunks().to_batches(max_chunksize=10_000)


def capture_history(records: DataFrame) -> DataFrame:
    """An index of archived captures, ordered by URL key, time and page over all partitions.

    ``records`` are those of :func:`read_archives`. The result has url_key and
    all their columns but the payload. Captures without a URL come first, under
    an empty key; those without a time count as the oldest. Repeated records are
    all listed. Captures of one URL can fill any number of partitions.
    """
    oldest = F.timestamp_seconds(F.lit(0))
    captures = records.drop("payload").select(
        url_key(F.col("url")).alias("url_key"), "*"
    ).withColumn("captured_at", F.coalesce("captured_at", oldest))
    runs = stored(captures.sortWithinPartitions(*ORDER), "capture-runs")
    merges = runs.count() // CAPTURES_PER_MERGE + 1
    return runs.repartitionByRange(merges, *ORDER).mapInArrow(merged_runs, runs.schema)


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (see :func:`write_archives`), read the archives back and return their capture history.

    The archives stay below ``folder``, by default a new one on the session's shared storage.
    """
    spark = pages.sparkSession
    return capture_history(read_archives(spark, write_archives(pages, folder or run_folder(spark, "archives"))))
