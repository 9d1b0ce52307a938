"""Web pages as WARC archives: writing them, and reading any WARC files back.

A long record is written as segments, which may lie in different files. Reading
brings the segments of a record together again by the identifier of its first one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.warc_records import (
    IDENTICAL_PAYLOAD, RECORD_END, http_message, payload_digest, read_http, read_records, safe_uri, write_record)
from gearwatch.session import materialize

# A group that holds more than this share of all rows is joined by broadcast.
CROWDED_GROUPS = 1000
READ_BATCH_BYTES = 16 << 20
COLUMNS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, intact boolean"


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` left-joined with the table of their ``groups``, each with its number
    of rows in ``size``. Fewer than ``CROWDED_GROUPS`` groups can hold more than
    that part of all rows each. Only those are broadcast, so their rows never meet
    in one task."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    crowded = F.col(size) * CROWDED_GROUPS > total
    few = F.broadcast(groups.where(crowded))
    rest = rows.join(few.select(*keys), keys, "left_anti").join(groups.where(~crowded), keys, "left")
    return rows.join(few, keys).unionByName(rest)


def page_record_ids(pages: DataFrame) -> DataFrame:
    """``pages`` with payload, its sha1 and size, and a record_id from the page's id
    and content. Equal rows get equal record ids."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"sha1": F.sha1("payload"), "size": F.length("payload")})
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return rows.withColumn("record_id", F.concat(F.lit("urn:page:"), number, F.lit(":"), F.hex(F.xxhash64("url", "sha1"))))


def write_archives(pages: DataFrame, path: str, date: str | None = None, min_shared: int = 0, chunk_size: int = 4096,
                   segment_size: int = 16_384, records_per_file: int = 8192) -> None:
    """Write each of ``pages`` (page_id, url, html) as a WARC record under ``path``.

    Of pages with equal html of at least ``min_shared`` bytes, the one with the
    largest page_id is stored as a response. The others become revisit records,
    which name that response and hold no payload. A null html counts as empty. Equal
    rows are all written; if they hold the largest id, all are responses. Bodies are
    in chunked transfer framing. Longer records than ``segment_size`` are segmented,
    so a file holds at most about ``segment_size * records_per_file`` bytes.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = page_record_ids(pages)
    kept = F.max(F.struct("page_id", "record_id"))["record_id"].alias("kept_id")
    groups = rows.where(F.col("size") >= min_shared).groupBy("sha1", "size").agg(F.count(F.lit(1)).alias("copies"), kept)
    shared = materialize(groups.where("copies > 1"), "shared-payloads")
    joined = join_groups(rows, shared, ["sha1", "size"], "copies").select("record_id", "url", "payload", "kept_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for record_id, url, payload, kept_id in batch.itertuples(index=False):
                revisit = isinstance(kept_id, str) and kept_id != record_id
                fields = {"WARC_Target_URI": safe_uri(url) if isinstance(url, str) else None,
                          "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
                if revisit:
                    fields |= {"WARC_Refers_To": f"<{kept_id}>", "WARC_Profile": IDENTICAL_PAYLOAD}
                records += write_record("revisit" if revisit else "response", record_id,
                                        http_message(payload, chunk_size, body=not revisit), date, segment_size, **fields)
            yield pd.DataFrame({"value": records})

    # The text writer puts a string's bytes into the file as they are, and the end
    # of a record after each.
    (joined.mapInPandas(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file).text(path))


def _finished(fields: dict[str, str], block: bytes | None) -> tuple:
    """One row of ``COLUMNS`` from a record's header fields and whole block."""
    kind, given = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    http, payload = read_http(block) if block is not None else ({}, None)
    names = [fields.get(n, "").strip("<>") or None for n in ("warc-record-id", "warc-target-uri", "warc-refers-to")]
    if kind == "revisit":
        size = http.get("content-length", "")
        return names[0], kind, *names[1:], given, int(size) if size.isdecimal() else None, None, block is not None
    digest = payload_digest(payload) if payload is not None else given
    return names[0], kind, *names[1:], digest, None if payload is None else len(payload), payload, payload is not None and given in (None, digest)


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """``rows`` in frames of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str))) + 100
        if size > READ_BATCH_BYTES:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    yield pd.DataFrame(held, columns=columns)


def join_segments(segments: list[dict]) -> bytes | None:
    """The block that a record's segments hold, in the order of their numbers. Null
    if one is missing or their length isn't the total that the last one states."""
    if [s["number"] for s in segments] != list(range(1, len(segments) + 1)):
        return None
    block = b"".join(s["block"] for s in segments)
    return block if segments[-1]["total"] == len(block) else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all WARC files under ``path``.

    Returns record_id, record_type, target_uri, refers_to (a record_id),
    payload_digest, payload_bytes, payload and intact. A response's digest and size
    are those of the payload as read. ``intact`` is false if that isn't the digest
    given, or if a segment or a part of the framing is missing, which leaves no
    payload. A revisit has no payload of its own: its digest and size are those that
    it states for the full payload. Equal records are all returned.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    wanted = ("response", "revisit", "continuation")
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def records(batches: Iterator[pd.DataFrame], segmented: bool) -> Iterator[tuple[dict[str, str], bytes]]:
        for batch in batches:
            for archive in batch["content"]:
                for fields, block in read_records(archive):
                    if ("warc-segment-number" in fields) == segmented and fields.get("warc-type") in wanted:
                        yield fields, bytes(block)

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames((_finished(f, b) for f, b in records(batches, False)), names)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((f.get("warc-segment-origin-id", f["warc-record-id"]), int(f["warc-segment-number"]),
                 int(f.get("warc-segment-total-length", -1)), json.dumps(f), b) for f, b in records(batches, True))
        yield from _frames(rows, ["origin", "number", "total", "head", "block"])

    def reassemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for origin, copies, segments in batch.itertuples(index=False):
                    head = {"warc-record-id": origin} | (json.loads(segments[0]["head"]) if segments[0]["number"] == 1 else {})
                    yield from [_finished(head, join_segments(list(segments)))] * copies
        yield from _frames(rows(), names)

    segments = files.mapInPandas(cut, "origin string, number int, total long, head string, block binary")
    # Equal records have equal segments, of which one copy is enough.
    once = segments.groupBy("origin", "number").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct("total", "head", "block")).alias("s"))
    in_order = F.array_sort(F.collect_list(F.struct("number", "s.total", "s.head", "s.block")))
    by_origin = once.groupBy("origin").agg(F.max("copies").cast("int").alias("copies"), in_order.alias("segments"))
    return files.mapInPandas(whole, COLUMNS).unionByName(by_origin.mapInPandas(reassemble, COLUMNS))
