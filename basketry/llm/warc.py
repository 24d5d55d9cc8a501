"""Write pages as WARC archives that hold each payload once, and read such archives.

Only payload digests and page ids are shuffled to find the payloads that several pages share,
and which page keeps each; the other pages with it become ``revisit`` records that refer to it.
A record ends with two line ends, which is just what Spark's text writer can put after each
row, and its text reader can split by. So Spark writes and reads archives on any file system
it knows, and never holds more of one than a record. Record ids hold the page ids.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import broadcast_if_small
from basketry.llm.links import saved

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
KINDS = ("response", "revisit")
#: Record ids that hold a page id begin like this.
PAGE_URN = "<urn:uuid:00000000-0000-0000-"
OTHER_URN = "<urn:uuid:ffffffff-ffff-ffff-"
DIGITS_32, BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
FIELDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def base32(sha1: Column) -> Column:
    """A SHA-1 in hexadecimal digits as upper-case base 32."""
    groups = [F.lpad(F.conv(F.substring(sha1, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), DIGITS_32, BASE_32)


def record_id(page_id: Column, other: Column) -> Column:
    """A urn whose last 16 hex digits are the page id, or the number ``other`` if there is none."""
    digits = F.lower(F.lpad(F.hex(F.coalesce(page_id, other)), 16, "0"))
    start = F.when(page_id.isNull(), OTHER_URN).otherwise(PAGE_URN)
    return F.concat(start, F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12), F.lit(">"))


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Rows (page_id, url, payload) with ``sha1``, ``n_bytes`` and ``keeper``: the page that keeps the payload.

    That is the largest page id with an equal payload of ``least_bytes`` or more. It is null
    for payloads that are smaller or on one page only. While few payloads are shared, those
    are sent to the pages; beyond that, pages are shuffled by digest.
    """
    hashed = pages.withColumns({"sha1": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")})
    headers = hashed.where(F.col("n_bytes") >= least_bytes).select("page_id", "sha1")
    keepers = headers.groupBy("sha1").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    return hashed.join(broadcast_if_small(saved(keepers)), "sha1", "left")


def write_warc(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    date: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to gzip-compressed WARC files below ``folder``, which must be new.

    The payload is the html in UTF-8; null is an empty one. Line breaks in urls are
    percent-encoded; a page without a url has no target. Rows that repeat the id that keeps
    a payload are responses, too. A page without an id can't keep a payload for others; it gets
    a record id of another kind, which is read back as null. An empty table gives archives
    without records.
    """
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    source = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = resolve_revisits(source, least_bytes)
    now = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("page_id"))
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n_bytes"), F.lit(END)
    )
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.octet_length(head) + F.when(is_revisit, 0).otherwise(F.col("n_bytes"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"), F.xxhash64("url", "sha1"))),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1"))),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("keeper"), F.lit(0)))),
        F.when(is_revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    )
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    records = rows.select(F.concat(lines, F.lit(END), head, body).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each WARC record in an open file."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _page_id(urn: str | None) -> int | None:
    if not (urn or "").startswith(PAGE_URN):
        return None
    value = int(urn.strip("<>").replace("-", "")[-16:], 16)
    return value - (1 << 64) if value >> 63 else value


class _Rows(io.RawIOBase):
    """An archive as a stream again, from the parts between its double line ends."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.parts = (part.as_buffer() for batch in batches for part in batch.column(0))
        self.left = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        while not self.left:
            part = next(self.parts, None)
            if part is None:
                return 0
            self.left = memoryview(bytes(part) + END.encode())
        n = min(len(target), len(self.left))
        target[:n], self.left = self.left[:n], self.left[n:]
        return n


def _row(headers: dict[str, str], block: bytes) -> dict:
    """What is known of a page from its record; other archives may leave out lengths and digests."""
    head, _, payload = block.partition(END.encode())
    is_response = headers["warc-type"] == "response"
    length = next((int(x[15:]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if is_response and not digest:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "page_id": _page_id(headers.get("warc-record-id")),
        "record_type": headers["warc-type"],
        "refers_to": _page_id(headers.get("warc-refers-to")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": len(payload) if is_response else length,
        "payload_digest": digest or None,
        "payload": payload if is_response else None,
    }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for headers, block in parse_records(io.BufferedReader(_Rows(batches), 1 << 16)):
        if headers.get("warc-type") in KINDS:
            held.append(_row(headers, block))
            size += len(block)
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(held, SCHEMA)
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, SCHEMA)


SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit in the archives of a folder; revisits have a null ``payload``.

    Page ids are known only in archives that ``write_warc`` wrote. Records of other types,
    such as requests, are skipped.
    """
    parts = spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").text(folder)
    return parts.select(F.col("value").cast("binary")).mapInArrow(_read, FIELDS)
