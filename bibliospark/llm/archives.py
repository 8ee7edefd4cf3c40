"""Web archives in WARC format: written from pages and read back.

A page whose payload was archived before is a revisit record without it. Long
records go on in continuation records. The reader cuts archives at the
records' first lines, groups segments by the record that they began with, puts
them in order, checks their total length and undoes the chunked transfer
framing of the HTTP message inside.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bibliospark.llm.tables import read_columns, row_batches, small_batches
from bibliospark.session import new_version_id, tables_dir

#: Longest block of a record; the rest of a message goes on in further records.
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 14

MARK, VERSION, END = b"WARC/1.", b"1", b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                     ("refers_to", pa.string()), ("digest", pa.string()), ("number", pa.int32()),
                     ("total", pa.int64()), ("block", pa.binary())])
RECORD = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload", pa.binary()), ("intact", pa.bool_())])


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# -------------------------------------------------------------------- write


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    parts = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0" + END


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without the blank lines after it."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return MARK + VERSION + b"\r\n" + lines.encode() + b"Content-Length: %d" % len(block) + END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a response in as many segments as it takes,
    or a revisit of page ``refers_to``. The part after # keeps the records of
    repeated page ids apart."""
    own = f"<urn:page:{'' if page_id is None else page_id}#{uuid.uuid4().hex}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        block = http + b"Transfer-Encoding: chunked" + END + chunked(payload)
    else:
        block = http + b"Content-Length: %d" % len(payload) + END
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    common = [("WARC-Date", date), ("WARC-Target-URI", None if url is None else quote(url, "/:?#[]@!$&'()*+,;=%~"))]
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", own), *common,
               ("Content-Type", "application/http;msgtype=response"),
               ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}")]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    if len(parts) > 1:
        headers.append(("WARC-Segment-Number", 1))
    yield _record(headers, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), *common,
                       ("WARC-Segment-Origin-ID", own), ("WARC-Segment-Number", number),
                       ("WARC-Segment-Total-Length", len(block) if number == len(parts) else None)], part)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0,
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html; other columns are ignored) as gzipped
    archives below ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is archived whole, the others as revisits of it;
    rows that repeat that id are archived whole too. Null html is an empty
    payload. Pages without an id can only be revisits, or whole where no equal
    page has an id.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1("html"))
    repeated = (rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                .where("pages > 1").select("digest", "first"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text="html"):
            columns = (batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))
            yield pa.RecordBatch.from_arrays([pa.array(
                [record for page_id, url, html, first in zip(*columns)
                 for record in page_records(page_id, url, html.encode(), first, date, segment_bytes)],
                pa.binary())], ["record"])

    (rows.join(repeated, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


# --------------------------------------------------------------------- read


def headers_of(text: bytes) -> dict[str, str]:
    """Header fields by lower-case name; of repeated ones the first counts."""
    out: dict[str, str] = {}
    for line in text.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            out.setdefault(name.strip().lower(), value.strip())
    return out


def whole_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from the (file, text) pieces between
    the marks that begin records. A block that holds the mark itself comes in
    several pieces, which its length puts together again."""
    held, size, need, source = [], 0, -1, None

    def finished() -> Iterator[tuple[dict[str, str], bytes]]:
        head, _, block = b"".join(held).partition(END)
        fields = headers_of(head)
        if "warc-type" in fields:
            yield fields, block[:int(fields["content-length"])] if need >= 0 else block

    for file, piece in pieces:
        if file == source and held and (need < 0 or size < need):
            held += [MARK, piece]
            size += len(MARK) + len(piece)
        else:
            yield from finished() if held else ()
            # what comes before the first mark of a file is no record
            held, size, need = ([piece], len(piece), -1) if file == source else ([], 0, -1)
            source = file
        if held and need < 0:
            text = held[0] if len(held) == 1 else b"".join(held)
            end = text.find(END)
            if end >= 0:
                length = headers_of(text[:end]).get("content-length", "")
                need = end + len(END) + int(length) if length.isdigit() else 0
                if not length.isdigit():
                    held = []
    yield from finished() if held else ()


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked framing; None if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size == 0:
            return b"".join(parts)
        if size < 0 or end + 2 + size > len(body):
            return None
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzipped archives below ``path``, whole again:
    record_id, type, uri, refers_to, payload_digest, payload_bytes, payload and
    intact.

    Continuation records are part of the record that they continue. For
    revisits, whose payload lies elsewhere, size and digest are the stated ones
    and payload is null. Records with missing segments, a wrong total length,
    broken framing or another digest than stated are not intact; payload and
    its size are null where they can't be told.
    """
    pieces = (spark.read.option("lineSep", MARK.decode()).option("recursiveFileLookup", "true").text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")))

    def segments(found: Iterator[dict], segmented: bool) -> Iterator[dict]:
        """The parsed records that are, or are not, segments of longer ones."""
        for fields, block in whole_records(found):
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            if (number is not None) == segmented:
                yield {"record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
                       "type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
                       "refers_to": fields.get("warc-refers-to"), "digest": fields.get("warc-payload-digest"),
                       "number": int(number or 1), "total": total and int(total), "block": block}

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(batch["file"].to_pylist(), (piece.as_buffer().to_pybytes() for piece in batch["piece"]))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches((_decoded({**row, "total": len(row["block"]), "segments": [row]})
                            for row in segments(texts(batches), False)), RECORD, "payload")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(segments(texts(batches), True), SEGMENT, "block")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches((_decoded(batch.slice(i, 1).to_pylist()[0]) for batch in batches
                            for i in range(batch.num_rows)), RECORD, "payload")

    first = [F.min_by(c, "number").alias(c) for c in ("type", "uri", "refers_to", "digest")]
    long = pieces.mapInArrow(parts, from_arrow_schema(SEGMENT)).groupBy("record_id").agg(
        *first, F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("number", "block"))).alias("segments"))
    return pieces.mapInArrow(single, from_arrow_schema(RECORD)).unionByName(long.mapInArrow(joined, from_arrow_schema(RECORD)))


def _decoded(row: dict) -> dict:
    """One record from its segments in order."""
    block = b"".join(s["block"] for s in row["segments"])
    intact = ([s["number"] for s in row["segments"]] == list(range(1, len(row["segments"]) + 1))
              and row["total"] == len(block))
    head, _, payload = block.partition(END)
    http = headers_of(head) if head.startswith(b"HTTP/") else None
    stated = (row["digest"] or "").rpartition(":")[2] or None
    size, digest = None, stated
    if row["type"] == "revisit":
        payload, length = None, (http or {}).get("content-length", "")
        size = int(length) if length.isdigit() else None
    else:
        if http is None:
            payload = block
        elif http.get("transfer-encoding", "").lower() == "chunked":
            payload = unchunked(payload)
        if not intact:
            payload = None
        if payload is not None:
            size, digest = len(payload), base32_sha1(payload)
        intact = payload is not None and digest == (stated or digest)
    return {**{k: row[k] for k in ("record_id", "type", "uri", "refers_to")}, "payload_digest": digest,
            "payload_bytes": size, "payload": payload, "intact": intact}


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives hold of every page after they were written and read
    back: size and digest of its payload, and the page that it repeats."""
    path = f"{tables_dir(spark)}/archives/{new_version_id()}"
    write_archives(read_columns(spark, root, "pages", "page_id bigint, url string, html string"), path)

    def page(column: str):
        return F.regexp_extract(column, r"urn:page:(-?\d+)", 1).try_cast("bigint")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))
