"""Web pages to WARC archives and back.

Pages become HTTP responses with chunked transfer framing. A page whose
payload another page already has becomes a ``revisit`` record that points
to it. Long records are cut into segments; the reader brings a record's
segments together by the identifier of the first one, puts them in order,
checks the total length and undoes the chunked framing.

Archives are written by Spark's text writer, whose line separator is the
end of a WARC record, and compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgtally.llm.tables import stored
from msgtally.session import new_workspace, ship_package

RECORD_END = "\r\n\r\n"
#: Bytes of a record's block that stay in one segment.
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
#: With ``SEGMENT_BYTES``, bounds the size of an archive file.
RECORDS_PER_FILE = 10_000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Payload of a body in chunked framing; chunk extensions and trailers are ignored."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        if len(out[-1]) != size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("chunk is shorter than its size says")
        at = line + 4 + size


def _record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first_id: int | None) -> Iterator[bytes]:
    """The records of one page, without their ends; ``first_id``: the page it revisits."""
    # The part after # tells repeated rows of one page apart.
    own = f"<urn:page:{page_id}#{os.urandom(8).hex()}>"
    fields = {"WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": own,
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    if first_id is not None:
        yield _record(fields | {"WARC-Refers-To": f"<urn:page:{first_id}>", "WARC-Profile": _PROFILE},
                      _HTTP.replace(b"Transfer-Encoding: chunked\r\n", b""))
        return
    block = _HTTP + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record(fields, block)
        return
    starts = range(0, len(block), SEGMENT_BYTES)
    for number, start in enumerate(starts, 1):
        total = len(block) if number == len(starts) else None
        more = {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}-{number}>", "WARC-Date": fields["WARC-Date"],
                      "WARC-Segment-Origin-ID": own}
        yield _record(fields | more, block[start:start + SEGMENT_BYTES])


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write every page to gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the
    one with the smallest id is a response and the others revisit it. Null
    html is an empty payload. Pages without an id revisit those with one;
    among themselves they are all responses.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    firsts = stored(rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                    .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                    .where("n > 1 and first_id is not null").select(F.col("digest").alias("shared"), "first_id"), "warc")
    first_id = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = (rows.join(firsts, rows.digest == firsts.shared, "left")
               .select("id", "url", "payload", first_id.alias("first_id"))
               .mapInArrow(_write, "record binary"))
    (records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            records = [r for i, url, payload, first in zip(*(c.to_pylist() for c in part.columns))
                       for r in page_records(i, url, payload, first)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a gzipped archive."""
    stream = gzip.open(io.BytesIO(archive))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record must start with its WARC version")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError("a record is longer or shorter than its header says")
        yield fields, block


_FOUND = ("page_id long, record_type string, refers_to long, payload binary, payload_digest string, "
          "origin string, number int, total long")


def _page_of(uri: str | None) -> int | None:
    name = uri.removeprefix("<urn:page:").rstrip(">").partition("#")[0] if uri else "None"
    return None if name == "None" else int(name)


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _read(segmented: bool):
    """Records that are whole (with their payload), or segments (with their block)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary()), ("payload_digest", pa.string()), ("origin", pa.string()),
                            ("number", pa.int32()), ("total", pa.int64())])
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for fields, block in records_of(archive.as_py()):
                    number = fields.get("WARC-Segment-Number")
                    if (number is not None) != segmented:
                        continue
                    kind = fields["WARC-Type"]
                    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
                    data = block if segmented else None if kind == "revisit" else _payload(block)
                    if kind == "response" and not segmented and payload_digest(data) != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not have its digest")
                    rows.append((_page_of(fields["WARC-Record-ID"]), kind, _page_of(fields.get("WARC-Refers-To")), data, digest,
                                 fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), int(number or 0),
                                 int(t) if (t := fields.get("WARC-Segment-Total-Length")) else None))
                    size += len(block)
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            parts = row["parts"]
            block = b"".join(p["payload"] for p in parts)
            if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != parts[-1]["total"]:
                raise ValueError(f"segments of {row['origin']} do not add up to the record's length")
            payload = _payload(block)
            digest = payload_digest(payload)
            if digest != parts[0]["payload_digest"]:
                raise ValueError(f"payload of {row['origin']} does not have its digest")
            yield pa.RecordBatch.from_arrays(
                [pa.array([_page_of(row["origin"])], pa.int64()), pa.array(["response"]), pa.array([None], pa.int64()),
                 pa.array([payload], pa.binary()), pa.array([digest])],
                names=["page_id", "record_type", "refers_to", "payload", "payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per page record: page_id, record_type, refers_to, payload, payload_digest.

    Segments are joined to whole records first. A revisit has no payload of
    its own. Damaged archives (missing segments, wrong lengths or digests)
    stop the job with the record's identifier.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").load(path).select("content")
    columns = ["page_id", "record_type", "refers_to", "payload", "payload_digest"]
    whole = archives.mapInArrow(_read(False), _FOUND).select(*columns)
    parts = (archives.mapInArrow(_read(True), _FOUND).groupBy("origin")
             .agg(F.sort_array(F.collect_list(F.struct("number", "total", "payload_digest", "payload"))).alias("parts")))
    return whole.unionByName(parts.mapInArrow(
        _reassembled, "page_id long, record_type string, refers_to long, payload binary, payload_digest string"))


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in the shared folder, read the archives, and describe each page's record.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to;
    sizes of revisits come from the records they refer to.
    """
    spark = pages.sparkSession
    path = new_workspace(spark, "warc")
    write_archives(pages, path, min_revisit_bytes)
    if spark.read.format("binaryFile").load(path).select("path").isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, "
                                         "record_type string, refers_to long")
    found = stored(read_archives(spark, path)
                   .select("page_id", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest",
                           "record_type", "refers_to"), "warc")
    sizes = (found.where("record_type = 'response'").groupBy(F.col("page_id").alias("response_id"),
                                                             F.col("payload_digest").alias("response_digest"))
             .agg(F.max("payload_bytes").alias("response_bytes")))
    same = (found.refers_to == sizes.response_id) & (found.payload_digest == sizes.response_digest)
    return found.join(sizes, same, "left").select(
        "page_id", F.coalesce("payload_bytes", "response_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to")
