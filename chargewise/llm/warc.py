"""Web archives written with an index, and read back through it.

Each task writes one archive whose records are separate gzip members, and
returns an index row per record: archive, offset, length, URL and payload
digest. Readers choose records from the index; the chosen byte ranges are
sorted, neighbours are joined, and each joined range is read at once. An archive
of a failed task has no index rows, so it is never read.

Archives are opened by URI through Arrow's file systems, so their folder must be
in a store that all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .tables import read_table, stored

REVISIT_BYTES = 1000
GAP, RANGE = 64 << 10, 8 << 20
TASK_BYTES = 128 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page: dict) -> bytes:
    """One WARC record with an HTTP response; a revisit has the response's header only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
            "\r\n\r\n").encode()
    block = http if page["record_type"] == "revisit" else http + page["payload"].encode()
    headers = [("WARC-Type", page["record_type"]), ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"),
               ("WARC-Payload-Digest", f"sha1:{page['payload_digest']}"),
               ("Content-Type", "application/http; msgtype=response")]
    if page["url"] is not None:
        headers.append(("WARC-Target-URI", quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")))
    if page["record_type"] == "revisit":
        headers += [("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"), ("WARC-Profile", PROFILE)]
    headers.append(("Content-Length", str(len(block))))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers of a record, the length its response states, and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return headers | {"stated_bytes": int(stated["Content-Length"]), "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) and return the index.

    Of pages with equal payloads of 1000 bytes or more, the one with the largest
    ``page_id`` is a response and the others revisit it; rows that share that id
    are all responses. A null payload is empty, and a null URL is left out.
    """
    pages = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
             .withColumn("payload_digest", F.sha1(F.col("payload").cast("binary"))))
    repeated = (pages.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
                .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1")
                .select(F.col("payload_digest").alias("_digest"), "refers_to"))
    revisits = F.coalesce(F.col("refers_to") != F.coalesce("page_id", F.col("refers_to") - 1), F.lit(False))
    pages = (pages.join(repeated, F.col("payload_digest") == F.col("_digest"), "left").drop("_digest")
             .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
             .withColumn("refers_to", F.when(revisits, F.col("refers_to"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, offset, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    system, path = FileSystem.from_uri(archive)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                data = gzip.compress(record_bytes(page), 4, mtime=0)
                out.write(data)
                rows.append((archive, offset, len(data), page["url"], page["payload_digest"], page["page_id"]))
                offset += len(data)
            if rows:
                names = ("archive", "offset", "length", "url", "digest", "page_id")
                columns = dict(zip(names, map(list, zip(*rows))))
                yield pa.RecordBatch.from_pydict(columns | {"url": pa.array(columns["url"], pa.string()),
                                                            "page_id": batch["page_id"]})
        if out is not None:
            out.close()

    kind = pages.schema["page_id"].dataType.simpleString()
    return stored(pages.mapInArrow(write, f"archive string, offset long, length long, url string, digest string, "
                                          f"page_id {kind}"))


def joined_ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group sorted (archive, offset, length) rows whose gaps are small into ranges of bounded size."""
    archive, group = None, []
    for name, offset, length in rows:
        if group and (name != archive or offset > sum(group[-1]) + GAP or offset + length > group[0][0] + RANGE):
            yield archive, group
            group = []
        archive = name
        group.append((offset, length))
    if group:
        yield archive, group


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the given index rows name.

    Stretches of the archives are dealt to tasks by their size: about ``TASK_BYTES`` each,
    or less where that would leave cores idle.
    ``payload_bytes`` and ``payload_digest`` come from the payload itself, for
    revisits from the record's headers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("archive", "offset", "length"))))
        opened, source = None, None
        for archive, group in joined_ranges(rows):
            if archive != opened:
                system, path = FileSystem.from_uri(archive)
                opened, source = archive, system.open_input_file(path)
            start = group[0][0]
            data = source.read_at(sum(group[-1]) - start, start)
            found = []
            for offset, length in group:
                record = parse_record(gzip.decompress(data[offset - start:offset - start + length]))
                revisit = record["WARC-Type"] == "revisit"
                payload = record["payload"]
                found.append({
                    "page_id": record["WARC-Record-ID"][10:-1],
                    "payload_bytes": record["stated_bytes"] if revisit else len(payload),
                    "payload_digest": (record["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                                       else hashlib.sha1(payload).hexdigest()),
                    "record_type": record["WARC-Type"],
                    "refers_to": record["WARC-Refers-To"][10:-1] if revisit else None,
                    "url": record.get("WARC-Target-URI"), "payload": None if revisit else payload.decode()})
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                        ("payload", pa.string())])
    kind = index.schema["page_id"].dataType
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-total // TASK_BYTES), index.sparkSession.sparkContext.defaultParallelism)
    stretch = max(min(RANGE, total // (4 * tasks)), GAP)
    found = (index.select("archive", "offset", "length").repartition(tasks, "archive", F.floor(F.col("offset") / stretch))
             .sortWithinPartitions("archive", "offset")
             .mapInArrow(read, "page_id string, payload_bytes long, payload_digest string, record_type string, "
                               "refers_to string, url string, payload string"))
    return (found.withColumn("page_id", F.expr(f"try_cast(page_id AS {kind.simpleString()})"))
            .withColumn("refers_to", F.col("refers_to").cast(kind)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, then report every record as read back from the archives."""
    index = write_archives(read_table(spark, data_dir, "pages"), fresh_dir(spark, "warc"))
    return read_records(index).drop("url", "payload")
