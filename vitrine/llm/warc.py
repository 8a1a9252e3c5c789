"""Web archives without repeated payloads: each payload is stored once, later records refer to it.

Writing. Only headers (id, payload digest and length) are compared: per digest,
the record that answers for it is the one with the largest id. Every other record of that payload is
written as a ``revisit``, which has headers of its own but no payload. Archives are
plain WARC files, gzipped as a whole, and are written by Spark's text writer, whose line
separator is the pair of line breaks that ends a record.

Reading. Archives are parsed by the lengths in their headers; revisits are then joined to the
responses that they name.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import byte_values

MIN_PAYLOAD = 1000
# Records per archive file; a reader holds the packed bytes of one file at a time.
ARCHIVE_RECORDS = 5000
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 20


def headers_of(pages: DataFrame, page_id: str, url: str, payload: str) -> DataFrame:
    """Rows (page_id, url, payload, digest, size): the digest is the SHA-1 of the UTF-8 payload, null payloads are empty."""
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    raw = body.cast("binary")
    return pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\r\n]+", " ").alias("url"),
        body.alias("payload"),
        F.sha1(raw).alias("digest"),
        F.octet_length(raw).cast("long").alias("size"),
    )


def answering(headers: DataFrame, min_payload: int) -> DataFrame:
    """Rows (digest, answer): for each payload that several records share, the largest id among them."""
    large = headers.where(F.col("size") >= min_payload)
    return large.groupBy("digest").agg(F.max("page_id").alias("answer"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def _record(revisit: Column) -> Column:
    """One WARC record without the line breaks after it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri(F.col("page_id"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
    )
    fresh = F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", uri(F.col("answer"))), line("Content-Length", F.lit("0")))
    return F.concat(
        head,
        F.when(revisit, F.concat(fresh, F.lit("\r\n"))).otherwise(
            F.concat(line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"), F.col("payload"))
        ),
    )


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html", min_payload: int = MIN_PAYLOAD
) -> None:
    """Writes one record per row of ``pages`` to gzipped archives in the new folder ``path``.

    Of the records with equal payloads of at least ``min_payload`` bytes, the one with the largest id is a response and
    the others revisit it; smaller payloads are always responses. Repeated rows of the answering id are all responses,
    and so are rows without an id unless the payload has an id elsewhere. No rows give an empty folder.
    """
    full = headers_of(pages, page_id, url, payload)
    joined = full.join(answering(full.drop("payload", "url"), min_payload), "digest", "left")
    revisit = F.col("answer").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("answer"))
    writer = joined.select(_record(revisit).alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def unpacked(data: bytes) -> Iterator[bytes]:
    """The content of gzipped data in pieces."""
    view = memoryview(data)
    while view.nbytes:
        stream = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while view.nbytes and not stream.eof:
            yield stream.decompress(view[:PIECE])
            rest = len(stream.unused_data)
            view = view[min(PIECE, view.nbytes) - rest :]


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of each record of an archive."""
    held = bytearray()

    def need(test) -> bool:
        while not test():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    end = END.encode()
    while need(lambda: end in held):
        at = held.index(end)
        head = dict(line.split(": ", 1) for line in held[:at].decode().split("\r\n")[1:])
        head = {name.lower(): value for name, value in head.items()}
        start = at + len(end)
        stop = start + int(head["content-length"])
        if not need(lambda: len(held) >= stop + len(end)):
            raise ValueError("an archive ends inside a record")
        yield head, bytes(held[start:stop])
        del held[: stop + len(end)]


READ = "page_id long, url string, record_type string, digest string, refers_to long, size long, intact boolean"


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of the archives in ``path``: headers, the size of what is stored, and whether it has the digest promised.

    With ``payloads``, also the stored payload as text; revisits have none.
    """
    schema = READ + ", payload string" * payloads

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda uri: int(x) if uri and (x := uri[len("<urn:page:") : -1]) else None
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for data in byte_values(batch.column(0)):
                rows, held = [], 0
                for head, payload in records(unpacked(data)):
                    kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
                    intact = kind == "revisit" or hashlib.sha1(payload).hexdigest() == digest
                    row = (number(head["warc-record-id"]), head["warc-target-uri"], kind, digest, number(head.get("warc-refers-to")), len(payload), intact)
                    rows.append((*row, payload.decode() if kind == "response" else None) if payloads else row)
                    held += len(payload) * payloads
                    if len(rows) >= 10_000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], to_arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], to_arrow)

    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    to_arrow = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, schema)


def resolved(records_read: DataFrame) -> DataFrame:
    """The records with ``payload_bytes``, the size of the full payload: a revisit has that of the response it names."""
    answers = records_read.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "digest")
    answers = answers.agg(F.max("size").alias("full_size"))
    return records_read.join(answers, ["refers_to", "digest"], "left").withColumn("payload_bytes", F.coalesce("full_size", "size")).drop("full_size")
