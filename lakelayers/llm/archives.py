"""Convert legacy ARC web archives to WARC, and read both formats."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, MapType, StringType, StructField, StructType

from lakelayers.llm.texts import stored

BREAK = "\r\n"
ARC_RECORD = StructType(
    [
        StructField("archive", StringType()),
        StructField("position", LongType()),
        StructField("header", MapType(StringType(), StringType())),
        StructField("http", StringType()),
        StructField("payload", BinaryType()),
    ]
)


def opened(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, unpacked if they are gzipped (in one member or many)."""
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def exactly(stream, length: int, where: str) -> bytes:
    found = stream.read(length)
    if len(found) < length:
        raise ValueError(f"{where} ends {length - len(found)} bytes before its declared length")
    return found


def http_parts(block: bytes) -> tuple[str, bytes]:
    """An HTTP response's head, blank line included, and its body; no head if it is none."""
    if not block.startswith(b"HTTP/"):
        return "", block
    ends = [(at, len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    at, size = min(ends, default=(len(block), 0))
    return block[: at + size].decode("latin-1"), block[at + size :]


def arc_records(content: bytes, archive: str) -> Iterator[tuple]:
    """The documents of an ARC file.

    A file opens with a version block, whose second line names the fields of
    the header lines that follow. Version 1 has five, version 2 ten. The last
    field is the length of what comes after the line. A URL may hold spaces, so
    fields are counted from the right.
    """
    stream, names = opened(content), []
    while line := stream.readline():
        position = stream.tell() - len(line)
        if not line.strip():
            continue
        where = f"{archive} at {position}"
        if line.startswith(b"filedesc://"):
            block = exactly(stream, int(line.rsplit(b" ", 1)[1]), where).decode("latin-1").splitlines()
            names = block[1].split(" ")
            continue
        values = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", len(names) - 1) if names else []
        if not names or len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"{where} has no valid header line")
        http, payload = http_parts(exactly(stream, int(values[-1]), where))
        yield archive, position, dict(zip(names, values, strict=True)), http, payload


def warc_records(content: bytes, archive: str) -> Iterator[tuple]:
    """The records of a WARC file, in the same form as those of an ARC file."""
    stream = opened(content)
    while line := stream.readline():
        position = stream.tell() - len(line)
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{archive} at {position} is not the start of a record")
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip()] = value.strip()
        block = exactly(stream, int(header["Content-Length"]), f"{archive} at {position}")
        yield (archive, position, header, *http_parts(block))


def read_archives(spark: SparkSession, folder: str, parse=arc_records) -> DataFrame:
    """All records of a folder's archives: place, header fields, HTTP head and payload.

    Each archive is read as a whole by one task and unpacked as a stream, so a
    task holds its packed bytes and some records.
    """

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, rows, size = to_arrow_schema(ARC_RECORD), [], 0
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                for record in parse(content.as_py(), path.as_py().rsplit("/", 1)[-1]):
                    rows.append(record)
                    size += len(record[-1])
                    if size > 4 << 20:
                        yield batch_of(pa, rows, schema)
                        rows, size = [], 0
        if rows:
            yield batch_of(pa, rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, ARC_RECORD)


def batch_of(pa, rows, schema):
    columns = list(zip(*rows, strict=True))
    columns[2] = [list(header.items()) for header in columns[2]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def http_field(name: str) -> Column:
    """A field of the HTTP head; empty if it is missing."""
    return F.regexp_extract("http", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def to_warc(records: DataFrame, rank: list[Column], least_bytes: int = 100) -> DataFrame:
    """ARC records with the header of an equivalent WARC record.

    ``record_id`` is made from the record's place, the date from the archive
    date, the digest (SHA-256) from the payload. Of equal payloads of at least
    ``least_bytes`` bytes, the first by ``rank`` is kept whole; the others
    become revisits, which name it and hold only their HTTP head.

    Only digests and ids are grouped, and the grouping is partial before it is
    shuffled, so a payload with very many copies is no burden.
    """
    name = F.md5(F.concat_ws(" ", "archive", "position"))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    told = records.withColumns(
        {
            "record_id": F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")),
            "digest": F.sha2("payload", 256),
            "rank": F.struct(*rank, F.col("archive"), F.col("position")),
        }
    )
    large = told.where(F.octet_length("payload") >= least_bytes)
    copies = large.groupBy("digest").agg(F.min_by("record_id", "rank").alias("original"), F.count("*").alias("copies"))
    copies = stored(copies.where("copies > 1").select("digest", "original"))
    joined = told.join(copies, "digest", "left")
    revisit = (F.octet_length("payload") >= least_bytes) & (F.col("original") != F.col("record_id"))
    return joined.withColumn("refers_to", F.when(revisit, F.col("original"))).drop("original", "rank")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the records of :func:`to_warc` as gzipped WARC files.

    A WARC record ends with two line breaks. They serve as the text writer's
    line separator, so every record is one line to it.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.length("http") > 0
    head = F.encode("http", "ISO-8859-1")
    block = F.when(revisit, head).otherwise(F.concat(head, F.coalesce("payload", F.lit(b""))))
    date = F.date_format(F.to_timestamp(F.col("header")["Archive-date"], "yyyyMMddHHmmss"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("header")["URL"]),
        ("WARC-IP-Address", F.col("header")["IP-address"]),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("header")["Content-type"])),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    lines = F.concat_ws(BREAK, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    whole = F.concat(F.encode(F.concat(lines, F.lit(BREAK * 2)), "UTF-8"), "block").cast("string")
    made = records.withColumn("block", block).select(whole.alias("value"))
    made.write.option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


def resolved(records: DataFrame) -> DataFrame:
    """WARC records without payloads: ``type``, ``record_id``, ``http``, and size and digest of the full payload.

    A revisit gets both from the record it refers to, whose HTTP head comes
    along as ``original_http``.
    """
    told = stored(
        records.select(
            F.col("header")["WARC-Type"].alias("type"),
            F.col("header")["WARC-Record-ID"].alias("record_id"),
            F.col("header")["WARC-Refers-To"].alias("refers_to"),
            "http",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    whole = told.where("type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("http").alias("original_http"), "payload_bytes", "payload_digest"
    )
    again = told.where("type = 'revisit'").drop("payload_bytes", "payload_digest").join(whole, "refers_to", "left")
    own = told.where("type != 'revisit'").withColumn("original_http", F.lit(None).cast("string"))
    return own.unionByName(again)
