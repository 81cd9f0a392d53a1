"""Web pages in WARC archives, compressed record by record with a dictionary that each archive brings along.

Records of web pages are short and much alike, so single ones compress badly, but only single ones can be read
alone. A dictionary built from an archive's own records makes up for that. It stands in a skippable frame at the
archive's beginning, where tools for compressed WARC files look for it.

Spark writes the archives itself, as rows of a text file: that keeps the writing safe from lost tasks, and works
in every folder that Spark can write to. The line break behind each row lies in a skippable frame of its own.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbooks.llm.texts import slices

#: Size of a dictionary, and of the records that it is built from: an archive's first ones, taken whole.
DICTIONARY_BYTES, SAMPLE_BYTES = 1 << 16, 1 << 22
#: Parts that the copies of one page are dealt to.
SHARES = 64

#: First numbers of skippable Zstandard frames: with a dictionary for WARC files, and with anything else.
DICTIONARY_FRAME, OTHER_FRAME = 0x184D2A5D, 0x184D2A50
SKIPPABLE = range(OTHER_FRAME, OTHER_FRAME + 16)
#: Announces the line break that follows each row.
BREAK = struct.pack("<II", OTHER_FRAME, 1)

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
#: Begins the id of every record; the page's own id follows.
PAGE = "urn:x-page:"

FOUND = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def digest_text(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record: the page as a response, or with `refers_to` only its HTTP header, as a revisit of that page."""
    name = lambda x: f"<{PAGE}{'' if x is None else x}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or name(page_id)[1:-1], safe=PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({} if refers_to is None else {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of an archive: the dictionary, unless there are too few records to build one, then each record."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=1024, d=8)
        data = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
    except zstandard.ZstdError:  # says that the records are too few or too short
        pass
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for part in (first, records):
        for r in part:
            yield compressor.compress(r)


def expanded(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each from a frame of its own."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        kind = int.from_bytes(archive[at : at + 4], "little")
        if kind in SKIPPABLE:
            size = int.from_bytes(archive[at + 4 : at + 8], "little")
            if kind == DICTIONARY_FRAME:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        frame, parts, step = reader.decompressobj(), [], 1 << 11
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(archive[at : at + step]))
            at, step = at + step, step * 2
        at = min(at, len(archive)) - len(frame.unused_data)
        yield b"".join(parts)


def parsed(data: bytes) -> tuple:
    """The columns of `read_archives` from one record; raises ValueError where a payload doesn't fit its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    name = lambda field: fields[field][1 + len(PAGE) : -1] if field in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or digest_text(hashlib.sha1(payload).hexdigest()) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't hold the payload that it names")
    return name("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], name("WARC-Refers-To"), size, digest, None if revisit else payload


def _with_first(pages: DataFrame) -> DataFrame:
    """Each page with refers_to: the greatest page_id with the same payload, or null for that page itself."""
    keyed = pages.withColumn("sha1", F.sha1("payload")).withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(SHARES)))
    shares = keyed.groupBy("sha1", "share").agg(F.max("page_id").alias("greatest"), F.count("*").alias("n"))
    copied = shares.groupBy("sha1").agg(F.max("greatest").alias("greatest"), F.sum("n").alias("n"), F.collect_list("share").alias("held"))
    # One row for each share that has copies, so that those of one page meet in many tasks.
    copied = copied.where("n > 1").select("sha1", F.explode("held").alias("share"), "greatest")
    return keyed.join(copied, ["sha1", "share"], "left").withColumn("refers_to", F.when(F.col("greatest") != F.col("page_id"), F.col("greatest")))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page into compressed WARC archives in the new folder `path`, one for each task.

    pages: page_id, url, html; null html counts as empty, other columns are left out. Of pages with the same html
    the one with the greatest page_id becomes a response and all others revisit it; rows alike in both, and rows
    without a page_id, are responses each. `date` is the time of capture of all records. A page of any length is one record.
    An empty table gives a folder without records.
    """
    rows = _with_first(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in slices(batches, "payload"):
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "sha1", "refers_to"))
            for page_id, url, payload, sha1, refers_to in zip(*columns, strict=True):
                yield record(page_id, url, payload.encode(), digest_text(sha1), refers_to, date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for frame in compressed(records(batches)):
            held.append(frame + BREAK)
            size += len(frame)
            if size > SAMPLE_BYTES:
                yield _as_text(held)
                held, size = [], 0
        if held:
            yield _as_text(held)

    frames = rows.select("page_id", "url", "payload", "sha1", "refers_to").mapInArrow(run, "value string")
    frames.write.option("lineSep", "\n").text(path)
    _name_archives(pages.sparkSession, path)


def _as_text(values: list[bytes]) -> pa.RecordBatch:
    """Bytes in a column of type string, which is what Spark's text files take; they are written as they are."""
    data = pa.array(values, pa.binary())
    return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.string(), len(data), data.buffers())], names=["value"])


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the files that were just written the ending of compressed WARC archives."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(".txt") + ".warc.zst"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in `path`: page_id and refers_to (as text), url, record_type, payload_bytes, payload_digest, payload.

    Size and digest are those of the whole page, also for revisits, which hold no payload. Each payload is checked
    against its digest. An archive is read in one piece by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for data in expanded(archive.as_py()):
                    held.append(parsed(data))
                    size += len(data)
                    if size > SAMPLE_BYTES:
                        yield _as_columns(held)
                        held, size = [], 0
                if held:
                    yield _as_columns(held)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path).select("content").mapInArrow(run, FOUND)


def _as_columns(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
