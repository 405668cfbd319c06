"""Web archives compressed with Zstandard: writing with revisit records, and reading.

An archive starts with a skippable frame that holds the compression dictionary.
Then comes one frame for each record, so a record can be read alone. A payload that
an earlier response already holds is written as a revisit of that response.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.storage import open_file, staged, write_new_file
from tallyline.session import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
LEAST_REVISITED = 100
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10
READ_BYTES = 128 << 10
VERSION = b"WARC/1.1"
VERSIONS = (b"WARC/1.0", VERSION)
REQUIRED = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
END = b"\r\n\r\n"


def record_id(page_id) -> str:
    """A fixed name for a page's record; a revisit finds its response by it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record_bytes(page_id, url: str, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record: version line, named fields, blank line, content block, two line ends.

    ``date`` is when the page was stored, as ISO-8601 text in UTC.
    """
    revisit = refers_to is not None
    block = b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": "" if page_id is None else page_id,
        "Payload-Length": len(payload),
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to,
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + END


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Named fields and content block; raises ValueError on a malformed record."""
    head, blank, rest = data.partition(END)
    lines = head.split(b"\r\n")
    if lines[0] not in VERSIONS or not blank:
        raise ValueError("not a WARC record")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"malformed header line: {line[:80]!r}")
        fields[name] = value.strip()
    if missing := REQUIRED - fields.keys():
        raise ValueError(f"missing header: {sorted(missing)}")
    length = int(fields["Content-Length"])
    if len(rest) != length + len(END) or rest[length:] != END:
        raise ValueError(f"content length {length} does not fit the record")
    return fields, rest[:length]


def dictionary_of(samples: list[bytes]) -> bytes:
    """Common beginnings of the first payloads, as raw content for the compressor."""
    return b"".join(s[:4096] for s in samples)[:DICTIONARY_BYTES]


def archive_parts(records: Iterator[tuple[bytes, bytes]], samples: list[bytes]) -> Iterator[bytes]:
    """The dictionary's skippable frame, then one frame for each record."""
    content = dictionary_of(samples)
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    packer = zstandard.ZstdCompressor(level=3, dict_data=raw_dictionary(content), write_checksum=True)
    for record in records:
        yield packer.compress(record)


def raw_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT) if content else None


def stored_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    """A dictionary as archives hold it: trained or raw content, plain or in a frame of its own."""
    if content[:4] == FRAME_MAGIC.to_bytes(4, "little"):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_AUTO) if content else None


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records one by one, holding no more than one of them. An archive may do without a dictionary."""
    data = file.read(8)
    magic, size = struct.unpack("<II", data) if len(data) == 8 else (0, 0)
    content = b""
    if magic == DICTIONARY_MAGIC:
        content, data = file.read(size), b""
        if len(content) != size:
            raise ValueError("the dictionary frame is cut short")
    elif magic != FRAME_MAGIC:
        raise ValueError("the archive starts with neither a dictionary nor a record")
    unpacker = zstandard.ZstdDecompressor(dict_data=stored_dictionary(content))
    while data or (data := file.read(READ_BYTES)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(READ_BYTES)):
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield parse_record(b"".join(parts))


@dataclass(frozen=True)
class Archives:
    """Written archives: their folder and a table of file names with record counts."""

    folder: str
    files: DataFrame


def write_archives(pages: DataFrame) -> Archives:
    """Write one record for each row of ``pages`` (page_id, url, html).

    Of records with equal payloads of at least 100 bytes, the one with the smallest
    page_id is the response and the others revisit it. A null html is an empty
    payload. Null page ids are never referred to, and each of their records is a
    response. Of repeated rows with one page_id, all are responses or all revisit
    another page. An empty table gives no archive. Other columns are not read.
    """
    folder = fresh_dir(pages.sparkSession, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = F.col("page_id").cast("long").alias("page_id")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = (pages.select(page, payload.alias("payload"))
               .filter(F.col("page_id").isNotNull() & (F.length("payload") >= LEAST_REVISITED))
               .select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    revisits = (digests.join(first, "digest").filter("page_id > first_id")
                .groupBy("page_id").agg(F.min("first_id").alias("first_id")))
    rows = pages.select(page, "url", "html").join(revisits, "page_id", "left").select("page_id", "url", "html", "first_id")

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += len(row[2] or "")
            if size > SAMPLE_BYTES:
                break
        if not held:
            return
        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for source in (held, rows):
                for page_id, url, html, refers_to in source:
                    data = (html or "").encode()
                    count += 1
                    yield record_bytes(page_id, url, data, hashlib.sha256(data).hexdigest(), refers_to, date)

        samples = [(html or "").encode() for _, _, html, _ in held[:64]]
        yield write_new_file(folder, ".warc.zst", archive_parts(records(), samples)), count

    return Archives(folder, staged(map_rows(rows, write, "file string, records long"), "archive-files"))


def read_archives(archives: Archives) -> DataFrame:
    """Every record of the archives, with its headers checked.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``;
    a revisit has no payload of its own. A response whose payload does not fit its
    digest, or an archive with fewer records than were written, is an error.
    """
    folder = archives.folder

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, expected in rows:
            found = 0
            with open_file(folder, name) as file:
                for fields, block in read_archive(file):
                    found += 1
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and hashlib.sha256(block).hexdigest() != digest:
                        raise ValueError(f"{name}: a payload does not fit its digest")
                    number = lambda k: int(fields[k]) if fields.get(k) else None
                    yield (number("Page-ID"), fields["WARC-Target-URI"], kind, number("Refers-To-Page-ID"),
                           int(fields["Payload-Length"]), digest, block if kind == "response" else None)
            if found != expected:
                raise ValueError(f"{name}: {found} records, {expected} were written")

    count = max(1, archives.files.count())
    dealt = archives.files.withColumn("k", F.row_number().over(Window.orderBy("file")).cast("int"))
    dealt = dealt.repartitionById(count, F.col("k") % count).select("file", "records")
    return map_rows(dealt, read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                 "payload_digest string, payload binary")
