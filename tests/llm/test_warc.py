"""Archives give back every page, and broken ones are refused."""

import hashlib
import io

import pytest
import zstandard

from tallyline.llm.warc import archive_parts, parse_record, read_archive, read_archives, record_bytes, write_archives

DATE = "2026-01-01T00:00:00Z"
PAGES = "page_id long, url string, html string"


def test_pages_round_trip(spark):
    long = "<html>" + "wörd " * 50_000
    rows = [(3, "http://a", long), (1, "http://b\r\nX: y", long), (2, None, long), (4, "u", None), (5, "u", "short"),
            (6, "u", "short"), (None, "u", long), (7, "u", "x" * 99), (8, "u", "x" * 99), (9, "u", "x" * 100), (10, "u", "x" * 100)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    got = {r.page_id: r for r in read_archives(write_archives(pages)).collect()}
    assert len(got) == len(rows)
    revisits = {3: 1, 2: 1, 10: 9}
    for page_id, _, html in rows:
        data = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", revisits[page_id]) if page_id in revisits else ("response", None))
        assert page_id in revisits or bytes(row.payload) == data


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], PAGES))).count() == 0


@pytest.mark.parametrize("kind", ["trained", "compressed", "none"])
def test_archives_of_other_writers(kind):
    """Dictionaries may be trained ones, compressed in their frame, or left out."""
    payloads = [f"<html><body>page {n} of the made-up site, {n * n}</body></html>".encode() * 3 for n in range(3_000)]
    records = [record_bytes(n, "u", p, hashlib.sha256(p).hexdigest(), None, DATE) for n, p in enumerate(payloads)]
    trained = None if kind == "none" else zstandard.train_dictionary(4_096, records)
    content = trained.as_bytes() if trained else b""
    if kind == "compressed":
        content = zstandard.ZstdCompressor().compress(content)
    packer = zstandard.ZstdCompressor(dict_data=trained)
    head = (0x184D2A5D).to_bytes(4, "little") + len(content).to_bytes(4, "little") + content if content else b""
    whole = head + b"".join(map(packer.compress, records))
    assert [block for _, block in read_archive(io.BytesIO(whole))] == payloads


def test_broken_archives_are_refused():
    record = record_bytes(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, DATE)
    whole = b"".join(archive_parts(iter([record, record]), [b"payload"]))
    assert [block for _, block in read_archive(io.BytesIO(whole))] == [b"payload", b"payload"]
    with pytest.raises(ValueError):
        list(read_archive(io.BytesIO(whole[:-5])))
    with pytest.raises(ValueError):
        list(read_archive(io.BytesIO(whole[8:])))
    for broken in (record[1:], record.replace(b"Content-Length: 7", b"Content-Length: 8"), record.replace(b"WARC-Type", b"Kind"),
                   record.replace(b"WARC-Date", b"Day")):
        with pytest.raises(ValueError):
            parse_record(broken)
