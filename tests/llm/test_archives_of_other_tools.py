"""WARC archives as crawlers write them: plain, packed as a whole or by record."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from pitchside.llm import warc
from pitchside.llm.session import prepare

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def _sha1(data):
    return hashlib.sha1(data).digest()


def _record(block, **fields):
    lines = [b"WARC/1.0", *[f"{k.replace('_', '-')}: {v}".encode() for k, v in fields.items()], f"content-length: {len(block)}".encode()]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def records():
    """Made up for the test, with field names in any case and digests in several forms."""
    page = "<p>é</p>\r\n\r\nWARC/1.0\r\n".encode()
    http = "application/http; msgtype=response"
    return [
        _record(b"software: x\r\n", WARC_Type="warcinfo", WARC_Record_ID="<info>", Content_Type="application/warc-fields"),
        _record(HTTP + page, warc_type="response", WARC_RECORD_ID="<page>", Content_Type=http,
                WARC_Target_URI="http://a.example/\r\n  long", WARC_Payload_Digest="sha1:" + base64.b32encode(_sha1(page)).decode()),
        _record(HTTP, WARC_Type="revisit", WARC_Record_ID="<again>", WARC_Refers_To="<page>", Content_Type=http,
                WARC_Payload_Digest="SHA1:" + _sha1(page).hex()),
        _record(HTTP.replace(b"\r\n\r\n", b"\r\nTransfer-Encoding: chunked\r\n\r\n") + b"1\r\na\r\n0\r\n\r\n", WARC_Type="response",
                WARC_Record_ID="<chunks>", Content_Type=http, WARC_Payload_Digest="sha1:" + base64.b32encode(_sha1(b"a")).decode()),
        _record(b"", WARC_Type="resource", WARC_Record_ID="<empty>", WARC_Payload_Digest="md5:00"),
    ], page


def test_archives_of_other_tools_are_read(spark, tmp_path, records):
    prepare(spark)
    parts, page = records
    (tmp_path / "deep").mkdir()
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "deep" / "by-record.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(parts)))
    (tmp_path / "notes.txt").write_text("no archive")
    (tmp_path / f"{warc.OWN}lost.warc").write_bytes(b"left by a task that was lost")
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert len(rows) == 15 and len(set(map(repr, rows))) == 5
    found = {r.record_id: r for r in rows}
    assert bytes(found["<page>"].payload) == page and found["<page>"].payload_bytes == len(page)
    assert found["<page>"].target_uri == "http://a.example/ long"
    assert found["<again>"].payload_digest == found["<page>"].payload_digest == base64.b32encode(_sha1(page)).decode()
    assert (found["<again>"].refers_to, found["<again>"].payload, found["<again>"].payload_bytes) == ("<page>", None, None)
    assert bytes(found["<chunks>"].payload) == b"1\r\na\r\n0\r\n\r\n" and found["<empty>"].payload_bytes == 0
    one = warc.read_archives(spark, str(tmp_path / "whole.warc.gz"), payload=False).where("record_type = 'response'")
    assert {(r.record_id, r.payload) for r in one.collect()} == {("<page>", None), ("<chunks>", None)}


@pytest.mark.parametrize("damage", [lambda d: d.replace(b"<p>", b"<q>"), lambda d: d[:-20], lambda d: b"x" + d])
def test_damage_is_noticed(spark, tmp_path, records, damage):
    prepare(spark)
    (tmp_path / "damaged.warc").write_bytes(damage(records[0][1]))  # damaged on purpose
    with pytest.raises(PythonException):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_written_archives_are_standard(spark, tmp_path):
    prepare(spark)
    warc.write_pages(spark.createDataFrame([(1, "u", "same"), (2, "v", "same")], "page_id long, url string, html string"), str(tmp_path))
    told = b"".join(file.read_bytes() for file in tmp_path.glob("*.warc"))
    assert told.count(b"WARC-Profile: " + warc.SAME_PAYLOAD.encode()) == 1
    assert told.count(b"WARC-Payload-Digest: sha1:" + base64.b32encode(_sha1(b"same"))) == 2
    for file in tmp_path.glob("*.warc"):
        file.unlink()
    with pytest.raises(Exception, match="archives are missing"):
        warc.read_archives(spark, str(tmp_path)).collect()
