import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from mendspark.llm import web_archive
from mendspark.session import new_run_dir

PAGES = "page_id long, url string, html string, payload string"


def round_trip(spark, pages, **options):
    records = web_archive.as_records(spark.createDataFrame(pages, PAGES).repartition(3))
    return web_archive.read_archives(web_archive.write_archives(records, new_run_dir(spark, "test"), **options)).collect()


def test_round_trip_with_revisits(spark):
    long, other = "<p>Same text, é漢</p>\r\n\r\n" * 9, "<p>Other text</p>" * 9
    pages = [(5, "http://a/5", long, ""), (3, "http://a/3", long, ""), (9, "http://a/ü \r\nX: y", long, ""), (1, "http://a/1", "short", ""),
             (2, None, "short", None), (4, "http://a/4", other, ""), (6, "http://a/6", None, ""), (7, "http://a/7", "", "")]
    for size in (1, 1 << 20):  # one record per archive, and all of a task in one
        rows = {r.page_id: r for r in round_trip(spark, pages, archive_bytes=size)}
        assert len(rows) == len(pages)
        for page_id, _, html, _ in pages:
            payload, row = (html or "").encode(), rows[page_id]
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            first = 3 if html == long and page_id != 3 else None
            assert (row.record_type, row.refers_to) == ("revisit" if first else "response", first)
            assert row.payload == (None if first else payload)


def test_odd_pages(spark):
    page = (1, "http://a", "x" * 200, "")
    rows = round_trip(spark, [page, page, (None, None, "x" * 200, None), (None, None, None, None)])
    assert sorted((r.page_id or 0, r.record_type) for r in rows) == [(0, "response"), (0, "revisit"), (1, "response"), (1, "response")]
    assert round_trip(spark, []) == []


@pytest.mark.parametrize("wide", [False, True])
def test_members_lie_where_another_reader_finds_them(wide, monkeypatch):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"a comment"
        for name, data, method in (("a", b"first" * 9, zipfile.ZIP_STORED), ("b", b"squeezed" * 9, zipfile.ZIP_DEFLATED), ("c/d", b"", 0),
                                   ("ü", b"last" * 9, 0)):
            archive.writestr(name, data, compress_type=method)
    whole = buffer.getvalue()
    members = web_archive.stored_members(pa.PythonFile(io.BytesIO(whole), "r"), len(whole))
    assert {name: whole[at:at + n] for name, (at, n) in members.items()} == {"a": b"first" * 9, "c/d": b"", "ü": b"last" * 9}
    with pytest.raises(ValueError):
        web_archive.stored_members(pa.PythonFile(io.BytesIO(b"no archive"), "r"), 10)
