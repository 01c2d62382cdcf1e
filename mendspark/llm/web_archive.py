"""Web archives packaged as ZIP files: written in parallel, and read by ranges without unpacking.

An archive holds two members, both stored without further compression: ``archive/data.warc.gz``, in which every WARC
record is a gzip member of its own, and ``indexes/index.cdxj``, one line per record with its place.  A reader
fetches the end of the file, follows the central directory (or its ZIP64 form, for large archives) to the members,
reads the index, and then just the ranges that hold the wanted records.

Files are opened through ``pyarrow.fs``, so a folder may be on any file system that it and Spark share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.functions.joins import BROADCAST_ROW_LIMIT
from mendspark.llm.grouping import join_per_key
from mendspark.llm.text import or_empty
from mendspark.session import stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 256 << 20  # a task starts a new archive beyond
READ_BYTES = 4 << 20
LEAST_SHARED = 100  # payloads below this many bytes are stored again and again
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary")


def as_records(pages: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: what to write for each row of ``pages``.

    Of equal payloads of at least ``least_shared`` bytes only that of the smallest page_id is stored; ``refers_to``
    names it in the others.  NULL html is an empty payload.  Repeated rows of the smallest page_id are all stored;
    rows without a page_id never stand for others.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        or_empty(F.col("html")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    shared = stored(rows.where(F.octet_length("payload") >= least_shared).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1 AND first IS NOT NULL"), "archive_digests")
    # Payloads stay where they are as long as the digests with copies can be broadcast.
    found = (rows.join(F.broadcast(shared), "digest", "left") if shared.count() <= BROADCAST_ROW_LIMIT
             else join_per_key(rows, shared, "digest", "copies"))
    return found.select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which has the length of the payload it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` (see ``as_records``) below ``folder`` and return ``path, records`` of each archive.

    Each task writes archives under new names, and only a finished task's names are returned: archives left by a lost
    or repeated task belong to no result.  The table is checkpointed, since running it again writes again.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(
            batch["page_id"].astype("Int64"), batch["url"], batch["payload"], batch["digest"],
            batch["refers_to"].astype("Int64")))
        row = next(rows, None)
        while row is not None:
            name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{root}/{name}") as file, zipfile.ZipFile(file, "w") as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and offset < archive_bytes:
                        page_id, url, payload, digest, refers_to = (None if x is pd.NA else x for x in row)
                        packed = gzip.compress(warc_record(page_id, url, payload, digest, refers_to, date), 6, mtime=0)
                        data.write(packed)
                        index.append(f"{page_id} {json.dumps({'url': url, 'offset': offset, 'length': len(packed)})}\n")
                        offset += len(packed)
                        row = next(rows, None)
                with archive.open(INDEX, "w", force_zip64=True) as lines:
                    lines.writelines(line.encode() for line in index)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return records.mapInPandas(write, "path string, records long").checkpoint()


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member of a ZIP file, from its central directory.

    ``file`` offers ``read_at(length, offset)``.  Only the end of the file, the directory and the members' own headers
    are read.  Members that are compressed have no range that could be read as it is, and are left out.
    """
    tail_at = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20):end].startswith(b"PK\x06\x07"):  # the locator of the ZIP64 end record
        entries, length, start = struct.unpack("<QQQ", file.read_at(24, struct.unpack_from("<Q", tail, end - 12)[0] + 32))
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(entries):
        (method, packed, full, name_length, extra_length, comment_length, header) = struct.unpack_from(
            "<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while extra:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: the values that don't fit above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = (header + 30 + own_name + own_extra, packed)
        at += 46 + name_length + extra_length + comment_length
    return members


def _header(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """The fields of ``SCHEMA`` from one WARC record; raises ``ValueError`` if its payload doesn't match its digest."""
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _header(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(warc[name][10:-1]) if warc.get(name, "<urn:page:>") != "<urn:page:>" else None
    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": warc["WARC-Target-URI"], "record_type": warc["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": int(_header(http)["Content-Length"]),
            "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives at ``path``, as ``SCHEMA``; ``payload`` is NULL for revisits.

    ``payloads=False`` leaves all payloads NULL, after checking them, for jobs that only want to know what is there.
    """
    columns = [field.split()[0] for field in SCHEMA.split(", ")]

    def ranges(lines: bytes) -> Iterator[list[tuple[int, int]]]:
        found: list[tuple[int, int]] = []
        for line in lines.splitlines():
            place = json.loads(line.split(b" ", 1)[1])
            found.append((place["offset"], place["length"]))
            if found[-1][0] + found[-1][1] - found[0][0] >= READ_BYTES:
                yield found
                found = []
        if found:
            yield found

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = stored_members(file, file.size())
                start = members[DATA][0]
                for places in ranges(file.read_at(members[INDEX][1], members[INDEX][0])):
                    first = places[0][0]
                    data = file.read_at(places[-1][0] + places[-1][1] - first, start + first)
                    rows = pd.DataFrame([parse_record(gzip.decompress(data[at - first:at - first + length]))
                                         for at, length in places], columns=columns)
                    rows = rows.astype({"page_id": "Int64", "refers_to": "Int64"})
                    yield rows if payloads else rows.assign(payload=None)

    return archives.select("path").mapInPandas(read, SCHEMA)
