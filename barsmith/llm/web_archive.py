"""Write pages into WARC archives compressed with a shared dictionary, and read them.

An archive is a series of Zstandard frames. The first is a skippable frame that
holds the dictionary; then each record is a frame of its own, so that a reader
can start at any record once it has the dictionary. A payload that several
records share is stored once: one record is the response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import fresh_dir, materialise

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary is built from this many records, of each its first characters.
SAMPLE_RECORDS, SAMPLE_CHARS = 400, 16_000
ARCHIVE_BYTES = 512 << 20
LEVEL = 6
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record of a page; for a revisit, without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or f"{RECORD_ID}{page_id}")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Target-URI": target,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of what the samples share; empty if they are too
    few or too short to build one from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(batches, folder: str, dictionary: bytes, date: str):
    """Write a task's pages into archives with names of their own, so that a
    repeated task never touches an earlier attempt's files."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=True)
    out, path, written, records = None, "", 0, 0
    for batch in batches:
        for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
            if out is None:
                path, written, records = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                out = store.open_output_stream(f"{root}/{path}", compression=None)
                if dictionary:
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            record = format_record(page_id, url, (html or "").encode(), None if pd.isna(refers_to) else int(refers_to), date)
            frame = packer.compress(record)
            out.write(frame)
            written, records = written + len(frame), records + 1
            if written >= ARCHIVE_BYTES:
                out.close()
                out = None
                yield pd.DataFrame({"archive": [f"{folder}/{path}"], "records": [records], "bytes": [written]})
    if out is not None:
        out.close()
        yield pd.DataFrame({"archive": [f"{folder}/{path}"], "records": [records], "bytes": [written]})


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 0) -> DataFrame:
    """Write each page as a WARC record below ``folder``; returns the archives
    with their records and bytes. Only archives in this list are complete.

    Of pages with equal html of at least ``min_shared_bytes``, the one with the
    largest page_id is the response and the others revisit it. Null html is an
    empty payload. ``folder`` must be reachable from every executor.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    sizes = pages.filter(F.octet_length("html") >= min_shared_bytes).select("page_id", "digest")
    first = sizes.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = sizes.join(first.drop("n"), "digest").filter("page_id < refers_to").distinct()
    pages = pages.join(revisits, ["page_id", "digest"], "left")

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    ids = [r[0] for r in pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).collect()]
    sample = pages.filter(F.col("page_id").isin(ids)).select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(SAMPLE_RECORDS)
    dictionary = build_dictionary([format_record(r["page_id"], r["url"], r["html"].encode(), None, date) for r in sample.collect()])
    write = partial(_write, folder=folder, dictionary=dictionary, date=date)
    return materialise(pages.select("page_id", "url", "html", "refers_to")
                       .mapInPandas(write, "archive string, records long, bytes long"))


def records_of(source) -> Iterator[tuple[dict, bytes]]:
    """Fields and block of each record of an open archive, one after the other."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
    else:
        source.seek(0)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    buffer = b""

    def take(n: int) -> bytes:
        nonlocal buffer
        while len(buffer) < n and (more := reader.read(max(1 << 16, n - len(buffer)))):
            buffer += more
        out, buffer = buffer[:n], buffer[n:]
        return out

    while True:
        while b"\r\n\r\n" not in buffer:
            if not (more := reader.read(1 << 16)):
                return
            buffer += more
        head = take(buffer.index(b"\r\n\r\n") + 4).decode()
        fields = dict(line.split(": ", 1) for line in head.strip().split("\r\n")[1:])
        block = take(int(fields["Content-Length"]))
        take(4)
        yield fields, block


def _read(batches):
    page = lambda value: int(value.strip("<>").removeprefix(RECORD_ID))
    for batch in batches:
        for archive in batch["archive"]:
            store, path = fs.FileSystem.from_uri(archive)
            with store.open_input_file(path) as source:
                rows = []
                for fields, block in records_of(source):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    response = fields["WARC-Type"] == "response"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if response and (len(payload) != length or payload_digest(payload) != digest):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {archive}")
                    rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload if response else None, length, digest,
                                 fields["WARC-Type"], None if response else page(fields["WARC-Refers-To"])))
                    if len(rows) == 500:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the listed archives: page, url, payload (null for
    revisits), the full payload's length and digest, the kind of record, and
    the page that a revisit refers to. A damaged payload raises an error."""
    schema = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
    return archives.select("archive").mapInPandas(_read, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), fresh_dir(spark, "archive"))
    return read_archives(archives).drop("url", "payload")
