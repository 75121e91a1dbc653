"""Web archives (WARC 1.1) compressed with zstandard and a shared dictionary.

A file starts with a skippable frame that holds the dictionary; every record
follows in a frame of its own.  The reader takes the dictionary from there,
decodes frame by frame, and checks each record's version, headers, lengths and
payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved
from reelstats.llm.token_files import open_folder
from reelstats.session import work_dir

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
#: Payloads of at least this many bytes are stored once.
LEAST_SHARED = 1000
#: Pages that the dictionary is trained on, characters taken of each, and its size.
FIT_PAGES, FIT_CHARS, DICTIONARY_BYTES = 1000, 20_000, 1 << 16
_READ = 1 << 15
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:x-page:(-?\d+)>")
_FIELDS = ("page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest", "error")
_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
           "payload_digest string, error string")


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary, or the samples' own bytes if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def build_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit without the payload if ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:x-page:{page_id}"
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes) -> dict:
    """The fields of one record; ``error`` says what is wrong with it, else it is None."""
    out: dict = dict.fromkeys(_FIELDS)
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    if not gap or not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        return out | {"error": "no WARC header"}
    page, refers = _ID.fullmatch(fields.get("warc-record-id", "")), _ID.fullmatch(fields.get("warc-refers-to", ""))
    out |= {"page_id": int(page[1]) if page else None, "url": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"), "refers_to": int(refers[1]) if refers else None}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        return out | {"error": f"missing {', '.join(sorted(missing))}"}
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": "wrong Content-Length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = _headers(http).get("content-length", "")
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    try:
        out["payload_digest"] = base64.b32decode(digest).hex() if kind == "sha1" else None
    except ValueError:
        return out | {"error": "unreadable digest"}
    out["payload_bytes"] = int(declared) if declared.isdecimal() else None
    if fields["warc-type"] == "response":
        out["payload"] = payload
        if len(payload) != out["payload_bytes"]:
            return out | {"error": "wrong payload length"}
        if hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
            return out | {"error": "wrong payload digest"}
    return out


def _decode_frame(unzip: zstandard.ZstdDecompressor, start: bytes, source) -> tuple[bytes, str | None, list[bytes], bytes]:
    """Content of the frame at ``start``, its error, all that was read for it, and what of that lies behind it."""
    frame, pieces, taken, data = unzip.decompressobj(), [], [start], start
    try:
        while data:
            pieces.append(frame.decompress(data))
            if frame.eof:
                return b"".join(pieces), None, taken, frame.unused_data
            data = source.read(_READ)
            taken.append(data)
    except zstandard.ZstdError as error:
        return b"", f"damaged frame: {error}", taken, b""
    return b"", "frame cut short", taken, b""


def _from_next_frame(data: bytes, source) -> bytes:
    """``data`` and what follows it, from where the next frame may start."""
    at, data = -1, data[1:]
    while (at := data.find(_ZSTD_MAGIC)) < 0 and (more := source.read(_READ)):
        data = data[-3:] + more
    return data[at:] if at >= 0 else b""


def read_records(source) -> Iterator[dict]:
    """The records of an open archive.

    A damaged frame gives one row with its ``error``; reading goes on from the next
    frame that holds a sound record.
    """
    data = source.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        content = source.read(struct.unpack("<I", data[4:])[0])
        if content.startswith(_ZSTD_MAGIC):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    unzip = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    searching = False
    while start := data or source.read(_READ):
        content, error, taken, data = _decode_frame(unzip, start, source)
        record = dict.fromkeys(_FIELDS) | {"error": error} if error else parse_record(content)
        sound = record["error"] is None
        if sound or not searching:
            yield record
        searching = not sound
        if searching:  # a damaged frame may have swallowed the start of the next
            data = _from_next_frame(b"".join(taken), source)
            if not data:
                return


def _write(folder: str, dictionary: bytes, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, n, out = f"{uuid.uuid4().hex}.warc.zst", 0, None  # only committed names are read
        zip_ = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary \
            else zstandard.ZstdCompressor(level=3)
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")]
            for i in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (c[i].as_py() for c in columns)
                if out is None:
                    out = store.open_output_stream(f"{path}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                payload = (html or "").encode("utf-8", "surrogatepass")
                out.write(zip_.compress(build_record(page_id, url, payload, digest, refers_to, date)))
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [n]})
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page to archives in ``folder``; returns ``name`` and ``n_records``.

    ``pages`` needs ``page_id`` (unique), ``url`` and ``html``; other columns are
    ignored.  A null html is an empty payload.  Of pages with the same payload of
    at least ``LEAST_SHARED`` bytes, that with the largest id is stored and the
    others refer to it.  The folder must be on storage that all executors reach.
    """
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("digest"))
    large = pages.where(F.octet_length(payload) >= LEAST_SHARED).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(stored, "digest").where("page_id != refers_to").select("page_id", "refers_to")
    share = min(1.0, 1.2 * FIT_PAGES / max(1, pages.count()))
    samples = pages.where("length(html) > 0").select(F.substring("html", 1, FIT_CHARS).alias("html")) \
        .sample(share, seed=3).limit(FIT_PAGES).collect()
    dictionary = train_dictionary([r.html.encode() for r in samples]) if samples else b""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(pages.join(revisits, "page_id", "left").mapInArrow(_write(folder, dictionary, date),
                                                                    "name string, n_records long"), "archive-list")


def _read(folder: str):
    kinds = {"payload": pa.binary(), **dict.fromkeys(("page_id", "refers_to", "payload_bytes"), pa.int64())}
    schema = pa.schema([(f, kinds.get(f, pa.string())) for f in _FIELDS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{path}/{name}") as source:
                    rows, size = [], 0
                    for record in read_records(source):
                        rows.append(record)
                        size += 1000 + len(record["payload"] or b"")
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives, with ``error`` set on unsound ones.

    Digests are SHA-1 in lower-case hex; a revisit has the length and digest of the
    payload that it refers to, and no payload.  Each file is read by one task.
    """
    return files.select("name").repartition(max(1, files.count())).mapInArrow(_read(folder), _SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold: one row per page."""
    folder = work_dir(spark, "archives")
    files = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")
