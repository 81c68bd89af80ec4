"""Web archives (WARC) compressed by Zstandard: one frame for each record, with a shared dictionary.

The dictionary lies in a skippable frame at the start of the file, so that an archive needs nothing else to
be read, and readers without dictionaries skip it. Payloads that were archived before are not stored again:
a revisit record names the response record that has them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import staged
from ordermill.llm.files import write_file

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "<urn:page:{}>"
#: Shorter payloads are always stored in full.
LEAST_SHARED = 100
ARCHIVE_BYTES = 32 << 20


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record with the HTTP header and, unless it refers to another record, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD.format("" if page_id is None else page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join(c for c in url or "" if c not in "\r\n"),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": RECORD.format(refers_to)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for similar payloads; none if there is too little to learn from."""
    try:
        return zstandard.train_dictionary(32 << 10, [s[:20_000] for s in samples])
    except (zstandard.ZstdError, ValueError):
        return None


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    return struct.pack("<II", DICTIONARY_FRAME, len(content)) + content


def load_dictionary(data: bytes) -> tuple[zstandard.ZstdCompressionDict | None, int]:
    """The dictionary of an archive, raw or itself compressed, and where the records begin."""
    if len(data) < 8 or struct.unpack_from("<I", data)[0] != DICTIONARY_FRAME:
        return None, 0
    size = struct.unpack_from("<I", data, 4)[0]
    if len(data) < 8 + size:
        raise ValueError("the dictionary frame is longer than the file")
    content = data[8 : 8 + size]
    if content[:4] == ZSTD_MAGIC:
        content = zstandard.ZstdDecompressor().decompress(content, max_output_size=1 << 27)
    return zstandard.ZstdCompressionDict(content), 8 + size


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame after the dictionary, one at a time."""
    dictionary, at = load_dictionary(data)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    view, step = memoryview(data), 1 << 16
    while at < len(data):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the last frame is cut off")
            chunk = view[at : at + step]
            parts.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def has_digest(data: bytes, digest: str) -> bool:
    """Whether ``algorithm:value`` is the digest of the data, in base 16, 32 or 64; true if it can't be checked."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return True
    found, value = hashlib.new(algorithm, data).digest(), value.rstrip("=")
    return (value.lower() == found.hex() or value.upper() == base64.b32encode(found).decode().rstrip("=")
            or value in (base64.b64encode(found).decode().rstrip("="), base64.urlsafe_b64encode(found).decode().rstrip("=")))


def unchunked(body: bytes) -> bytes:
    """The content of a chunked HTTP body; the body itself if it was stored without its chunk sizes."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return body
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts) if parts else body


def parse(data: bytes) -> dict:
    """Fields of one record; raises ValueError when its headers, lengths or digest are wrong."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not blank or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:  # goes on with the field before
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"no field: {line[:80]}")
        name = name.strip().lower()
        fields[name] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"the block isn't {size} bytes long")
    payload, stated, kind = rest[:size], None, fields["warc-type"].lower()
    bodies = [payload]
    if fields.get("content-type", "").lower().startswith("application/http") and kind != "continuation":
        http, _, payload = payload.partition(b"\r\n\r\n")
        headers = {key.strip().lower(): value.strip() for key, _, value in (line.partition(b":") for line in http.split(b"\r\n")[1:])}
        bodies = [payload]
        if b"chunked" in headers.get(b"transfer-encoding", b"").lower():
            payload = unchunked(payload)
            bodies.append(payload)  # writers take the digest of either
        elif b"content-length" in headers:
            stated = int(headers[b"content-length"])
    digest = fields.get("warc-payload-digest", "")
    # Digests and lengths of cut or divided payloads are those of the whole.
    whole = not {"warc-truncated", "warc-segment-number"} & fields.keys()
    if kind == "response" and whole and (stated not in (None, len(payload)) or not any(has_digest(body, digest) for body in bodies)):
        raise ValueError("the payload differs from its length or digest")
    return {"record_id": fields["warc-record-id"], "url": fields.get("warc-target-uri"),
            "payload_bytes": stated if kind == "revisit" else len(payload), "payload_digest": digest.removeprefix("sha256:") or None,
            "record_type": kind, "refers_to": fields.get("warc-refers-to"), "payload": None if kind == "revisit" else payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page (``page_id, url, html``) to archives in ``folder``; returns ``name, records``.

    Pages with equal payloads of at least ``LEAST_SHARED`` bytes are one response, by the smallest page_id,
    and revisits of it. A missing html is an empty payload. Repeated rows of that page_id are responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    first = staged(rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
                   .select("digest", "first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        compressor, chunks, size, records = None, [], 0, 0

        def close() -> pd.DataFrame:
            name = f"pages-{task:06d}-{number:04d}.warc.zst"
            write_file(folder, name, chunks)
            return pd.DataFrame({"name": [name], "records": [records]})

        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False, name=None):
                if compressor is None:
                    dictionary = train_dictionary([x.encode("utf-8", "surrogatepass") for x in batch["html"][:300]])
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary) if dictionary else zstandard.ZstdCompressor()
                    chunks = [dictionary_frame(dictionary)] if dictionary else []
                number_of = lambda x: None if pd.isna(x) else int(x)
                chunks.append(compressor.compress(record(number_of(page_id), url, html.encode("utf-8", "surrogatepass"), number_of(refers_to))))
                size, records = size + len(chunks[-1]), records + 1
                if size >= ARCHIVE_BYTES:
                    yield close()
                    compressor, size, records, number = None, 0, 0, number + 1
        if records:
            yield close()

    # Ids may be missing, and a float can't hold all of them.
    text = lambda name: F.col(name).cast("string").alias(name)
    linked = rows.join(first, "digest", "left").withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
    return staged(linked.select(text("page_id"), "url", "html", text("refers_to")).mapInPandas(write, "name string, records long"))


def read_archives(paths: DataFrame) -> DataFrame:
    """Records of archives, given as rows of Spark's ``binaryFile`` source (``path, content``).

    Returns ``record_id, url, payload_bytes, payload_digest, record_type, refers_to, payload, path`` and
    ``error``; digests other than sha256 begin with their algorithm. A record that fails its checks has only its path and the error; a broken frame ends its file.
    """
    columns = ["record_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "path", "error"]

    def rows(path: str, content: bytes) -> Iterator[dict]:
        try:
            for data in frames(content):
                try:
                    yield parse(data) | {"path": path}
                except ValueError as error:
                    yield {"path": path, "error": str(error)}
        except (ValueError, zstandard.ZstdError) as error:
            yield {"path": path, "error": str(error)}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in batch.itertuples(index=False, name=None):
                waiting: list[dict] = []
                for row in rows(path, content):
                    waiting.append(row)
                    if len(waiting) == 500:
                        yield pd.DataFrame(waiting, columns=columns, dtype=object).astype(numbers)
                        waiting = []
                if waiting:
                    yield pd.DataFrame(waiting, columns=columns, dtype=object).astype(numbers)

    numbers = {"payload_bytes": "Int64"}
    return paths.select("path", "content").mapInPandas(
        read, "record_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, "
              "payload binary, path string, error string")


def with_page_ids(records: DataFrame) -> DataFrame:
    """Records of ``write_archives`` with the numbers of their pages: ``page_id`` for ``record_id``, and ``refers_to``."""
    number = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1)
    page = lambda name: F.when(number(name) != "", number(name)).cast("long")
    return records.withColumns({"record_id": page("record_id"), "refers_to": page("refers_to")}).withColumnRenamed("record_id", "page_id")
