"""Write and read dictionary-compressed WARC archives.

Each file starts with a skippable Zstandard frame that holds the dictionary.
Every record follows as a frame of its own, so it can be read alone.  Spark's
text writer puts the frames into files on any storage it can reach and replaces
those of failed tasks.  It ends each row with a separator, which here is an empty
skippable frame that decompressors pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import checkpoint_root
from barwise.llm import tables

#: An empty skippable frame; all its bytes are ASCII.
SEPARATOR = b"P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
#: The dictionary is built from so many records and bytes of each.
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 16_384, 65_536
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 1000
_PREFIX = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: object) -> str:
    return "none" if pd.isna(page_id) else str(int(page_id))


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record.  A revisit has the HTTP header, with the length of the
    full payload, but not the payload."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_PREFIX}{_record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_PREFIX}{_record_id(refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict[str, object]:
    """The fields that ``read_archives`` returns for a record.  Raises ValueError
    if a response's payload doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": length, "payload_digest": digest, "record_type": kind, "refers_to": _page(fields.get("WARC-Refers-To")), "payload": payload if kind == "response" else None}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PREFIX)
    return int(number) if number.lstrip("-").isdigit() else None


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary; from samples too few or small to train on, the
    samples themselves serve as one.  It never holds the separator, nor does the
    frame that it is stored in."""
    clean = [b" ".join(s.split(SEPARATOR)) for s in samples]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, clean).as_bytes()
    except zstandard.ZstdError:
        trained = b""
    options = (trained, b" ".join(b"".join(clean).split(SEPARATOR))[:DICTIONARY_BYTES])
    return next((d for d in options if d and SEPARATOR not in _stored(d)), b"")


def _stored(dictionary: bytes) -> bytes:
    """The skippable frame that leads an archive."""
    return DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def _frame(dictionary: bytes, data: bytes) -> bytes:
    """A compressed record that doesn't contain the separator by chance."""
    for level in (3, 9, 1, 15, 19):
        found = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True).compress(data)
        if SEPARATOR not in found:
            return found
    raise ValueError("a record can't be stored without the separator in its frame")


def _write(dictionary: bytes, date: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
    first = [_stored(dictionary)]
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.iloc[k : k + 500]
            frames, first = first, []
            for page_id, url, html, refers_to in zip(part["page_id"], part["url"], part["html"], part["refers_to"], strict=True):
                data = record(page_id, url, (html or "").encode(), refers_to, date)
                frame = packer.compress(data)
                frames.append(frame if SEPARATOR not in frame else _frame(dictionary, data))
            yield pd.DataFrame({"frame": frames})


def with_references(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: of pages with equal
    payloads of at least ``least`` bytes the largest page_id, NULL for that page
    itself and for pages that share nothing."""
    data = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", "html", F.when(F.octet_length(data) >= least, F.sha2(data, 256)).alias("same"))
    shared = keyed.where("same is not null").groupBy("same").agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1 and largest is not null")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    return tables.join_by_size(keyed, tables.stored(shared), ["same"], "n", "largest").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Archive (page_id, url, html) rows under a new folder, a file a partition.

    NULL html is an empty payload.  ``date`` is the capture time of all records.
    The dictionary is built from the start of at most ``SAMPLE_ROWS`` pages.
    """
    starts = pages.select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html"))
    few = tables.spread_sample(starts, F.col("page_id"), SAMPLE_ROWS)
    samples = [record(r["page_id"], r["url"], (r["html"] or "").encode(), None, date) for r in few.collect()]
    frames = with_references(pages).mapInPandas(partial(_write, build_dictionary(samples), date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: page_id, url, payload_bytes,
    payload_digest, record_type, refers_to and the payload of responses."""
    frames = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    embedded = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    dictionaries = [bytes(r["frame"])[8:] for r in frames.where(embedded).distinct().collect()]
    if len(dictionaries) > 1:
        raise ValueError(f"{path} has archives with different dictionaries; read each writer's folder alone")

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionaries[0]))
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = pd.DataFrame([parse(unpacker.decompress(f)) for f in batch["frame"].iloc[k : k + 500]])
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return frames.where(~embedded & (F.octet_length("frame") > 0)).mapInPandas(unpacked, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages below the session's checkpoint folder and list what the
    archives hold.

    Columns: page_id, payload_bytes and payload_digest (hexadecimal SHA-1) of the
    full payload, record_type (response or revisit), refers_to (the page with the
    stored payload).
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid4().hex}"
    write_archives(tables.read(spark, base_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
