"""WARC archives compressed with a shared Zstandard dictionary, one frame per record.

The dictionary is trained on a sample of the records and stands in a skippable
frame at the start of every archive, so each file can be read on its own and
each record decompressed alone.  Equal payloads are stored once; the others
become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text import map_batches

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 65_536
SAMPLE_RECORDS, SAMPLE_CHARS = 1_000, 16_384  # records, and characters of each, that the dictionary is trained on
SAMPLE_PIECES = 4         # pieces that a longer record gives
MIN_REVISIT_BYTES = 1_000
MAX_ARCHIVE_BYTES = 256 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a shared folder and the path in it, from a URI or an absolute path."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Digest of each payload, and for repeats the id of the record that holds it.

    Of equal payloads with at least ``least`` bytes, the largest id holds it.
    """
    pages = pages.withColumn("payload", F.coalesce(F.col(payload_col), F.lit("")).cast("binary")).withColumn("digest", F.sha1("payload"))
    holders = (pages.where(F.octet_length("payload") >= least).groupBy("digest")
               .agg(F.max(id_col).alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(holders, "digest", "left").withColumn("refers_to", F.when(F.col(id_col) != F.col("holder"), F.col("holder")))


def sample_pieces(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Pieces of about ``SAMPLE_RECORDS`` payloads, drawn by id so that frequent payloads come in proportion.

    A long payload gives evenly spaced pieces, from its start to its end.
    """
    pages = pages.where(F.col(payload_col) != "")
    share = min(1.0, SAMPLE_RECORDS / max(pages.count(), 1))
    size = SAMPLE_CHARS // SAMPLE_PIECES
    spare = F.length(payload_col) - size
    spread = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)),
                         lambda i: F.substring(payload_col, (F.floor(i * spare / (SAMPLE_PIECES - 1)) + 1).cast("int"), F.lit(size)))
    pieces = F.when(F.length(payload_col) <= SAMPLE_CHARS, F.array(payload_col)).otherwise(spread)
    return pages.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30))).select(F.explode(pieces).alias("piece"))


def train_dictionary(pages: DataFrame, id_col: str, payload_col: str) -> bytes:
    """A dictionary for records like these; empty when there are too few to learn from."""
    rows = sample_pieces(pages, id_col, payload_col).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(r.piece.encode() for r in rows), k=512, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):  # a few or equal records hold nothing to share
        return b""


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no body but names the record that does."""
    body = b"" if refers_to is not None else HTTP_HEAD + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> list[str]:
    """Write every row as a record under ``folder``, a URI that all executors share.

    Returns the archive paths.  A null payload is empty, a null URL blank.  A
    task writes under a name of its own and only names that finished tasks
    return count, so lost or repeated tasks leave no record twice.
    """
    dictionary = train_dictionary(pages, id_col, payload_col)
    rows = with_revisits(pages.select(id_col, url_col, payload_col), id_col, payload_col).select(id_col, url_col, "payload", "digest", "refers_to")

    def run(batches):
        fs, root = open_folder(folder)
        fs.create_dir(root, recursive=True)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, names = None, []
        try:
            for batch in batches:
                for page_id, url, payload, digest, refers_to in zip(*batch.values()):
                    if out is None or out.tell() > MAX_ARCHIVE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{root}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst")
                        out = fs.open_output_stream(names[-1], compression=None)
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    out.write(compressor.compress(record(page_id, url, payload, digest, refers_to, date)))
        finally:
            if out:
                out.close()
        yield {"path": names}

    return sorted(r.path for r in map_batches(rows, run, "path string").collect())


def frames(stream) -> Iterator[bytes]:
    """Decompressed records of one archive, read piece by piece."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = stream.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    held = b""
    while held or (held := stream.read(1 << 20)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not held and not (held := stream.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def read_archives(spark, folder: str, paths: list[str]) -> DataFrame:
    """Records of the archives: ids, type, payload length and hexadecimal digest.

    Length and digest of a response are computed from its stored payload.
    """
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))

    def run(batches):
        fs, _ = open_folder(folder)
        for batch in batches:
            for path in batch["path"]:
                out = {k: [] for k in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")}
                with fs.open_input_stream(path, compression=None) as stream:
                    for data in frames(stream):
                        head, _, body = data.partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        body = body[:int(fields["Content-Length"])]
                        refers_to = fields.get("WARC-Refers-To")
                        payload = body[len(HTTP_HEAD):]
                        out["page_id"].append(int(fields["WARC-Record-ID"][10:-1]))
                        out["record_type"].append(fields["WARC-Type"])
                        out["refers_to"].append(int(refers_to[10:-1]) if refers_to else None)
                        out["payload_bytes"].append(int(fields["WARC-Payload-Length"]) if refers_to else len(payload))
                        out["payload_digest"].append(base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if refers_to else hashlib.sha1(payload).hexdigest())
                yield out

    return map_batches(files, run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
