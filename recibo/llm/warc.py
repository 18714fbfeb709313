"""WARC archives: writing crawls, and making monolithic gzip files seekable.

Some tools compress a whole archive as one gzip stream, which can only be read
from the start.  The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own and lists the members' offsets in a sidecar
index, so any task can then read any record.

Files are written under a hidden name and renamed when whole.  Their names
follow from their input, so a task that is run again replaces its own file.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GZIP = 31  # zlib window bits that select the gzip format
_CHUNK = 1 << 20
_RECORD_URN = "urn:page:"

INDEX_SCHEMA = "archive string, offset long, length long"
RECORD_SCHEMA = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def plan_records(pages: DataFrame, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 100) -> DataFrame:
    """One record per page: ``id, url, payload, payload_digest, refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the least id holds the payload and the others refer to it; a null
    ``refers_to`` marks a record with its own payload.  A null payload is empty.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    records = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), body.alias("payload"))
    records = records.withColumn("payload_digest", F.sha2("payload", 256))
    first = (
        records.filter(F.length("payload") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("shared"))
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    joined = records.join(first, F.col("payload_digest") == F.col("shared"), "left")
    return joined.select(*records.columns, F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))


def _record(row, date: str) -> bytes:
    """A response record, or a revisit that keeps only the HTTP header."""
    payload, revisit = bytes(row.payload), not pd.isna(row.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_URN}{'' if pd.isna(row.id) else int(row.id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row.url is None else quote(row.url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "WARC-Refers-To": f"<{_RECORD_URN}{int(row.refers_to)}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 6) -> DataFrame:
    """Write ``records`` (from :func:`plan_records`) as one gzip stream per task.

    Returns the written ``archive`` paths.  ``date`` stamps every record.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = pafs.FileSystem.from_uri(folder)
        name = f"crawl-{TaskContext.get().partitionId():06d}.warc.gz"
        hidden = f"{base}/_{TaskContext.get().taskAttemptId()}-{name}"
        store.create_dir(base)
        packer, any_rows = zlib.compressobj(level, zlib.DEFLATED, _GZIP), False
        with store.open_output_stream(hidden, compression=None) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    out.write(packer.compress(_record(row, date)))
                    any_rows = True
            out.write(packer.flush())
        if any_rows:
            store.move(hidden, f"{base}/{name}")
            yield pd.DataFrame({"archive": [f"{folder}/{name}"]})
        else:
            store.delete_file(hidden)

    return records.mapInPandas(write, "archive string").checkpoint()


def _inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    unpacker = zlib.decompressobj(_GZIP)
    while data := source.read(_CHUNK):
        while data:
            yield unpacker.decompress(data, _CHUNK)
            data = unpacker.unconsumed_tail
            if unpacker.eof:
                data, unpacker = unpacker.unused_data, zlib.decompressobj(_GZIP)
    yield unpacker.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs if k}


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, each with its header, block and closing blank lines."""
    held, wanted = bytearray(), 0
    for piece in pieces:
        held += piece
        while held and len(held) >= wanted:
            end = held.find(b"\r\n\r\n")
            if end < 0:
                wanted = len(held) + 1
                break
            wanted = end + 8 + int(_fields(bytes(held[:end]))["content-length"])
            if len(held) < wanted:
                break
            yield bytes(held[:wanted])
            del held[:wanted]
            wanted = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each ``archive`` with one gzip member per record.

    Writes ``<name>`` and the sidecar ``<name>.idx`` (JSON lines of
    :data:`INDEX_SCHEMA`) into ``folder``; returns ``archive, records``.  An
    archive is one compressed stream, so each is the work of one task.
    """

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base)
        for path in (p for frame in frames for p in frame["archive"]):
            source_store, source = pafs.FileSystem.from_uri(path)
            name = source.rpartition("/")[2]
            hidden, at, count = f"{base}/_{TaskContext.get().taskAttemptId()}-{name}", 0, 0
            with (
                source_store.open_input_stream(source, compression=None) as packed,
                store.open_output_stream(hidden, compression=None) as out,
                store.open_output_stream(f"{hidden}.idx", compression=None) as index,
            ):
                for record in split_records(_inflated(packed)):
                    packer = zlib.compressobj(level, zlib.DEFLATED, _GZIP)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    entry = {"archive": f"{folder}/{name}", "offset": at, "length": len(member)}
                    index.write(json.dumps(entry).encode() + b"\n")
                    at, count = at + len(member), count + 1
            store.move(hidden, f"{base}/{name}")
            store.move(f"{hidden}.idx", f"{base}/{name}.idx")
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [count]})

    return (
        archives.repartition(max(1, archives.count()), "archive")
        .mapInPandas(rewrite, "archive string, records long")
        .checkpoint()
    )


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(_RECORD_URN)) else None
    revisit = fields["warc-type"] == "revisit"
    return (
        number("warc-record-id"),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        number("warc-refers-to"),
        fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        int(_fields(http)["content-length"]) if revisit else len(payload),
        None if revisit else payload,
    )


def read_records(spark: SparkSession, folder: str, task_bytes: int = 32 << 20) -> DataFrame:
    """Records of the normalised archives in ``folder``, found by their index.

    Tasks read about ``task_bytes`` of compressed members each, wherever the
    members lie.  The digest and size of a response are taken from the payload
    as read; those of a revisit, which has none, from its header.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for frame in frames:
            for path, members in frame.groupby("archive", sort=False):
                store, name = pafs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    found, held = [], 0
                    for offset, length in zip(members["offset"], members["length"]):
                        file.seek(offset)
                        found.append(_parsed(zlib.decompress(file.read(length), _GZIP)))
                        held += len(found[-1][-1] or b"")
                        if held >= 8 * _CHUNK:
                            yield pd.DataFrame(found, columns=columns).astype({"id": "Int64", "refers_to": "Int64"})
                            found, held = [], 0
                    if found:
                        yield pd.DataFrame(found, columns=columns).astype({"id": "Int64", "refers_to": "Int64"})

    index = spark.read.schema(INDEX_SCHEMA).json(f"{folder}/*.idx")
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // task_bytes
    return (
        index.repartitionByRange(tasks, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInPandas(read, RECORD_SCHEMA)
    )


def archive_pages(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write ``pages`` as monolithic archives, normalise them and read them back.

    ``folder`` must be shared by all executors and new.  An empty table gives
    an empty result of the same columns (:data:`RECORD_SCHEMA`).
    """
    spark = pages.sparkSession
    archives = write_archives(plan_records(pages, id, url, payload), f"{folder}/streams")
    if normalise(archives, f"{folder}/records").isEmpty():
        return spark.createDataFrame([], RECORD_SCHEMA)
    return read_records(spark, f"{folder}/records")
