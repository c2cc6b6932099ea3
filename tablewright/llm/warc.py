"""Web archives (WARC) written from and read into a table of payload chunks.

A payload is a run of rows (record, chunk number, bytes). Writing and reading
pass one chunk at a time, so no task holds a whole payload of any size on the
archive's side, and each chunk row read back carries the digest of the payload
up to there. Every record is a gzip member of its own. Pages whose payload was
already archived under a smaller page id become revisit records without payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table, run_folder

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, chunk_no int, is_last boolean,"
    " data binary, bytes_so_far long, digest_so_far string"
)


def _base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def payload_chunks(pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of every page's ``html`` in UTF-8 (null: empty), with its record's type, length and digest.

    Of pages with equal payloads of at least ``min_revisit_bytes``, those with the
    smallest page id (null last) are responses and the others revisit it.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    plain = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).alias("length"))
    keys = plain.select("page_id", "sha1", "length").where(F.col("length") >= min_revisit_bytes)
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(first, "sha1").where("not (page_id <=> refers_to)").select("page_id", "sha1", "refers_to").distinct()
    records = plain.alias("a").join(
        revisits.alias("r"), F.expr("a.page_id <=> r.page_id and a.sha1 = r.sha1"), "left"
    ).select("a.*", "r.refers_to")
    stored = F.when(F.col("refers_to").isNull(), F.col("length")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes) - 1, F.lit(0)).cast("int")
    numbered = records.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"), last.alias("last"))
    data = F.substring(F.col("html").cast("binary"), F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    return numbered.select(
        "page_id", "url", "sha1", "length", "refers_to", "chunk_no", (F.col("chunk_no") == F.col("last")).alias("is_last"),
        F.when(F.col("refers_to").isNull(), data).otherwise(F.lit(b"")).alias("data"),
    )


def _record_head(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{row["page_id"]}')}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", "sha1:" + _base32(row["sha1"])),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(http) + (0 if revisit else row["length"]))),
        ("Payload-Length", str(row["length"])),
    ]
    if row["url"] is not None:
        fields.append(("WARC-Target-URI", "".join(f"%{b:02X}" if b <= 32 else chr(b) for b in row["url"].encode()).encode("latin-1").decode()))
    if row["page_id"] is not None:
        fields.append(("Page-ID", str(row["page_id"])))
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{row["refers_to"]}')}>"),
            ("Refers-To-Page-ID", str(row["refers_to"])),
        ]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + http


def _open(uri: str, mode: str):
    from pyarrow.fs import FileSystem

    files, path = FileSystem.from_uri(uri)
    return files.open_output_stream(path, compression=None) if mode == "w" else files.open_input_stream(path, compression=None)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, so that every worker opens the same file."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return "file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file:///") else uri


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write one ``.warc.gz`` file per partition of ``chunks`` under ``folder``; return their list (path, records).

    The list is a table in the same folder. A task that is repeated writes a new
    file, and only files of tasks that succeeded are listed.
    """
    spark = chunks.sparkSession
    files = chunks.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(files)
    root = qualified(spark, folder)

    def write(batches):
        path, out, records, packer = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0, None
        for batch in batches:
            data = batch.column("data")
            for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                out = out or _open(path, "w")
                if row["chunk_no"] == 0:
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(packer.compress(_record_head(row)))
                    records += 1
                out.write(packer.compress(data[i].as_buffer()))
                if row["is_last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    listing = f"{folder}/list"
    chunks.mapInArrow(write, "path string, records long").write.parquet(listing)
    return spark.read.parquet(listing)


class _Stream:
    """Bytes of a file of gzip members, decompressed piece by piece."""

    def __init__(self, file, size: int = 1 << 18):
        self.file, self.size, self.unpacker, self.raw, self.ready = file, size, zlib.decompressobj(31), b"", bytearray()

    def fill(self) -> bool:
        if self.unpacker.eof:
            self.raw, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
        self.raw = self.raw or self.unpacker.unconsumed_tail or self.file.read(self.size)
        if not self.raw:
            return False
        self.ready += self.unpacker.decompress(self.raw, 4 * self.size)
        self.raw = b""
        return True

    def head(self) -> bytes | None:
        """Up to the next empty line; None at the end of the file."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                return None
        found = bytes(self.ready[:end])
        del self.ready[: end + 4]
        return found

    def take(self, n: int) -> bytes:
        """Between 1 and ``n`` bytes."""
        while not self.ready:
            if not self.fill():
                raise EOFError("the archive ends within a record")
        found = bytes(self.ready[:n])
        del self.ready[:n]
        return found


def _read_records(file, chunk_bytes: int):
    stream = _Stream(file)
    while (head := stream.head()) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        left = int(fields["Content-Length"]) - len(stream.head()) - 4
        sha1, size, number = hashlib.sha1(), 0, 0
        revisit = fields["WARC-Type"] == "revisit"
        common = (
            int(fields["Page-ID"]) if "Page-ID" in fields else None, fields.get("WARC-Target-URI"), fields["WARC-Type"],
            int(fields["Refers-To-Page-ID"]) if revisit else None,
        )
        while True:
            data = bytearray()
            while left and len(data) < chunk_bytes:
                piece = stream.take(min(left, chunk_bytes - len(data)))
                data += piece
                left -= len(piece)
            sha1.update(data)
            size += len(data)
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _base32(sha1.hexdigest())
            yield (*common, number, not left, bytes(data), int(fields["Payload-Length"]) if revisit else size, digest)
            number += 1
            if not left:
                break
        if stream.head() is None:
            raise EOFError("the archive ends within a record")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of the records in the files that ``archives.path`` lists.

    ``bytes_so_far`` and ``digest_so_far`` (SHA-1, base32) cover the payload up to
    and including the chunk, so a record's last chunk has those of the whole; a
    revisit record gives those of the payload it refers to.
    """
    names = [field.split()[0] for field in CHUNK_SCHEMA.split(",")]

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with _open(path, "r") as file:
                    for row in _read_records(file, chunk_bytes):
                        rows.append(row)
                        held += len(row[6]) + 200
                        if held >= 8 * chunk_bytes:
                            yield _batch(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, CHUNK_SCHEMA)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record holds."""
    archives = write_archives(payload_chunks(read_table(spark, folder, "pages")), run_folder(spark, "web_archives"))
    return read_archives(archives).where("is_last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"
    )
