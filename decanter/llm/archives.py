"""Web pages written to WARC archives, and read back.

Records are sorted by page id and dealt to shards by ranges of the id. The range
limits are quantiles of the ids with the lowest hashes, and records hold no
clock time, so the same pages give the same files. A shard's file is closed once
its compressed size passes a limit, and the next one begins. Headers, lengths
and digests are made anew from the payload.

A payload that several pages share is stored once, with the page of the highest
id; the others become revisit records. Which ones is known before the payloads
are shuffled: a small marker row for each such page is sorted in front of it.

Commit. A task writes to a temporary folder of its own and returns the names of
its files. Spark keeps one attempt of each task, and only the files of those
attempts are renamed to their final names. The manifest is written last; readers
open the files that it lists and no others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.sampling import lowest_hashes
from decanter.session import checkpoint_root

# Payload bytes of a shard, and the number of shards beyond which shards grow instead.
SHARD_BYTES = 32 << 20
MAX_SHARDS = 10_000
SAMPLES_PER_SHARD = 64

# Compressed size at which a file is closed.
ROLL_BYTES = 1 << 30
RECORDS_AT_ONCE = 1000

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """One record, compressed as a gzip member of its own."""
    fields = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def page_record(page: object, url: str | None, payload: bytes, digest: str, date: str, copy: int, keeper: object | None) -> bytes:
    """The response record of a page, or its revisit record if ``copy`` counts it as one."""
    http = HTTP_HEAD.format(len(payload)).encode()
    headers = {
        "WARC-Record-ID": record_id(page, digest, copy) if copy else record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page,
    }
    if not copy:
        return record("response", headers, http + payload)
    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(keeper, digest), "Refers-To-Page-ID": keeper}
    return record("revisit", headers, http)


class ShardFiles:
    """Files of one shard, closed by compressed size, under temporary names."""

    def __init__(self, folder: str, shard: int, date: str, roll_bytes: int) -> None:
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.date, self.roll_bytes = shard, date, roll_bytes
        self.done: list[dict[str, object]] = []
        self.stream = None

    def write(self, packed: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.shard:05d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.root}/{self.name}"
            self.files.create_dir(self.root)
            self.stream, self.digest, self.size, self.records = self.files.open_output_stream(self.temporary, compression=None), hashlib.sha1(), 0, 0
            self.put(record("warcinfo", {"WARC-Record-ID": record_id(self.name), "WARC-Date": self.date, "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self.put(packed)
        self.records += 1
        if self.size >= self.roll_bytes:
            self.close()

    def put(self, packed: bytes) -> None:
        self.stream.write(packed)
        self.digest.update(packed)
        self.size += len(packed)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None
            self.done.append({"name": self.name, "temporary": self.temporary, "records": self.records, "bytes": self.size, "sha1": base32(self.digest.digest())})


def _writer(temporary: str, date: str, roll_bytes: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder, files, shard, mark, copies = f"{temporary}/{uuid.uuid4()}", None, None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.shard != shard:
                    if files:
                        files.close()
                        yield pd.DataFrame(files.done)
                    shard, files = row.shard, ShardFiles(folder, row.shard, date, roll_bytes)
                page = row.page_id
                if row.marker:
                    mark, copies = (page, row.digest, row.keeper), 0
                    continue
                shared = mark is not None and mark[:2] == (page, row.digest)
                revisit = shared and (mark[2] != page or copies > 0)
                copies += 1
                digest = base32(bytes.fromhex(row.digest))
                files.write(page_record(page, row.url, row.payload, digest, date, copies if revisit else 0, mark[2] if revisit else None))
        if files:
            files.close()
            yield pd.DataFrame(files.done)

    return write


def _commit(folder: str):
    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch["name"], batch["temporary"]):
                # A repeated task finds its files renamed already.
                if files.get_file_info(temporary).type != fs.FileType.NotFound:
                    files.move(temporary, f"{root}/{name}")
            yield batch.drop(columns="temporary")

    return rename


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Writes every page to archives in the new ``folder`` and returns its manifest.

    The folder must be one that all executors share. A null payload is empty, a
    null url becomes ``about:blank``, and a row with a null id has a record
    without id. Of rows repeated with id and payload, one is the response. An
    empty table gives an empty manifest. Manifest: name, records, bytes, sha1.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    temporary = f"{folder}/_temporary"
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    keys = rows.select("page_id", "digest", F.octet_length("payload").alias("size")).checkpoint()
    total, count = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("page_id")).first()
    shards = int(min(MAX_SHARDS, max(1, -(-total // shard_bytes))))
    drawn = lowest_hashes(keys.select("page_id").dropna(), "page_id", shards * SAMPLES_PER_SHARD, count).collect()
    sample = sorted(r.page_id for r in drawn)
    cuts = np.array(sample[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD])

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    shared = keys.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("page_id").alias("keeper")).where("n > 1").drop("n").checkpoint()
    markers = keys.select("page_id", "digest").distinct().join(shared, "digest").withColumn("marker", F.lit(True))
    sorted_rows = (
        rows.withColumn("marker", F.lit(False))
        .unionByName(markers, allowMissingColumns=True)
        .withColumn("shard", range_of(F.coalesce("page_id", F.lit(0).cast(rows.schema["page_id"].dataType))))
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "page_id", "digest", F.desc("marker"))
        .withColumns({c: F.col(c).cast("string") for c in ("page_id", "keeper")})
    )
    written = sorted_rows.mapInPandas(_writer(temporary, date, roll_bytes), "name string, temporary string, records long, bytes long, sha1 string")
    written.write.parquet(f"{temporary}/written")
    staged = spark.read.parquet(f"{temporary}/written")
    staged.mapInPandas(_commit(folder), "name string, records long, bytes long, sha1 string").write.parquet(f"{folder}/manifest")
    files, root = fs.FileSystem.from_uri(temporary)
    files.delete_dir(root)
    return spark.read.parquet(f"{folder}/manifest")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    with gzip.GzipFile(fileobj=stream) as content:
        while content.readline():
            headers = {}
            while (line := content.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[name] = value
            block = content.read(int(headers["Content-Length"]))
            content.read(4)
            yield headers, block


def _page_row(headers: dict[str, str], block: bytes, payloads: bool) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    response = headers["WARC-Type"] == "response"
    return (
        headers.get("Page-ID"),
        headers["WARC-Target-URI"],
        len(payload) if response else int(head.rpartition(b": ")[2]),
        base32(hashlib.sha1(payload).digest()) if response else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        headers["WARC-Type"],
        headers.get("Refers-To-Page-ID"),
        payload if payloads and response else None,
    )


def read_archives(spark: SparkSession, folder: str, id_type: str = "long", payloads: bool = True) -> DataFrame:
    """One row for each page record of the archives in ``folder``.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to
    and payload, which is null for revisits and without ``payloads``.
    """
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["name"]):
            rows = []
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for headers, block in records_of(stream):
                    if headers["WARC-Type"] != "warcinfo":
                        rows.append(_page_row(headers, block, payloads))
                    if len(rows) >= RECORDS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    manifest = spark.read.parquet(f"{folder}/manifest").select("name")
    spread = manifest.repartition(max(1, manifest.count()), "name")
    found = spread.mapInPandas(read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
