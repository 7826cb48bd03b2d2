"""Writing pages to WARC archives and reading archives back, damaged ones included.

Archives are written by Spark's text writer with the record terminator as line
separator, so they work on any store and survive lost executors like any other
Spark output. Pages with the same payload are stored once; the others refer to it.
In compressed archives every record is a gzip member of its own, so damage to one
leaves the others readable.

The reader checks every record: version line, headers, length, terminator and
payload digest. When a check fails it searches for the next gzip member or
version line that begins a sound record, goes on from there, and reports the
bytes in between as a gap with the reason.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tradelake.session import scratch_root

_END = b"\r\n\r\n"
_LINE = "\r\n"
_VERSION = re.compile(rb"WARC/1\.[0-9]+\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "path string, offset long, length long, problem string, record_id string, record_type string, url string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 digest of a string or binary column."""
    hexadecimal = F.sha1(payload)
    fives = [F.conv(F.substring(hexadecimal, 1 + 5 * k, 5), 16, 32) for k in range(8)]
    digits = F.concat(*[F.lpad(five, 4, "0") for five in fives])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", ascii_uppercase + "234567")


def with_roles(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``digest``, ``payload_bytes`` and ``refers_to`` to ``id, url, payload``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id keeps its payload; ``refers_to`` of the others names it.
    Equal rows with that id all keep theirs. A null id comes before any other.
    """
    sized = pages.select(
        "id", "url", F.coalesce("payload", F.lit("")).alias("payload")
    ).withColumns({"digest": base32_sha1(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    newest = sized.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("newest"))
    older = F.col("id").isNull() | (F.col("id") < F.col("newest"))
    return sized.join(newest, "digest", "left").withColumn("refers_to", F.when(older, F.col("newest"))).drop("newest")


def record(kept: DataFrame) -> Column:
    """The text of one WARC record, without its terminator, from the columns of ``with_roles``."""

    def header(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_LINE))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"),
        header("Content-Length", kept.payload_bytes.cast("string")),
        F.lit(_LINE),
    )
    revisit = kept.refers_to.isNotNull()
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(kept.payload))
    referring = F.concat(header("WARC-Refers-To", name(kept.refers_to)), header("WARC-Profile", _PROFILE))
    return F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(kept.id)),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace(kept.url, r"[\x00-\x20]", "%20")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), kept.digest)),
        F.coalesce(F.when(revisit, referring), F.lit("")),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_LINE),
        block,
    )


@F.arrow_udf(BinaryType())
def _member(records: pa.Array) -> pa.Array:
    """Each record, with its terminator, as a gzip member without its last byte, which is zero.

    That byte is the highest of the content's size. Where it is not zero, an
    empty member follows, whose size is.
    """
    members = []
    for value in records.cast(pa.binary()):
        member = gzip.compress(value.as_py() + _END, 6, mtime=0)
        members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
    return pa.array(members, pa.binary())


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, compression: str = "none") -> None:
    """Write ``id, url, payload`` (text; null counts as empty) as WARC archives into the folder ``path``.

    ``compression`` is ``none`` or ``gzip``.
    """
    if compression not in ("none", "gzip"):
        raise ValueError(f"unknown compression: {compression}")
    kept = with_roles(pages, min_revisit_bytes)
    value, separator = record(kept), _LINE * 2
    if compression == "gzip":
        # The text writer needs a separator: it is the last byte of every member.
        value, separator = _member(value).cast("string"), "\0"
    kept.select(value.alias("value")).write.option("lineSep", separator).option("compression", "none").text(path)


class Damaged(ValueError):
    """A record or gzip member that fails a check; the message names the check.

    ``content`` is what a damaged member held up to the place where unpacking failed.
    """

    content = b""


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that begins at ``at`` and the place behind it; raises ``Damaged`` if it isn't sound."""
    if not _VERSION.match(data, at):
        raise Damaged("version")
    stop = data.find(_END, at)
    if stop < 0:
        raise Damaged("header")
    lines = data[at:stop].decode("utf-8", "replace").split(_LINE)[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("length")
    begin = stop + len(_END)
    end = begin + int(length)
    if data[end : end + len(_END)] != _END:
        raise Damaged("terminator")
    block, kind = data[begin:end], fields.get("warc-type")
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(_END)
        sizes = [line[15:] for line in http.decode("latin-1").lower().split(_LINE) if line.startswith("content-length:")]
        size = int(sizes[0]) if sizes and sizes[0].strip().isdecimal() else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and digest and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
        raise Damaged("digest")
    found = {
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": size if kind == "revisit" else len(block),
        "payload": None if kind == "revisit" else block,
    }
    return found, end + len(_END)


def unpack_member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and the place behind it."""
    unpacker, parts, place = zlib.decompressobj(31), [], at
    damage = Damaged("member")
    while not unpacker.eof:
        piece = data[place : place + (1 << 20)]
        if not piece:
            damage.content = b"".join(parts)
            raise damage
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error as error:
            damage.content = b"".join([*parts, *_until_damage(before, piece)])
            raise damage from error
        place += len(piece)
    return b"".join(parts), place - len(unpacker.unused_data)


def _until_damage(unpacker, piece: bytes) -> Iterator[bytes]:
    """What can be unpacked of a damaged piece, byte by byte."""
    for place in range(len(piece)):
        try:
            yield unpacker.decompress(piece[place : place + 1])
        except zlib.error:
            return


def _rescued(content: bytes) -> list[dict]:
    """The sound records in the content of a damaged member.

    Digests do not cover headers, so a record counts only if another one begins
    right behind it: up to there the content was still, or again, in order.
    """
    found = [r for r in salvage(content, False) if "problem" not in r]
    return [r for r in found if content.startswith(b"WARC/1.", r["offset"] + r["length"])]


def salvage(data: bytes, packed: bool | None = None) -> Iterator[dict]:
    """Every sound record of an archive, and a row with a ``problem`` for every gap between them.

    Offsets are places in ``data``; records of one gzip member share the member's.
    Records rescued from a damaged member share the place of its gap.
    """
    packed = data.startswith(b"\x1f\x8b") if packed is None else packed
    sign, at = (b"\x1f\x8b\x08" if packed else b"WARC/1."), 0
    while at < len(data):
        begin, problem, rescued = at, None, []
        while True:
            try:
                content, end = unpack_member(data, begin) if packed else parse_record(data, begin)
                inner = list(salvage(content, False)) if packed else [content]
                break
            except Damaged as damage:
                problem = problem or str(damage)
                rescued += _rescued(damage.content)
                begin = data.find(sign, begin + 1)
                if begin < 0:
                    break
        stop = begin if begin >= 0 else len(data)
        if problem:
            for found in [*rescued, {"problem": problem}]:
                yield found | {"offset": at, "length": stop - at}
        if begin < 0:
            return
        for found in inner:
            yield found | {"offset": begin, "length": end - begin}
        at = end


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records below ``path``, and all quarantined gaps, with the columns ``RECORDS``.

    Gaps have a ``problem``: the check that failed where the gap begins. One task
    reads whole archives, one at a time, so an archive must fit into its memory.
    """
    schema = pa.schema(
        [
            *((n, pa.string()) for n in ("path",)),
            *((n, pa.int64()) for n in ("offset", "length")),
            *((n, pa.string()) for n in ("problem", "record_id", "record_type", "url", "refers_to", "payload_digest")),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    size += found.get("payload_bytes") or 0
                    rows.append(found | {"path": name.as_py()} | ({} if payloads else {"payload": None}))
                    if size > 1 << 24 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list the records."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = scratch_root(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path, compression="gzip")

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return read_archives(spark, path, payloads=False).where("problem is null").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
