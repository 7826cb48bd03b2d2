"""URL rules looked up in a memory-mapped, sorted array of hashes.

Every rule (a host with all its subdomains and the beginning of a path) is one
key. The keys' 64-bit hashes form a sorted array in a file, with the keys
themselves beside it. Executors map the file into memory instead of loading it,
so all Python processes of a machine share one copy. For a URL, each of its host
suffixes is combined with each path beginning that rules use; the hashes of a
whole batch are found by one vectorised binary search per combination, and a hit
counts only if the stored key equals the text that was asked for.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import checkpoint_dir

MAX_RULES = 2_000_000

# Verdict and key of each rule.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def digest_file(rules: tuple[tuple[str, str], ...]) -> bytes:
    """The rules as one file: counts, path lengths, sorted hashes, key ends, verdicts and keys.

    Several rules with the same key count as the last of them.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules exceed the limit of {MAX_RULES} for one array")
    verdicts = {key.encode(): verdict == "block" for verdict, key in rules}
    hashes = np.array([xxhash.xxh64_intdigest(key) for key in verdicts], dtype="<u8")
    order = np.argsort(hashes, kind="stable")
    keys = [list(verdicts)[i] for i in order] if len(verdicts) else []
    lengths = np.unique([len(key) - key.index(b"/") for key in keys]).astype("<u8")
    ends = np.cumsum([len(key) for key in keys], dtype="<u8")
    blocks = np.array([verdicts[key] for key in keys], dtype="<u8")
    head = np.array([len(keys), len(lengths)], dtype="<u8")
    return b"".join([*(part.tobytes() for part in (head, lengths, hashes[order], ends, blocks)), *keys])


@dataclass(frozen=True)
class DigestArray:
    """The rule file, mapped into memory."""

    lengths: np.ndarray
    hashes: np.ndarray
    ends: np.ndarray
    blocks: np.ndarray
    keys: np.ndarray

    @classmethod
    def open(cls, path: str) -> DigestArray:
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count, lengths = (int(n) for n in data[:16].view("<u8"))
        stops = 16 + 8 * np.cumsum([0, lengths, count, count, count])
        parts = [data[a:b].view("<u8") for a, b in zip(stops[:-1], stops[1:], strict=True)]
        return cls(*parts, data[stops[-1] :])

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The place of every wanted key in the array, or -1."""
        found = np.full(len(wanted), -1, dtype=np.int64)
        hashes = np.array([xxhash.xxh64_intdigest(key) for key in wanted], dtype="<u8")
        places = np.searchsorted(self.hashes, hashes)
        near = np.flatnonzero(places < len(self.hashes))
        for i in near[self.hashes[places[near]] == hashes[near]]:
            at = int(places[i])
            while at < len(self.hashes) and self.hashes[at] == hashes[i]:
                if self.key(at) == wanted[i]:
                    found[i] = at
                    break
                at += 1
        return found

    def key(self, at: int) -> bytes:
        return self.keys[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])].tobytes()


def longest_rules(urls: list[tuple[str, str]], array: DigestArray) -> np.ndarray:
    """The place of the longest fitting rule of every (host, path), or -1.

    Equally long rules that differ in their host go to the longer host.
    """
    asked, owners = [], []
    for number, (host, path) in enumerate(urls):
        labels, path = host.encode(), path.encode()
        while labels:
            for length in array.lengths:
                if len(path) >= length:
                    asked.append(labels + path[: int(length)])
                    owners.append(number)
            labels = labels.partition(b".")[2]
    best = np.full(len(urls), -1, dtype=np.int64)
    longest = np.zeros(len(urls), dtype=np.int64)
    for i, place in enumerate(array.find(asked)):
        if place >= 0 and len(asked[i]) > longest[owners[i]]:
            best[owners[i]], longest[owners[i]] = place, len(asked[i])
    return best


def share_file(spark: SparkSession, content: bytes) -> str:
    """Put ``content`` into the shared checkpoint folder and have executors fetch it; returns its name.

    The file is written through Hadoop's file system, so the folder may be on any store.
    """
    name = f"url-rules-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


_arrays: dict[str, DigestArray] = {}


def matching_rule(host: Column, path: Column, file_name: str) -> Column:
    """A struct of ``rule`` (null if none fits) and ``block`` for host and path columns."""

    @F.arrow_udf("struct<rule:string,block:boolean>")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if file_name not in _arrays:
            _arrays[file_name] = DigestArray.open(SparkFiles.get(file_name))
        array = _arrays[file_name]
        places = longest_rules(list(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)), array)
        rules = [array.key(int(at)).decode() if at >= 0 else None for at in places]
        blocks = [bool(array.blocks[at]) if at >= 0 else False for at in places]
        return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(blocks)], names=["rule", "block"])

    return match(host, path)


def judged_urls(urls: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    The host has A-Z in lower case. A null URL, or one without ``://``, has an
    empty host and path. URLs that no rule lists are allowed. Columns of
    ``urls`` with these four names are replaced.
    """
    file_name = share_file(urls.sparkSession, digest_file(rules))
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"

    def part(number: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col(url), address, number), F.lit(""))

    host = F.translate(part(1), ascii_uppercase, ascii_lowercase)
    found = urls.withColumn("rule", F.struct(host.alias("host"), part(2).alias("path")))
    matched = found.withColumn("verdict", matching_rule(F.col("rule.host"), F.col("rule.path"), file_name))
    return matched.withColumns(
        {
            "host": F.col("rule.host"),
            "path": F.col("rule.path"),
            "rule": F.col("verdict.rule"),
            "verdict": F.when(F.col("verdict.block"), "block").otherwise("allow"),
        }
    )


def verdicts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict")
