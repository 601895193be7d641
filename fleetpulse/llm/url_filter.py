"""URL filter: allow and block rules for hosts and paths, in a sorted digest array.

Rules are strings like ``example.com/en/``.  A rule fits its host, all
subdomains of it, and every path that starts with the rule's path; the
longest fitting rule decides.  The rules are compiled once into one file of
sorted 64-bit digests and the full rule strings.  Each executor fetches the
file, and its workers memory-map it, so a long list takes no heap and only
the pages that are probed are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import scratch_dir

#: Longest rule file that is sent to the executors, in bytes.
MAX_FILE_BYTES = 2 << 30


class DigestArray:
    """Strings found by binary search over their sorted 64-bit digests.

    The file holds the number of strings, the digests, a value and an end
    offset for each string, and the strings' UTF-8 bytes, all in the order of
    the digests.
    """

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n = int(raw[:8].view(np.int64)[0])
        at = 8 + np.arange(4) * 8 * n
        self.digests = raw[at[0]:at[1]].view(np.uint64)
        self.values = raw[at[1]:at[2]].view(np.int64)
        self.ends = raw[at[2]:at[3]].view(np.int64)
        self.strings = raw[at[3]:]

    @staticmethod
    def pack(entries: Mapping[str, int]) -> bytes:
        """The file's content for strings and their values."""
        keys = sorted((xxhash.xxh3_64_intdigest(k.encode()), k.encode(), v)
                      for k, v in entries.items())
        columns = [np.array([k[0] for k in keys], np.uint64),
                   np.array([k[2] for k in keys], np.int64),
                   np.cumsum([len(k[1]) for k in keys], dtype=np.int64)]
        return b"".join([np.int64(len(keys)).tobytes(), *(c.tobytes() for c in columns),
                         *(k[1] for k in keys)])

    def string(self, i: int) -> bytes:
        return self.strings[self.ends[i - 1] if i else 0:self.ends[i]].tobytes()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The position of each key, or -1.  Equal digests are told apart by
        the stored strings."""
        digests = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(keys), -1)
        n = len(self.digests)
        for i in np.flatnonzero(at < n):
            j = at[i]
            while j < n and self.digests[j] == digests[i]:
                if self.string(j) == keys[i]:
                    found[i] = j
                    break
                j += 1
        return found


def publish_rules(spark: SparkSession, rules: Mapping[str, str],
                  folder: str | None = None) -> str:
    """Compile rules (``host/path`` to ``allow`` or ``block``) and hand the
    file to all executors; the returned name finds it there.

    Rule hosts are lower case.  The list is configuration that the caller
    holds in memory; a file of more than ``MAX_FILE_BYTES`` is refused.
    """
    if bad := [r for r, verdict in rules.items() if "/" not in r or verdict not in ("allow", "block")]:
        raise ValueError(f"not a host with a path and a verdict: {bad[:3]}")
    entries = {rule: int(verdict == "block") for rule, verdict in rules.items()}
    hosts: dict[str, int] = {}
    for rule in rules:  # a host's own entry tells the longest path to try
        host, _, path = rule.partition("/")
        hosts[host] = max(hosts.get(host, 0), len(path.encode()) + 1)
    content = DigestArray.pack(entries | hosts)
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"the rules take {len(content)} bytes, more than {MAX_FILE_BYTES}")
    name = f"url-rules-{uuid.uuid4().hex}"
    target = f"{folder or scratch_dir(spark, 'url_filter')}/{name}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(target)
    return name


def judge_urls(pages: DataFrame, rules: Mapping[str, str], key: str = "page_id",
               url: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on each row's URL: ``key, host, path, rule, verdict``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, with A-Z in lower case; the path goes on up to ``?``, ``#`` or
    the end.  Both are empty for a null URL and one without ``://``.  Where
    no rule fits, ``rule`` is null and the verdict is ``default``.  Each row
    is judged on its own, so repeated rows and null keys stay as they are.
    """
    name = publish_rules(pages.sparkSession, rules)
    rest = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select(F.col(key).alias("key"), F.coalesce(lower, F.lit("")).alias("host"),
                         F.coalesce(path, F.lit("")).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestArray(os.path.join(SparkFiles.get(name)))
        for batch in batches:
            best = longest_rules(index, batch["host"].to_pylist(), batch["path"].to_pylist())
            rule = [None if i < 0 else index.string(i).decode() for i in best]
            verdict = [default if i < 0 else ("allow", "block")[index.values[i]] for i in best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                ["key", "host", "path", "rule", "verdict"])

    kind = dict(parts.dtypes)["key"]
    out = parts.mapInArrow(
        judge, f"key {kind}, host string, path string, rule string, verdict string")
    return out.withColumnRenamed("key", key)


def longest_rules(index: DigestArray, hosts: list[str], paths: list[str]) -> list[int]:
    """The position of the longest rule that fits each URL, or -1."""
    owner, suffixes = [], []
    for i, host in enumerate(hosts):
        name = host.encode()
        while name:
            owner.append(i)
            suffixes.append(name)
            name = name.partition(b".")[2]
    found = index.find(suffixes)
    tried, keys = [], []
    for j in np.flatnonzero(found >= 0):
        path = paths[owner[j]].encode()
        for n in range(1, min(len(path), int(index.values[found[j]])) + 1):
            tried.append(owner[j])
            keys.append(suffixes[j] + path[:n])
    best, length = [-1] * len(hosts), [0] * len(hosts)
    for i, key, at in zip(tried, keys, index.find(keys)):
        if at >= 0 and len(key) > length[i]:
            best[i], length[i] = int(at), len(key)
    return best
