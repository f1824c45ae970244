"""URL filter by a sorted digest array.

Allow and block rules such as ``example.com/en/`` are kept as a sorted array of
64-bit xxhash keys beside their full strings. Spark copies the index files to
each executor once, tasks memory-map them, look up every host suffix and path
prefix of a batch of URLs in one vectorised binary search, and compare the
stored strings, so a hash collision cannot decide a verdict.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest rule list, in bytes of text, that is copied to the executors.
MOST_BYTES = 1 << 30
PARTS = ("keys", "ends", "texts", "blocked", "path_lengths")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path: the host ends at ``/``, ``?`` or ``#``, the path at ``?`` or ``#``.

    Letters A-Z of the host are lower-cased. Null and URLs without ``://`` give
    two empty strings.
    """
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def write_index(rules: Iterable[tuple[str, str]], stem: str) -> None:
    """Write (verdict, rule) pairs as a sorted digest array, in files that begin with ``stem``.

    Equal rules are merged; one rule with both verdicts is an error.
    """
    verdicts: dict[str, str] = {}
    for verdict, rule in rules:
        if verdict not in ("allow", "block") or verdicts.setdefault(rule, verdict) != verdict:
            raise ValueError(f"rule {rule!r} needs one verdict, allow or block")
    texts = [rule.encode() for rule in verdicts]
    if sum(map(len, texts)) > MOST_BYTES:
        raise ValueError(f"the rules have more than {MOST_BYTES} bytes")
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64)
    order = np.argsort(keys, kind="stable")
    np.save(f"{stem}.keys.npy", keys[order])
    np.save(f"{stem}.ends.npy", np.cumsum([0, *(len(texts[i]) for i in order)]))
    np.save(f"{stem}.texts.npy", np.frombuffer(b"".join(texts[i] for i in order), dtype=np.uint8))
    np.save(f"{stem}.blocked.npy", np.array([v == "block" for v in verdicts.values()], dtype=bool)[order])
    lengths = {len(rule) - len(rule.partition("/")[0]) for rule in verdicts}
    np.save(f"{stem}.path_lengths.npy", np.array(sorted(lengths, reverse=True), dtype=np.int64))


class Index:
    """Memory-mapped rules."""

    def __init__(self, stem: str) -> None:
        self.keys, self.ends, self.texts, self.blocked, self.path_lengths = (
            np.load(f"{stem}.{part}.npy", mmap_mode="r") for part in PARTS)

    def judge(self, places: list[tuple[str, str]]) -> list[tuple[str | None, str]]:
        """(rule, verdict) of each (host, path); without a rule (None, 'allow').

        Of all rules that fit, the longest wins, and of equally long ones that with
        the longer host.
        """
        probes, owners = [], []
        lengths = self.path_lengths.tolist()
        for i, (host, path) in enumerate(places):
            own, suffix = [], host
            while suffix:
                own += [(len(suffix) + n, len(suffix), suffix + path[:n]) for n in lengths if n <= len(path)]
                suffix = suffix.partition(".")[2]
            own.sort(reverse=True)
            probes += [p.encode("utf-8", "replace") for _, _, p in own]
            owners += [i] * len(own)
        verdicts: list[tuple[str | None, str]] = [(None, "allow")] * len(places)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, probes), dtype=np.uint64, count=len(probes))
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        for k in np.flatnonzero(first < last).tolist():
            if verdicts[owners[k]][0] is None:
                for at in range(first[k], last[k]):
                    if self.texts[self.ends[at]:self.ends[at + 1]].tobytes() == probes[k]:
                        verdicts[owners[k]] = probes[k].decode(), "block" if self.blocked[at] else "allow"
        return verdicts


def share_index(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Index the rules and let Spark copy the files to every executor.

    Returns the name with which the files begin in the tasks. The local folder
    only hands them to Spark.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    stem = os.path.join(tempfile.mkdtemp(), name)
    write_index(rules, stem)
    for part in PARTS:
        spark.sparkContext.addFile(f"{stem}.{part}.npy")
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` are (verdict, rule) pairs; a rule is a host and a path prefix and
    fits all subdomains. URLs that no rule fits are allowed, with a null rule, as
    are null URLs and those without a host. Repeated rows and null ids are kept;
    an empty table gives an empty result; other columns are ignored.
    """
    name = share_index(pages.sparkSession, rules)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(SparkFiles.get(name))
        for batch in batches:
            places = [split_url(url) for url in batch.column(1).to_pylist()]
            verdicts = index.judge(places)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[i] for x in rows], pa.string()) for rows in (places, verdicts)
                                    for i in (0, 1))],
                names=["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"))
    return rows.mapInArrow(each, "page_id long, host string, path string, rule string, verdict string")
