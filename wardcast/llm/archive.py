"""Web archives (WARC): write pages, read them back, and index their captures in URL order."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardcast.llm.common import stored
from wardcast.session import run_path

END = "\r\n"
TIME = "yyyy-MM-dd'T'HH:mm:ss'Z'"
#: Smaller payloads are always stored whole.
LEAST_BYTES = 100
INDEX = "url_key string, captured string, page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, archive string, place int"
LENGTH = re.compile(rb"(?:^|\r\n)Content-Length: (\d+)")


def _header(name: str, value: Column) -> Column:
    """A header line, left out if its value is null. Control characters would end the line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " "), F.lit(END)), F.lit(""))


def write_archives(pages: DataFrame, per_file: int = 4000) -> str:
    """Write every page as a record of a gzip-compressed WARC file and return the folder.

    `pages` needs page_id, url and html, and may have a timestamp `captured`; without one, or
    where it is null, the record is dated page_id seconds after the year 2000. Of pages with
    equal payloads of `LEAST_BYTES` or more, the one with the smallest page_id is stored whole;
    the others become revisit records, whose payload length and digest stand in their headers.
    A null html is an empty payload, a null url leaves its header out. A file has at most
    `per_file` records. Spark writes the files, so any storage it knows will do.
    """
    default = F.timestamp_seconds(F.lit(946_684_800) + F.coalesce(F.col("page_id"), F.lit(0)))
    captured = F.coalesce(F.col("captured"), default) if "captured" in pages.columns else default
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), captured.alias("captured"), F.octet_length(html).alias("n"), F.sha2(html.cast("binary"), 256).alias("digest"))
    repeated = rows.where(F.col("n") >= LEAST_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    rows = rows.join(repeated.select("digest", "first"), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.coalesce("page_id", F.lit(-1)) != F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("n"), F.lit(END + END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.date_format("captured", TIME)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response" + END),
        _header("Content-Length", F.octet_length(block)),
        F.lit(END),
        block,
    )
    folder = run_path(pages.sparkSession, "archives")
    # A record ends with two line ends, which is what the writer puts after each row.
    rows.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)
    return folder


def url_key(url: str | None) -> str:
    """A key that sorts URLs by site: host names reversed, no scheme, `www` or fragment, lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return (url or "").lower()
    names = host.removeprefix("www.").split(".")[::-1]
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return ",".join(names) + port + ")" + (parts.path or "/") + query


def records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and content block of each record of an uncompressed archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        head = data[at : start - 4]
        length = int(LENGTH.search(head)[1])
        fields = dict(line.split(": ", 1) for line in head.decode().split(END)[1:])
        yield fields, view[start : start + length]
        at = start + length + 4


def _captures(path: str, data: bytes) -> pd.DataFrame:
    """The captures of one archive in the order of URL key, time and page: a sorted run."""
    rows = []
    for fields, block in records(data):
        http, payload = bytes(block).split(b"\r\n\r\n", 1)
        page, origin = (fields.get(n, "").removeprefix("<urn:page:").removesuffix(">") for n in ("WARC-Record-ID", "WARC-Refers-To"))
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        whole = fields["WARC-Type"] == "response"
        if whole and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{path}: the payload of page {page} differs from its digest")
        size = len(payload) if whole else int(LENGTH.search(http)[1])
        url = fields.get("WARC-Target-URI")
        rows.append((url_key(url), fields["WARC-Date"], int(page) if page else None, url, fields["WARC-Type"], size, digest, int(origin) if origin else None, path))
    rows.sort(key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0))
    table = pd.DataFrame(rows, columns=["url_key", "captured", "page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "archive"])
    return table.astype({"page_id": "Int64", "refers_to": "Int64"}).assign(place=range(len(rows)))


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives and index each as a run of captures in URL order, `place` by `place`."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield _captures(path, gzip.decompress(content))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.where("length > 0").select("path", "content").mapInPandas(of, INDEX)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, the winner moves up.

    The next item costs one match per level.
    """

    def __init__(self, runs: list[list[tuple]]) -> None:
        self.runs, self.at, self.k = runs, [0] * len(runs), len(runs)
        self.losers = [-1] * self.k
        self.winner = self._play(1) if self.k > 1 else 0

    def _less(self, a: int, b: int) -> bool:
        """Whether run a's next item comes before run b's; an empty run is last."""
        if self.at[a] == len(self.runs[a]):
            return False
        return self.at[b] == len(self.runs[b]) or self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def _play(self, node: int) -> int:
        if node >= self.k:
            return node - self.k
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._less(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        for _ in range(sum(map(len, self.runs))):
            run = self.winner
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            node = (run + self.k) // 2
            while node:
                if self._less(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_runs(runs: DataFrame, per_range: int = 200_000) -> DataFrame:
    """Merge sorted runs of captures into one index in the order of URL key, time and page.

    Spark deals the captures into ranges of the whole key, of about `per_range` captures each,
    so even the captures of one URL can be spread. In a range, what came from each archive is
    still a sorted run, and a loser tree merges them. Returns the columns of `runs` without
    `place`, plus `position`: it rises over the whole index, with gaps between ranges.
    """
    runs = stored(runs, "capture-runs")
    spark = runs.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // per_range))
    dealt = runs.repartitionByRange(ranges, "url_key", "captured", "page_id").withColumn("range", F.spark_partition_id())
    names = [n for n in runs.columns if n != "place"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        by_archive: dict[str, list[tuple]] = {}
        keys = zip(*(table.column(c).to_pylist() for c in ("archive", "url_key", "captured", "page_id", "place")), strict=True)
        for i, (path, url, captured, page, place) in enumerate(keys):
            by_archive.setdefault(path, []).append((place, (url, captured, page is not None, page or 0, i)))
        # The shuffle may have changed the order in which the captures of an archive arrive.
        runs = [[key for _, key in sorted(run)] for run in by_archive.values()]
        order = [key[-1] for key in LoserTree(runs)]
        start = table.column("range")[0].as_py() << 40
        merged = table.select(names).take(order).append_column("position", pa.array(range(start, start + len(order)), pa.int64()))
        yield from merged.combine_chunks().to_batches(max_chunksize=10_000)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema if f.name != "place")
    return dealt.mapInArrow(merge, schema + ", position bigint")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives, read them back and return the merged index of their captures.

    One row per row of `pages`, with page_id, payload_bytes and payload_digest (SHA-256) of the
    full payload, record_type and refers_to (the page that a revisit repeats). Rows that repeat a
    page_id each have a record; those of the smallest page_id with a payload are all stored whole.
    """
    return merge_runs(read_runs(pages.sparkSession, write_archives(pages)))
