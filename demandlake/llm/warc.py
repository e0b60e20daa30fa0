"""Read and write web archives as seekable Zstandard bundles of WARC records.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id
to its bundle, its frame and its offset within that frame. Tasks write the bundles and Spark commits
the index. Readers use the index, so orphan files from failed attempts are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
)

from demandlake.llm.formats.seekable_zstd import BundleReader, BundleWriter
from demandlake.llm.formats.warc_records import (
    Capture,
    Record,
    format_record,
    parse_records,
)
from demandlake.llm.support import files
from demandlake.llm.support.joins import join_lookup
from demandlake.llm.support.tasks import (
    Batches,
    Columns,
    map_partitions,
    get_shuffle_partitions,
    slice_batches,
)
from demandlake.sources import paths
from demandlake.sources.scratch import materialize, working_scope

INDEX_SCHEMA = "record_id STRING, page_id BIGINT, frame INT, offset BIGINT, length BIGINT, bundle STRING"
RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, payload_bytes BIGINT, "
    "payload_digest STRING, refers_to BIGINT, refers_to_record STRING, payload BINARY"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 64 << 20,
    level: int = 3,
) -> None:
    """Write one record per (page_id, url, html) row. ``folder`` must not contain an archive yet.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first page by id (nulls last), then URL, is stored
    as a response record and the rest as revisit records. Exact duplicate rows produce identical
    records with the same id. Other columns are ignored. Empty input produces an archive with no
    bundles.
    """
    folder = paths.absolute(pages.sparkSession, folder)
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_bundles,
        folder=f"{folder}/bundles",
        date=capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        new_bundle=partial(BundleWriter, frame_bytes, level),
        bundle_bytes=bundle_bytes,
    )
    with working_scope():
        captures_df = _with_originals(pages, min_revisit_bytes)
        map_partitions(captures_df, write_partition, INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations for an archive."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from an archive, verifying frame checksums and payload digests."""
    bundles_df = read_index(spark, folder).select("bundle").distinct()
    read_partition = partial(_read_bundles, folder=paths.absolute(spark, folder))
    return map_partitions(
        bundles_df.repartition(get_shuffle_partitions(spark)),
        read_partition,
        RECORD_SCHEMA,
    )


def fetch_records(ids_df: DataFrame, folder: str) -> DataFrame:
    """Fetch one record per distinct ``record_id`` in ``ids_df``, reading only the frames needed."""
    spark = ids_df.sparkSession
    locations_df = (
        read_index(spark, folder)
        .join(ids_df.select("record_id").distinct(), "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .repartition(get_shuffle_partitions(spark), "bundle")
        .sortWithinPartitions("bundle", "frame")
    )
    read_partition = partial(
        _read_indexed_records, folder=paths.absolute(spark, folder)
    )
    return map_partitions(locations_df, read_partition, RECORD_SCHEMA)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their payload, digest and, for duplicate payloads, ``original`` page."""
    payload = coalesce("html", lit("")).cast("binary")
    captures_df = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
    )
    precedence = struct(isnull("page_id").alias("no_id"), "page_id", "url")
    duplicates_df = (
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(precedence).alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return join_lookup(
        captures_df, materialize(duplicates_df, "payloads"), ["sha1"], "copies", "left"
    )


def _write_bundles(
    batches: Batches, folder: str, date: str, new_bundle: partial, bundle_bytes: int
) -> Iterator[Columns]:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    for bundle_index in count():
        bundle, index_rows = new_bundle(), []
        for row in rows:
            page = Capture(row["page_id"], row["url"], row["sha1"])
            original_row = row["original"] or row
            original = Capture(
                original_row["page_id"], original_row["url"], row["sha1"]
            )
            refers_to = None if original == page else original
            record = format_record(page, row["payload"], date, refers_to)
            index_rows.append(
                (page.record_id, page.page_id, *bundle.add(record), len(record))
            )
            if bundle.compressed_bytes >= bundle_bytes:
                break
        if not index_rows:
            return
        bundle_name = files.publish(folder, bundle_index, ".warc.zst", bundle.finish())
        columns = _columns(
            ("record_id", "page_id", "frame", "offset", "length"), index_rows
        )
        yield columns | {"bundle": [bundle_name] * len(index_rows)}


def _read_bundles(batches: Batches, folder: str) -> Iterator[Columns]:
    for batch in batches:
        for bundle_name in batch["bundle"].to_pylist():
            with files.open_file(f"{folder}/bundles/{bundle_name}") as file:
                bundle = BundleReader(file)
                for frame in range(bundle.n_frames):
                    yield _columns(Record._fields, parse_records(bundle.frame(frame)))


def _read_indexed_records(batches: Batches, folder: str) -> Iterator[Columns]:
    index_rows = (row for batch in batches for row in batch.to_pylist())
    for bundle_name, bundle_rows in groupby(index_rows, itemgetter("bundle")):
        with files.open_file(f"{folder}/bundles/{bundle_name}") as file:
            bundle = BundleReader(file)
            for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                content = bundle.frame(frame)
                records = (
                    content[row["offset"] : row["offset"] + row["length"]]
                    for row in frame_rows
                )
                yield _columns(Record._fields, parse_records(b"".join(records)))


def _columns(names: Iterable[str], rows: Iterable[tuple]) -> Columns:
    return dict(zip(names, map(list, zip(*rows))))
