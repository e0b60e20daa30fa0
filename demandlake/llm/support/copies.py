"""Exact deduplication helpers, so that expensive stages process each distinct text once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, md5, unhex

from demandlake.llm.support.joins import join_lookup


def text_digest() -> Column:
    """Return the 128-bit MD5 ``digest`` of the ``text`` column. Null is treated as empty."""
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def attach_distinct_texts(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``text`` to each row of a materialized (digest, copies, ...) catalog."""
    joined = join_lookup(
        docs.select(text_digest(), "text"), catalog, ["digest"], "copies"
    )
    return joined.where("copies = 1").unionByName(
        joined.where("copies > 1").dropDuplicates(["digest"])
    )
