"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. See each operator's docstring for how it handles nulls,
duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from demandlake.llm.line_dedup import drop_boilerplate_lines
from demandlake.llm.minhash import drop_near_duplicates
from demandlake.llm.mixing import mix_sources
from demandlake.llm.packing import pack_documents
from demandlake.llm.quality_rules import filter_by_policy
from demandlake.llm.queries import read_table
from demandlake.llm.recipe import SEQUENCE_END_ID, build_mixture_levels
from demandlake.llm.support.words import WORD_PATTERN
from demandlake.sources.scratch import releases_working_tables

# Mixing samples without replacement, so the token budget must be smaller than the corpus.
MIXTURE_TOKEN_RATIO = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null text."""
    return filter_by_policy(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    cleaned_df = drop_boilerplate_lines(_with_row_struct(docs))
    is_changed = col("n_lines_dropped") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = cleaned_df.where(~is_changed | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, matching the recipe's weights as closely as one epoch allows."""
    mixture_df = mix_sources(
        _with_row_struct(docs),
        build_mixture_levels(),
        corpus_share=MIXTURE_TOKEN_RATIO,
        max_epochs=1,
    )
    return mixture_df.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 4096-token sequences that each reflect the source mixture.

    Returns one row per segment, with its token ids and their checksum. Use ``assemble_sequences``
    to concatenate the segments.
    """
    return pack_documents(docs, end_id=SEQUENCE_END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


@releases_working_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = releases_working_tables(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns, plus the full record as a ``row`` struct.

    The struct protects the original columns from name collisions with those that operators add.
    """
    return docs.select("doc_id", "text", "lang", "source", struct("*").alias("row"))
