"""Small synthetic corpora and brute-force reference implementations shared across tests."""

from __future__ import annotations

import random
import struct
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from demandlake.llm.sql import load_sql
from demandlake.llm.support.tokens import resolve_tokenizer_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "base",
    "before",
    "bucket",
    "copies",
    "count",
    "digest",
    "draw",
    "epoch",
    "facts",
    "ids",
    "kept",
    "key",
    "n_lines_dropped",
    "n_tokens",
    "n_words",
    "node",
    "path",
    "root",
    "row",
    "spans",
)


def make_doc(doc_id, text, lang="en", source="a"):
    return doc_id, text, lang, source, None if text is None else len(text)


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame with the rows spread over several partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioustnré", k=rng.randint(3, 8))) for _ in range(count)
    ]


def make_prose(num_words, seed):
    return " ".join(words(num_words, seed)) + "."


def make_edge_case_documents():
    """Build rows with nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    return [
        make_doc(900, None),
        make_doc(901, None, None, None),
        make_doc(902, ""),
        make_doc(903, " \n\t\x0b\x0c\r"),
        make_doc(904, "one"),
        make_doc(905, "ONE"),
        make_doc(906, "😀 Ünï code  \x00 İ. J̌ it's <|endoftext|>!"),
        make_doc(907, make_prose(30_000, 907), source=None),
        *[make_doc(908, make_prose(70, 908))] * 2,
        make_doc(908, make_prose(70, 909), lang=None),
        make_doc(None, make_prose(70, 910)),
        make_doc(None, make_prose(70, 908)),
        make_doc(-(2**63), make_prose(70, 911)),
    ]


def read_sample_rows(data_dir, name="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def fetch_sql_rows(name, **tables):
    with duckdb.connect() as connection:
        for view_name, df in tables.items():
            connection.register(view_name, df.toArrow())
        return connection.sql(load_sql(name)).fetchall()


@cache
def token_ids(text, end_id):
    """Return reference token IDs from the tokenizers library, followed by ``end_id``."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_component_ids(ids, edges):
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        merged = components[left] | components[right]
        for row in merged:
            components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


@cache
def _tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(None))
