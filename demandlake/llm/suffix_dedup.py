"""Exact substring deduplication using a suffix array built by prefix doubling.

A full suffix array would shuffle one row per byte many times, so this one is sparse. It holds only
the suffixes selected by ``suffix_sample``, whose content-defined sampling picks the same suffixes
in every occurrence of a passage.

1. Sort the suffixes by seed. Equal seeds share a rank, and unique ones are dropped.
2. Pair each suffix with the one at its offset, sort and rerank the rank pairs, and double the
   offsets (Manber and Myers, 1993). Repeat until every suffix is either unique or known to repeat
   for the minimum length.
3. This finds each repeat except for a few bytes at either end. Windows that share a seed but are
   not yet covered are verified byte by byte, so the result matches that of a full suffix array.

Texts are shuffled once, during exact deduplication, and stored in buckets that all later joins
reuse. Their base positions are a fixed ``stride`` apart, so a single integer encodes both a text
and an offset within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    first,
    inline_outer,
    lit,
    md5,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from demandlake.llm.suffix_sample import (
    SHAPE_FIELDS,
    SPAN_SCHEMA,
    SUFFIX_SCHEMA,
    SuffixSampler,
)
from demandlake.llm.support.copies import text_digest
from demandlake.llm.support.expressions import bind
from demandlake.llm.support.joins import (
    MAX_HOT_KEYS,
    hash_bucket,
    join_lookup,
    materialize_bucketed,
    skew_join,
    with_prefix_sum,
)
from demandlake.llm.support.tasks import (
    map_slices,
    map_group_batches,
    short_lived_shuffles,
)
from demandlake.sources.scratch import materialize, releases_working_tables

# Maximum number of same-rank suffixes whose windows are compared in a single task.
MAX_GROUP_SIZE = 20_000

_SPAN_COLUMNS = ("position", "length")
_HOT_KEY_SAMPLE_FRACTION = 0.02


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` bytes that occur more than once.

    Texts are compared as UTF-8 bytes. Every occurrence is removed, including overlapping ones
    within a text, but matches never cross text boundaries. Each output row has ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` as half-open (start, end) ranges, and the ``kept``
    bytes, which may be split in the middle of a multi-byte character.

    Null text is treated as empty. Every row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. Other columns are ignored.
    """
    sampling = SuffixSampler(min_bytes)
    hashed_docs = docs.select(col("doc_id").cast("long"), text_digest(), "text")
    with short_lived_shuffles(docs.sparkSession):
        texts = _materialize_distinct_texts(hashed_docs)
        repeated_spans = _repeats(texts, sampling)
    unique_docs = _remove_spans(
        _join_to_texts(texts.where("copies = 1"), repeated_spans, "left")
    )

    # An exact duplicate is removed entirely if it is long enough, so these rows are small.
    full_span = when(col("n_bytes") >= min_bytes, array(_span(lit(0), col("n_bytes"))))
    duplicate_texts = materialize(
        _remove_spans(texts.where("copies > 1").withColumn("spans", full_span)),
        "copied",
    )
    duplicate_docs = join_lookup(
        hashed_docs.drop("text"), duplicate_texts.drop("doc_id"), ["digest"], "copies"
    )
    n_bytes = col("n_bytes").cast("long")
    return unique_docs.unionByName(duplicate_docs).select(
        "doc_id", n_bytes, "spans", "kept"
    )


def _materialize_distinct_texts(hashed_docs: DataFrame) -> DataFrame:
    """Store each distinct ``text`` as bytes, with its ``copies`` count and smallest ``doc_id``."""
    distinct_texts = hashed_docs.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        first(coalesce("text", lit("")).cast("binary")).alias("text"),
    )
    return materialize_bucketed(
        distinct_texts.withColumn("n_bytes", F.length("text")), "digest", "texts"
    )


def _join_to_texts(texts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``other`` to the bucketed texts on ``digest`` without shuffling or sorting the texts."""
    return texts.join(other.hint("shuffle_hash"), "digest", how)


def _remove_spans(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``kept`` bytes outside its ``spans``. Null spans become empty."""
    spans = coalesce("spans", array())

    def concat_kept_segments(text: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span.end), 0)
        ends = array_append(transform(spans, lambda span: span.start), F.length(text))
        segments = zip_with(
            starts, ends, lambda a, b: text.substr(a + 1, b - a).cast("string")
        )
        return concat_ws("", segments).cast("binary")

    kept_bytes = bind(col("text"), concat_kept_segments)
    return texts.withColumns({"spans": spans, "kept": kept_bytes}).drop("text")


@releases_working_tables
def _repeats(texts: DataFrame, sampling: SuffixSampler) -> DataFrame:
    """Return ``digest`` and ``spans`` for each text with a repeat in itself or in another text."""
    catalog, stride = _assign_base_positions(
        texts.where(col("n_bytes") >= sampling.window)
    )
    ranked = _rank_by_seed(
        _join_to_texts(texts, catalog).select("base", "text"), sampling
    )
    suffixes = ranked.where(col("rank").isNotNull())
    self_repeats = ranked.where(col("rank").isNull())
    repeats = [self_repeats, *_run_prefix_doubling(suffixes, sampling.window)]
    covered_spans = materialize(_merge_spans(repeats, stride), "covered")
    boundary_spans = _verify_windows(
        _find_unresolved_suffixes(suffixes, covered_spans, stride),
        texts,
        catalog,
        sampling,
        stride,
    )

    start = (col("position") - col("base")).cast("int")
    sorted_spans = sort_array(collect_list(_span(start, col("length"))))
    spans_by_text = (
        _merge_spans([covered_spans, *boundary_spans], stride)
        .groupBy("base")
        .agg(sorted_spans.alias("spans"))
    )
    return catalog.join(spans_by_text, "base").drop("base")


def _assign_base_positions(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return a catalog that maps each ``digest`` to its ``base`` position, and the stride."""
    stride = 1 << (texts.agg(F.max("n_bytes")).first()[0] or 0).bit_length()
    slots = texts.select(
        "digest", xxhash64("digest").alias("draw"), lit(stride).alias("room")
    )
    offsets = with_prefix_sum(
        slots, "room", [], hash_bucket(slots, "draw"), ["draw", "digest"]
    )
    return (
        materialize(offsets.select("digest", col("before").alias("base")), "catalog"),
        stride,
    )


@releases_working_tables
def _rank_by_seed(texts: DataFrame, sampling: SuffixSampler) -> DataFrame:
    """Rank the suffixes with a duplicate seed, and append within-text repeats with a null rank."""
    sampled = materialize(
        map_slices(texts, sampling.suffixes, SUFFIX_SCHEMA), "suffixes"
    )
    self_repeats = sampled.where(col("seed").isNull()).selectExpr(
        "position", "INT(shape) AS length"
    )
    field_bits = sampling.shape_bits
    distance_cols = (
        (shiftright("shape", i * field_bits) % (1 << field_bits))
        .cast("int")
        .alias(name)
        for i, name in enumerate(SHAPE_FIELDS)
    )
    return (
        _rerank(sampled.where(col("seed").isNotNull()), ["seed"])
        .select(
            "position", "rank", lit(sampling.seed_bytes).alias("length"), *distance_cols
        )
        .unionByName(self_repeats, allowMissingColumns=True)
    )


def _run_prefix_doubling(suffixes: DataFrame, min_bytes: int) -> list[DataFrame]:
    """Return, for each doubling round, the suffixes found to repeat for at least ``min_bytes``.

    A rank identifies the first ``length`` bytes of a suffix, and the suffix ``step`` bytes later
    starts within that prefix. If the later suffix was dropped as unique, this one is also unique at
    the extended length. A step of zero means that the text has no further suffix.
    """
    repeats_by_round = []
    is_active = (col("length") < min_bytes) & (col("step") > 0)
    while not (active := suffixes.where(is_active)).isEmpty():
        next_suffixes = suffixes.select(
            col("position").alias("target"),
            *(col(name).alias(f"next_{name}") for name in ("rank", "length", "step")),
        )
        pairs = (
            active.withColumn("target", col("position") + col("step"))
            .join(next_suffixes, "target")
            .selectExpr(
                "position",
                "rank",
                "step AS offset",
                "next_rank",
                "step + next_length AS length",
                "IF(next_step > 0, step + next_step, 0) AS step",
            )
        )
        reranked = _rerank(materialize(pairs, "pairs"), ["rank", "offset", "next_rank"])
        suffixes = materialize(reranked.select(*_SPAN_COLUMNS, "rank", "step"), "ranks")
        repeats_by_round.append(suffixes.where(col("length") >= min_bytes))
    return repeats_by_round


def _rerank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a unique key, and set ``rank`` to a representative position for each key.

    Hot keys are detected by sampling, so they are known to be duplicates. To avoid skew, their
    ranks are broadcast and their rows are salted across partitions. Sampling does not affect which
    rows share a rank.
    """
    hot_keys = (
        df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("seen"), F.min("position").alias("hot_rank"))
        .where("seen > 3")
        .orderBy(desc("seen"))
        .limit(MAX_HOT_KEYS)
        .drop("seen")
    )
    with_hot_rank = df.join(broadcast(hot_keys), list(keys), "left")
    key_window = Window.partitionBy(
        *keys, when(col("hot_rank").isNotNull(), col("position"))
    )
    rank = when(count("*").over(key_window) > 1, F.min("position").over(key_window))
    ranked = with_hot_rank.withColumn("rank", coalesce("hot_rank", rank))
    return ranked.where(col("rank").isNotNull()).drop("hot_rank")


def _merge_spans(span_dfs: Sequence[DataFrame], stride: int) -> DataFrame:
    """Merge overlapping and adjacent spans. Each window partition holds the spans of one text."""
    spans = reduce(DataFrame.union, (df.select(*_SPAN_COLUMNS) for df in span_dfs))
    text_window = Window.partitionBy("base").orderBy("position")
    start = col("position")
    end = col("position") + col("length")
    prev_max_end = F.max(end).over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("*", _base_position(stride))
        .withColumn("opens", when(start > coalesce(prev_max_end, lit(-1)), start))
        .withColumn("run", F.max("opens").over(text_window))
        .groupBy("base", "run")
        .agg((F.max(end) - col("run")).cast("int").alias("length"))
        .withColumnRenamed("run", "position")
    )


def _find_unresolved_suffixes(
    suffixes: DataFrame, covered_spans: DataFrame, stride: int
) -> DataFrame:
    """Return all suffixes of each rank that has a window not yet covered by ``covered_spans``."""
    extents = suffixes.selectExpr(
        "position - behind AS position", "behind + ahead AS size", "rank"
    )
    text_window = Window.partitionBy(_base_position(stride)).orderBy("position")
    covered_end = coalesce(
        F.max(col("position") + col("length")).over(text_window), lit(0)
    )
    unresolved_ranks = (
        extents.unionByName(
            covered_spans.select(*_SPAN_COLUMNS), allowMissingColumns=True
        )
        .withColumn("exposed", col("position") + col("size") > covered_end)
        .groupBy("rank")
        .agg(bool_or("exposed").alias("exposed"), count("*").alias("members"))
        .where("exposed")
    )
    return skew_join(
        suffixes, materialize(unresolved_ranks, "doubts"), ["rank"], "members"
    )


def _verify_windows(
    suffixes: DataFrame,
    texts: DataFrame,
    catalog: DataFrame,
    sampling: SuffixSampler,
    stride: int,
) -> list[DataFrame]:
    """Compare the suffixes' windows by content and return the spans of those that repeat."""
    is_oversized = (col("members") > MAX_GROUP_SIZE).alias("crowded")
    request_struct = struct("rank", "position", "behind", "ahead", is_oversized)
    requests_by_text = suffixes.groupBy(_base_position(stride)).agg(
        collect_list(request_struct).alias("requests")
    )
    snippet_requests = materialize(requests_by_text.join(catalog, "base"), "requests")

    def extract_snippets(text: Column) -> Column:
        def add_snippet(request: Column) -> Column:
            start = (request.position - col("base") - request.behind).cast("int")
            return request.withField(
                "snippet", text.substr(start + 1, request.behind + request.ahead)
            )

        return transform("requests", add_snippet)

    snippets = _join_to_texts(texts, snippet_requests).select(
        inline_outer(bind(col("text"), extract_snippets))
    )
    small_groups = snippets.where("NOT crowded").drop("crowded")
    span_dfs = [
        map_group_batches(
            small_groups, ["rank"], sampling.repeated_windows, SPAN_SCHEMA
        )
    ]
    if not snippet_requests.where(
        exists("requests", lambda request: request.crowded)
    ).isEmpty():
        # For groups too large for one task, explode the windows and rank them by digest instead.
        shifts = sequence(lit(0), F.length("snippet") - sampling.window)
        window_bytes = col("snippet").substr(col("shift") + 1, lit(sampling.window))
        windows = (
            snippets.where("crowded")
            .withColumn("shift", explode(shifts))
            .select(
                (col("position") - col("behind") + col("shift")).alias("position"),
                lit(sampling.window).alias("length"),
                unhex(md5(window_bytes)).alias("digest"),
            )
        )
        span_dfs.append(_rerank(materialize(windows, "windows"), ["digest"]))
    return span_dfs


def _span(start: Column, length: Column) -> Column:
    return struct(start.alias("start"), (start + length).alias("end"))


def _base_position(stride: int) -> Column:
    return col("position").bitwiseAND(-stride).alias("base")
