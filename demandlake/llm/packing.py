"""Pack documents into training sequences that each follow the target source mixture.

Each source is a token queue holding its documents in a seeded shuffle order. Queues are scheduled
with deficit round-robin (Shreedhar and Varghese, 1995). In each round, a queue is credited with its
share of one sequence, emits as many whole tokens as its credit covers and carries the remainder
forward as its deficit. When a queue is exhausted, its share is redistributed to the others. The
resulting token stream is split into sequences, so only the last one can be short.

Credit grows linearly between queue exhaustions, so any task can compute the deficits for any round
independently. The result is identical to a single sequential scheduler's, regardless of
partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from demandlake.llm.support.arrays import from_binary, lengths_to_offsets, to_binary
from demandlake.llm.support.expressions import map_lookup
from demandlake.llm.support.joins import hash_bucket, with_prefix_sum
from demandlake.llm.support.tasks import Columns, map_slices, concat_columns
from demandlake.llm.support.tokens import (
    encoder_for,
    get_token_dtype,
    resolve_tokenizer_path,
)
from demandlake.sources.scratch import materialize

PIECE_SCHEMA = (
    "doc_id BIGINT, source STRING, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)

# Fixed-point scale for credit. Integer arithmetic keeps results identical across tasks.
CREDIT_PER_TOKEN = 1 << 16


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    sequence_length: int = 4096,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    max_queues: int = 128,
    seed: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and assign every token to exactly one sequence.

    Returns one row per piece: a slice of ``length`` tokens beginning at ``start`` in a document of
    ``doc_tokens`` tokens, placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers.

    If ``weights`` is given, each listed source gets its own queue and the rest share one with
    ``other_weight``. Otherwise the target is the corpus's natural distribution, the only mixture
    that can be sustained through the final sequence. In that case the ``max_queues`` largest
    sources get their own queues and the rest share one.

    Null sources use the shared queue, and null text is treated as empty. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored. Empty input produces
    empty output.
    """
    if min([sequence_length, other_weight, *(weights or {}).values()]) <= 0:
        raise ValueError("The sequence length and all weights must be positive")
    tokenizer = resolve_tokenizer_path(tokenizer)
    stored_type = get_token_dtype(tokenizer, end_id)
    texts = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        "text",
        xxhash64(lit(seed), "doc_id", "source", "text").alias("draw"),
    )
    tokenize = partial(
        _tokenize, tokenizer=tokenizer, end_id=end_id, stored_type=stored_type
    )
    schema = "doc_id BIGINT, source STRING, draw BIGINT, doc_tokens BIGINT, ids BINARY"
    tokenized = materialize(map_slices(texts, tokenize, schema), "tokenized")

    queue_sources = (
        sorted(weights) if weights else _get_largest_sources(tokenized, max_queues)
    )
    queue_by_source = {source: index for index, source in enumerate(queue_sources)}
    queued = tokenized.withColumn(
        "queue", map_lookup(col("source"), queue_by_source, len(queue_sources))
    )
    tokens_by_queue = dict(queued.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    queue_sizes = np.array(
        [tokens_by_queue.get(queue, 0) for queue in range(len(queue_sources) + 1)],
        np.int64,
    )
    queue_weights = (
        [*(weights[source] for source in queue_sources), other_weight]
        if weights
        else queue_sizes
    )
    schedule = DeficitRoundRobin(
        queue_sizes, np.array(queue_weights, float), sequence_length
    )

    with_offsets = with_prefix_sum(
        queued, "doc_tokens", ["queue"], hash_bucket(queued, "draw"), ["draw", "doc_id"]
    )
    split_batch = partial(
        _split_into_pieces, schedule=schedule, stored_type=stored_type
    )
    return map_slices(with_offsets, split_batch, PIECE_SCHEMA, by="ids")


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with ``ids``, unpadded ``n_tokens`` and ``piece_offsets``.

    A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = rpad(
        token_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("piece_offsets"),
        padded_ids.alias("ids"),
    )


class DeficitRoundRobin:
    """Deficit round-robin schedule over queues of known size.

    The schedule is precomputed in phases, each ending when a queue is exhausted.
    """

    def __init__(
        self, queue_sizes: np.ndarray, weights: np.ndarray, sequence_length: int
    ):
        self.sequence_length = sequence_length
        self._totals = queue_sizes
        required_credit = queue_sizes * CREDIT_PER_TOKEN
        credit = np.zeros_like(queue_sizes)
        phase_credits = []
        phase_quanta = []
        while (active := credit < required_credit).any():
            share = weights * active / weights[active].sum()
            quantum = np.ceil(share * sequence_length * CREDIT_PER_TOKEN).astype(
                np.int64
            )
            phase_credits.append(credit)
            phase_quanta.append(quantum)
            rounds = (
                (required_credit - credit - 1)[active] // quantum[active]
            ).min() + 1
            credit = credit + rounds * quantum
        self._credits = np.array(phase_credits)
        self._quanta = np.array(phase_quanta)

    def locate(
        self, queues: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's position in the output stream and the number of tokens left in its
        queue's turn, including itself. Tokens are identified by queue and offset in that queue.
        """
        required_credit = (token_offsets + 1) * CREDIT_PER_TOKEN
        phase = (self._credits[:, queues] < required_credit).sum(axis=0) - 1
        rounds = (required_credit - self._credits[phase, queues] - 1) // self._quanta[
            phase, queues
        ]
        credit = self._credits[phase] + rounds[:, None] * self._quanta[phase]
        sent_before = self._sent(credit)
        sent_after = self._sent(credit + self._quanta[phase])
        already_served = np.arange(len(self._totals)) < queues[:, None]
        queue_index = np.arange(len(queues)), queues
        position = (
            np.where(already_served, sent_after, sent_before).sum(axis=1)
            + token_offsets
            - sent_before[queue_index]
        )
        return position, sent_after[queue_index] - token_offsets

    def _sent(self, credit: np.ndarray) -> np.ndarray:
        return np.minimum(credit // CREDIT_PER_TOKEN, self._totals)


def _get_largest_sources(tokenized: DataFrame, limit: int) -> list[str]:
    source_sizes = (
        tokenized.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("n"))
    )
    return sorted(
        row.source for row in source_sizes.orderBy(desc("n"), "source").take(limit)
    )


def _tokenize(
    batch: pa.RecordBatch, tokenizer: str, end_id: int, stored_type: str
) -> Columns:
    token_ids, offsets = encoder_for(tokenizer).encode(batch["text"], end_id)
    return {name: batch[name] for name in ("doc_id", "source", "draw")} | {
        "doc_tokens": np.diff(offsets),
        "ids": to_binary(token_ids.astype(stored_type), offsets),
    }


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: DeficitRoundRobin, stored_type: str
) -> Columns:
    """Split documents into pieces at round-robin turn and sequence boundaries."""
    queues, queue_offsets, doc_lengths = (
        batch[name].to_numpy() for name in ("queue", "before", "doc_tokens")
    )
    rows, start, piece_batches = (
        np.arange(len(batch)),
        np.zeros(len(batch), np.int64),
        [],
    )
    while len(rows):
        position, remaining_in_turn = schedule.locate(
            queues[rows], queue_offsets[rows] + start
        )
        sequence_id, offset = np.divmod(position, schedule.sequence_length)
        capacity = np.minimum(remaining_in_turn, schedule.sequence_length - offset)
        length = np.minimum(capacity, doc_lengths[rows] - start)
        piece_batches.append(
            dict(
                row=rows,
                start=start,
                length=length,
                sequence_id=sequence_id,
                offset=offset,
            )
        )
        has_remaining = start + length < doc_lengths[rows]
        rows, start = rows[has_remaining], (start + length)[has_remaining]

    pieces = concat_columns(piece_batches)
    sort_indices = np.argsort(pieces["row"], kind="stable")
    pieces = {name: values[sort_indices] for name, values in pieces.items()}
    rows = pieces.pop("row")
    token_ids, _ = from_binary(batch["ids"], stored_type)
    pieces["ids"] = to_binary(
        token_ids.astype("<u4"), lengths_to_offsets(pieces["length"])
    )
    return pieces | {
        name: batch[name].take(rows) for name in ("doc_id", "source", "doc_tokens")
    }
