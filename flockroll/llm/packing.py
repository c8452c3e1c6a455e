"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each sequence has a capacity for tokens, segments and loss tokens. It is filled greedily: among the buffered
examples that still fit, select the one whose demand vector has the largest dot product with the remaining
capacity, with both vectors normalized by the limits. This favours large examples and those that use the
most available resource.

Each task packs its own partition using a bounded pool. Only conversation turns are shuffled, because they
must be colocated before packing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from flockroll.llm.arrays import to_list_array, sizes_to_offsets
from flockroll.llm.tables import (
    Batches,
    as_bytes,
    split_into_blocks,
    deduplicate_by_id,
    share,
)
from flockroll.llm.tokenizing import Encoder, WordEncoder, read_vocabulary
from flockroll.operators.sizes import has_hot_key
from flockroll.operators.skew import number_rows
from flockroll.session import task_count

PIECE_METADATA_COLUMNS = (
    "doc_id",
    "start",
    "doc_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
    "length",
    "ids_crc32",
)
PIECE_SCHEMA = (
    "".join(f"{name} bigint, " for name in PIECE_METADATA_COLUMNS) + "ids array<int>"
)
TOKENIZED_BYTES = 8 << 20
PIECES_PER_BATCH = 1024
# Longer conversations are split into sections so that no task has to hold an entire one in memory.
TURNS_PER_SECTION = 1024


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A slice of an example's token ``ids``, beginning at ``start``.

    Loss is computed on the tokens selected by ``mask``, or on the last ``loss_tokens`` tokens if there is no mask.
    """

    doc_id: int
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray
    mask: np.ndarray | None = None
    section: int = 0

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits both limits and the remainder."""
        if self.mask is None:
            prompt_tokens = len(self.ids) - self.loss_tokens
            size = min(len(self.ids), max_tokens, prompt_tokens + max_loss_tokens)
            n_loss = max(0, size - prompt_tokens)
            masks = (None, None)
        else:
            size = int(
                np.searchsorted(
                    np.cumsum(self.mask[:max_tokens]), max_loss_tokens, side="right"
                )
            )
            n_loss = int(self.mask[:size].sum())
            masks = np.split(self.mask, [size])
        # Copy the slice so that a long-buffered piece does not keep its entire block in memory.
        prefix = self._replace(
            loss_tokens=n_loss, ids=self.ids[:size].copy(), mask=masks[0]
        )
        remainder = {
            "start": self.start + size,
            "loss_tokens": self.loss_tokens - n_loss,
            "ids": self.ids[size:],
        }
        return prefix, self._replace(**remainder, mask=masks[1])


class PiecePool:
    """A fixed-size buffer of pieces to pack. Freed slots are refilled from the input iterator."""

    def __init__(self, pieces: Iterator[Piece], size: int, limits: SequenceLimits):
        self._input = pieces
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._pieces: list[Piece | None] = [None] * size
        # One column per slot. Empty slots have zero demand and therefore score zero.
        self._demands = np.zeros((3, size))
        for slot in range(size):
            self._put(slot, next(pieces, None))

    def _put(self, slot: int, piece: Piece | None) -> None:
        self._pieces[slot] = piece
        self._demands[:, slot] = (len(piece.ids), 1, piece.loss_tokens) if piece else 0

    def fill_sequence(self, max_gap: int | None) -> list[Piece]:
        """Return the pieces of the next sequence, or an empty list once all pieces are packed."""
        sequence, remaining = [], self._capacity.copy()
        while remaining[0] and remaining[1]:
            scores = (remaining / self._capacity**2) @ self._demands
            feasible_scores = scores * (
                (self._demands[0] <= remaining[0]) & (self._demands[2] <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                piece = self._pieces[best]
                replacement = next(self._input, None)
            elif (
                max_gap is not None
                and remaining[0] > max_gap
                and remaining[2]
                and scores[best := scores.argmax()]
            ):
                piece, replacement = self._pieces[best].cut(
                    int(remaining[0]), int(remaining[2])
                )
            else:
                break
            self._put(best, replacement)
            sequence.append(piece)
            remaining -= (len(piece.ids), 1, piece.loss_tokens)
        return sequence


def _tokenize_examples(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    """Yield one piece per row, containing its prompt tokens, text tokens and ``end_id``."""
    for block in split_into_blocks(batches, TOKENIZED_BYTES):
        prompts = encoder.encode(block["prompt"])
        texts = encoder.encode(block["text"])
        prompt_sizes = prompts.value_lengths().to_numpy()
        text_sizes = texts.value_lengths().to_numpy()
        ids = np.insert(
            texts.flatten().to_numpy(), sizes_to_offsets(text_sizes)[1:], end_id
        )
        ids = np.insert(
            ids,
            np.repeat(sizes_to_offsets(text_sizes + 1)[:-1], prompt_sizes),
            prompts.flatten().to_numpy(),
        )
        ids_per_row = np.split(
            ids, sizes_to_offsets(prompt_sizes + text_sizes + 1)[1:-1]
        )
        for doc_id, text_size, token_ids in zip(
            block["doc_id"].to_numpy().tolist(), text_sizes.tolist(), ids_per_row
        ):
            yield Piece(doc_id, 0, len(token_ids), text_size + 1, token_ids)


def _tokenize_conversations(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    """Yield one piece per conversation section by concatenating its consecutive turns."""

    def tokenize_turns() -> Iterator[Piece]:
        for batch in batches:
            turn_metadata = zip(
                batch["section"].to_pylist(), batch["bears_loss"].to_pylist()
            )
            for turn, (section, is_loss_turn) in zip(
                _tokenize_examples([batch], encoder, end_id), turn_metadata
            ):
                mask = (
                    np.arange(len(turn.ids)) >= len(turn.ids) - turn.loss_tokens
                ) & is_loss_turn
                yield turn._replace(mask=mask, section=section)

    for (conv_id, section), section_turns in groupby(
        tokenize_turns(), lambda turn: (turn.doc_id, turn.section)
    ):
        ids, mask = map(
            np.concatenate, zip(*((turn.ids, turn.mask) for turn in section_turns))
        )
        yield Piece(conv_id, 0, len(ids), int(mask.sum()), ids, mask, section)


def _split_to_limits(
    examples: Iterator[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield piece


def _assign_to_sequences(
    pool: PiecePool, max_gap: int | None
) -> Iterator[tuple[Piece, tuple[int, ...]]]:
    """Assign each piece to a sequence and yield it with its ``PIECE_METADATA_COLUMNS`` values."""
    first_id = TaskContext.get().partitionId() << 32
    for sequence_id, sequence in enumerate(
        iter(partial(pool.fill_sequence, max_gap), []), first_id
    ):
        offset = 0
        for piece in sequence:
            yield piece, (
                *piece[:4],
                sequence_id,
                offset,
                len(piece.ids),
                crc32(piece.ids.astype("<u4")),
            )
            offset += len(piece.ids)


def _pack_partition(
    examples: Callable[..., Iterator[Piece]],
    limits: SequenceLimits,
    max_gap: int | None,
    pool_size: int,
    batches: Batches,
) -> Batches:
    pool = PiecePool(_split_to_limits(examples(batches), limits), pool_size, limits)
    for assignments in batched(_assign_to_sequences(pool, max_gap), PIECES_PER_BATCH):
        pieces, metadata = zip(*assignments)
        columns = dict(zip(PIECE_METADATA_COLUMNS, np.array(metadata, np.int64).T))
        offsets = sizes_to_offsets(columns["length"])
        columns["ids"] = to_list_array(
            np.concatenate([piece.ids for piece in pieces]), offsets
        )
        if pieces[0].mask is not None:
            columns["loss_mask"] = to_list_array(
                np.concatenate([piece.mask for piece in pieces]), offsets
            )
            columns["section"] = np.int64([piece.section for piece in pieces])
        yield pa.record_batch(columns)


def _broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, word_by_word: bool
) -> Broadcast:
    return share(
        spark,
        (WordEncoder if word_by_word else Encoder)(read_vocabulary(tokenizer_file)),
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits,
    prompt_column: str | None = None,
    max_gap: int | None = None,
    pool_size: int = 1024,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize ``examples`` (``doc_id``, ``text``) and assign every token to exactly one sequence.

    Each example consists of its prompt tokens (if ``prompt_column`` is set), its text tokens and ``end_id``.
    Prompt tokens are excluded from the loss. Nulls are treated as empty, so every example has at least ``end_id``.
    An example is split if it exceeds a limit on its own. If ``max_gap`` is set, an example may also be split
    to fill a sequence that would otherwise need more than ``max_gap`` padding tokens. Score ties are broken by
    the lowest pool slot. ``word_by_word`` is several times faster and produces the same ids for the
    tokenizers documented in ``WordEncoder``.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``, its
    ``offset`` in sequence ``sequence_id``, and its ``ids``, of which the last ``loss_tokens`` contribute to the loss.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers, for data loaders to verify.
    """
    prompt = col(prompt_column) if prompt_column else lit("")
    rows = deduplicate_by_id(examples.select("doc_id", "text", prompt.alias("prompt")))
    rows = rows.select(
        col("doc_id").cast("bigint"), as_bytes("prompt"), as_bytes("text")
    )
    encoder = _broadcast_encoder(examples.sparkSession, tokenizer_file, word_by_word)
    pack = partial(
        _pack_partition,
        lambda batches: _tokenize_examples(batches, encoder.value, end_id),
        limits,
        max_gap,
        pool_size,
    )
    # Sort for determinism, so that a retried task produces the same sequences.
    return rows.sortWithinPartitions("doc_id").mapInArrow(pack, PIECE_SCHEMA)


def pack_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits,
    loss_role: str = "assistant",
    pool_size: int = 1024,
    word_by_word: bool = False,
) -> DataFrame:
    """Pack the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with loss on one role only.

    Each turn is tokenized as its role and a colon, then its text, then ``end_id``. The text and ``end_id`` contribute
    to the loss if the role is ``loss_role``. Turns are ordered by turn number (nulls last), then by role and text
    (nulls treated as empty). Duplicate rows are dropped. A conversation is split only if it exceeds a limit on its own.

    Returns pieces in the same format as ``pack_examples``, keyed by ``conv_id`` and ``section`` (up to
    ``TURNS_PER_SECTION`` turns), with an additional ``loss_mask`` column.
    """
    spark = turns.sparkSession
    valid_turns = turns.filter("conv_id IS NOT NULL")
    rows = valid_turns.select(
        col("conv_id").cast("bigint").alias("doc_id"),
        "turn",
        as_bytes("role"),
        as_bytes("text"),
    )
    order = [asc_nulls_last("turn"), "role", "text"]
    is_skewed = has_hot_key(valid_turns.select("conv_id"), ["conv_id"])
    rows = number_rows(
        rows.distinct(), ["doc_id"], order, hot=is_skewed, dtype="bigint"
    ).withColumns(
        {
            "section": F.expr(f"(seq - 1) div {TURNS_PER_SECTION}"),
            "prompt": concat("role", lit(b":")),
            "bears_loss": col("role") == lit(loss_role.encode()),
        }
    )
    encoder = _broadcast_encoder(spark, tokenizer_file, word_by_word)
    pack = partial(
        _pack_partition,
        lambda batches: _tokenize_conversations(batches, encoder.value, end_id),
        limits,
        None,
        pool_size,
    )
    partitioned_turns = rows.repartition(
        task_count(spark), "doc_id", "section"
    ).sortWithinPartitions("doc_id", "seq")
    pieces = partitioned_turns.mapInArrow(
        pack, f"{PIECE_SCHEMA}, loss_mask array<boolean>, section bigint"
    )
    return pieces.selectExpr(
        "doc_id AS conv_id", "section", "* EXCEPT (doc_id, section)"
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Build ``input_ids``, 1-based ``segment_ids`` and ``loss_mask`` for each ``sequence_id``, padded to ``length``."""
    loss_column = "loss_mask" if "loss_mask" in pieces.columns else "loss_tokens"
    sorted_pieces = sort_array(
        collect_list(struct("offset", "ids", loss_column))
    ).alias("pieces")
    suffix_mask_expr = "transform(piece.ids, (id, place) -> place >= size(piece.ids) - piece.loss_tokens)"
    column_specs = {
        "input_ids": ("piece.ids", pad_id),
        "segment_ids": ("array_repeat(n + 1, size(piece.ids))", 0),
        "loss_mask": (
            "piece.loss_mask" if loss_column == "loss_mask" else suffix_mask_expr,
            "false",
        ),
    }
    columns = (
        f"concat(flatten(transform(pieces, (piece, n) -> {expr})), array_repeat({pad_value}, gap)) AS {name}"
        for name, (expr, pad_value) in column_specs.items()
    )
    pad_length = (length - F.sum("length")).cast("int").alias("gap")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, pad_length)
        .selectExpr("sequence_id", *columns)
    )
