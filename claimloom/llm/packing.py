"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity."""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.batches import (
    as_list,
    indices_within_groups,
    split_bytes,
    iter_text_blocks,
    text_bytes,
)
from claimloom.llm.frames import (
    wrap_rows,
    repartition_if_small,
    sanitize_text,
    unwrap_rows,
    with_rank,
)
from claimloom.llm.packing_plan import Configuration, plan_sequences
from claimloom.llm.pretokens import WordTokenizer, load_tokenizer
from claimloom.storage.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 7 << 20
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "of_length",
            "first_rank",
            "n_pieces",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ),
        pa.int64(),
    )
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``key``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 bytes). A document that fits yields one piece. For longer ones,
    only the first piece can be short, so the end of the document has a full sequence of context. Null or empty
    text yields one piece containing ``end_id``. Rows with null or duplicate keys are separate documents.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_tokenizer = WordTokenizer(tokenizer.value)
        encoder = _CachingWordEncoder(word_tokenizer)
        for block in iter_text_blocks(batches):
            words = word_tokenizer.words(block["text"])
            encoded, offsets = text_bytes(
                encoder.ids(words.distinct).take(words.indices)
            )
            bounds = offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(encoded.view(np.uint32), bounds[1:], end_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            yield _pieces(block["id"], ids, np.diff(bounds) + 1, capacity)

    texts = repartition_if_small(docs).select(
        col(key).alias("id"), sanitize_text(text).alias("text")
    )
    schema = (
        f"{texts.schema[:1].toDDL()}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed("id", key)


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Sequences are planned from the histogram of ``length`` alone. Pieces are then ranked within each length,
    and the rank selects a planned slot. The placement of equal-length pieces depends on their input order.
    The new columns overwrite existing columns of the same name.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    sort_key = xxhash64(monotonically_increasing_id())
    materialized = materialize(
        wrap_rows(pieces, size=col(length), order=sort_key), "pieces"
    )
    valid_size = when(col("size").between(1, capacity), col("size"))
    histogram = dict(materialized.groupBy(valid_size).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: capacity bounds the size, as each pricing step adds at most one configuration per length.
    placements = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placement_table(plan_sequences(histogram, capacity))
        )
    )
    slot_index = col("rank") - col("first_rank")
    join_condition = (
        (col("size") == col("of_length"))
        & (slot_index >= 0)
        & (slot_index < col("n_pieces"))
    )
    placed = with_rank(materialized, "size", "order", "rank").join(
        placements, join_condition
    )
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    offset = col("first_offset") + slot_index % col("per_sequence") * col("size")
    return unwrap_rows(
        placed.withColumns({"sequence_id": sequence_id, "offset": offset}),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated ``ids`` and the pieces' start ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return parts.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


class _CachingWordEncoder:
    """Word encoder that caches the token IDs of the first words a task sees, which include the frequent ones."""

    def __init__(self, word_tokenizer: WordTokenizer) -> None:
        self._splitter = word_tokenizer
        self._words = self._ids = pa.array([], pa.large_binary())

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word as bytes. ``words`` must be distinct."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(map(self._encode, as_list(uncached)), pa.large_binary()),
            ]
        )
        if ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        return ids.take(indices)

    def _encode(self, word: bytes) -> bytes:
        pre_tokens = self._splitter.pre_tokens(word)
        return array(
            "I",
            [
                token_id
                for pre_token in pre_tokens
                for token_id in self._splitter.ids(pre_token)
            ],
        ).tobytes()


def _pieces(
    keys: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // capacity)
    doc_index = np.repeat(np.arange(len(keys)), n_pieces)
    piece_index = indices_within_groups(n_pieces)
    end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    length = np.minimum(end, capacity)
    piece_ids = split_bytes(
        ids.view(np.uint8), np.append(0, np.cumsum(length)) * TOKEN_ID_DTYPE.itemsize
    )
    columns = [
        keys.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        piece_ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])


def _build_placement_table(plan: Counter[Configuration]) -> pa.Table:
    """Build one row per configuration and length, mapping a range of piece ranks to sequences and offsets."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            rows.append(
                (
                    length,
                    n_assigned[length],
                    n_sequences * per_sequence,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_SCHEMA.names, row)) for row in rows], _PLACEMENT_SCHEMA
    )
