"""Count the tokens in each document without materializing its token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from claimloom.llm.batches import as_list, iter_text_blocks
from claimloom.llm.frames import repartition_if_small, sanitize_text
from claimloom.llm.pretokens import WordBlock, WordTokenizer, load_tokenizer
from claimloom.storage.scratch import materialize

# Limits for the broadcast vocabulary: the maximum number of pre-tokens and the maximum bytes per pre-token.
FREQUENT_PRE_TOKENS = 200_000
FREQUENT_PRE_TOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    n_frequent: int = FREQUENT_PRE_TOKENS,
) -> DataFrame:
    """Return ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS and EOS tokens) for each row of ``docs``.

    Subword pieces are counted once per distinct pre-token in the corpus, then joined to each document's
    pre-token frequencies and summed. The join is split in two to avoid skew from hot keys: up to
    ``n_frequent`` of the most frequent pre-tokens are broadcast and summed map-side, and the rest
    use a shuffle join. The result does not depend on ``n_frequent``.

    Null or empty text has 0 tokens. A special token's literal string in the text counts as one token.
    Rows with a null or duplicate key are counted separately.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(load_tokenizer(tokenizer_path))
    texts_df = repartition_if_small(docs).select(
        col(key).alias("id"), sanitize_text(text).alias("text")
    )
    vocab_df = materialize(count_pre_token_pieces(texts_df, tokenizer), "piece-counts")
    frequent = sc.broadcast(_select_most_frequent(vocab_df, n_frequent))

    counts_schema = "n_bytes long, n_tokens long, rare array<struct<pre_token string, frequency long>>"
    frequent_counts_df = texts_df.mapInArrow(
        partial(_count_frequent_tokens, tokenizer, frequent),
        f"{texts_df.schema[:1].toDDL()}, {counts_schema}",
    )
    partial_counts_df = materialize(
        frequent_counts_df.withColumn("row", monotonically_increasing_id()),
        "frequencies",
    )

    rare_df = partial_counts_df.select("row", inline("rare")).join(
        vocab_df, "pre_token"
    )
    rare_counts_df = rare_df.groupBy("row").agg(
        F.sum(col("frequency") * col("n_pieces")).alias("rest")
    )
    n_tokens = col("n_tokens") + coalesce("rest", lit(0))
    counts_df = partial_counts_df.join(rare_counts_df, "row", "left")
    return counts_df.select(col("id").alias(key), "n_bytes", n_tokens.alias("n_tokens"))


def count_pre_token_pieces(texts_df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` in the ``text`` column with its ``n_occurrences`` and ``n_pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_tokenizer = WordTokenizer(tokenizer.value)
        for block in iter_text_blocks(batches):
            words = word_tokenizer.words(block["text"])
            pre_tokens, indices_by_word = _pre_tokenize_words(words, word_tokenizer)
            weights = np.bincount(words.indices.to_numpy())[
                indices_by_word.value_parent_indices().to_numpy()
            ]
            totals = np.bincount(indices_by_word.flatten().to_numpy(), weights).astype(
                np.int64
            )
            yield pa.record_batch({"pre_token": pre_tokens, "n": totals})

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_pieces = WordTokenizer(tokenizer.value).n_pieces
        for batch in batches:
            yield batch.append_column(
                "n_pieces",
                pa.array(map(n_pieces, as_list(batch["pre_token"])), pa.int64()),
            )

    block_counts_df = texts_df.select("text").mapInArrow(
        count_occurrences, "pre_token string, n long"
    )
    occurrences_df = block_counts_df.groupBy("pre_token").agg(
        F.sum("n").alias("n_occurrences")
    )
    return occurrences_df.mapInArrow(
        count_pieces, "pre_token string, n_occurrences long, n_pieces long"
    )


def _select_most_frequent(vocab_df: DataFrame, max_rows: int) -> pa.Table:
    """Select up to ``max_rows`` of the most frequent pre-tokens, taking whole frequency buckets to avoid a global sort."""
    eligible_df = vocab_df.where(
        (octet_length("pre_token") <= FREQUENT_PRE_TOKEN_BYTES)
        & (col("n_occurrences") > 1)
    )
    frequency_bucket = floor(4 * log2("n_occurrences"))
    bucket_sizes = sorted(
        eligible_df.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in bucket_sizes)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, running_totals)
        if total <= max_rows
    ]
    return (
        eligible_df.where(frequency_bucket.isin(top_buckets))
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _pre_tokenize_words(
    words: WordBlock, word_tokenizer: WordTokenizer
) -> tuple[pa.Array, pa.ListArray]:
    """Return a block's distinct pre-tokens and, for each distinct word, the indices of its pre-tokens."""
    pre_tokens_by_word = pa.array(
        map(word_tokenizer.pre_tokens, as_list(words.distinct)), pa.list_(pa.string())
    )
    encoded = pre_tokens_by_word.flatten().dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(
        pre_tokens_by_word.offsets, encoded.indices
    )


def _count_frequent_tokens(
    tokenizer: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count for its frequent pre-tokens, plus the frequencies of its rare ones."""
    word_tokenizer = WordTokenizer(tokenizer.value)
    lookup = frequent.value
    for block in iter_text_blocks(batches):
        words = word_tokenizer.words(block["text"])
        pre_tokens, indices_by_word = _pre_tokenize_words(words, word_tokenizer)
        ordered_indices = indices_by_word.take(words.indices)
        rows = np.repeat(
            np.arange(len(block)),
            np.diff(ordered_indices.offsets.to_numpy()[words.bounds]),
        )
        packed_pairs, frequency = np.unique(
            rows << 32 | ordered_indices.flatten().to_numpy(), return_counts=True
        )
        row_ids = packed_pairs >> 32
        term_ids = packed_pairs & 0xFFFFFFFF

        n_pieces = (
            lookup["n_pieces"]
            .take(pc.index_in(pre_tokens, lookup["pre_token"]))
            .fill_null(0)
            .to_numpy()[term_ids]
        )
        is_rare = n_pieces == 0
        rare = pa.StructArray.from_arrays(
            [pre_tokens.take(term_ids[is_rare]), frequency[is_rare]],
            ["pre_token", "frequency"],
        )
        yield pa.record_batch(
            {
                "id": block["id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "n_tokens": np.bincount(
                    row_ids, frequency * n_pieces, len(block)
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(row_ids[is_rare], np.arange(len(block) + 1)), rare
                ),
            }
        )
