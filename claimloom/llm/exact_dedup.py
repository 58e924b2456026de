"""Exact deduplication using a tree merge of sorted digest runs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from claimloom.llm.batches import split_bytes, text_bytes
from claimloom.llm.frames import (
    broadcast_if_small,
    content_hash,
    filter_kept_documents,
    join_lookup,
    repartition_if_small,
    sanitize_text,
)
from claimloom.session import get_parallelism
from claimloom.storage.scratch import materialize

RUN_ENTRIES = 500_000
BITS_PER_LEVEL = 3

# Null keys are stored as the maximum int64 value so that they sort last.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        ("witness", "<i8"),
        ("keep_id", "<i8"),
        ("has_id", "?"),
        ("size", "<i8"),
    ]
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_RUN_SCHEMA = "holder long, run binary"


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest, which makes deduplicating by digest unsafe."""


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def digest_of(text: Column) -> Column:
    return unhex(sha2(text, 256))


def witness_of(text: Column) -> Column:
    """Return a secondary hash, independent of the digest, for detecting collisions."""
    return xxhash64(text)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    compare_texts: bool = True,
    run_entries: int = RUN_ENTRIES,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``content_hash`` for each input row.

    Texts are compared after ``normalize_whitespace``, with null treated as empty. Keys must be integers.
    ``keep_id`` is the smallest key in the duplicate group, and rows with that key are ``kept``. Null keys
    sort last. Repeated rows each count towards ``group_size``.

    Every merge of two entries is verified by a secondary hash. With ``compare_texts``, the members of each group
    are also compared byte by byte, which rescans the texts. A mismatch raises ``DigestCollisionError``.
    """
    columns = (
        col(key).alias("id"),
        content_hash(text),
        normalize_whitespace(sanitize_text(text)).alias("text"),
    )
    normalized = repartition_if_small(docs).select(*columns)
    hashed = normalized.withColumns(
        {"digest": digest_of(col("text")), "witness": witness_of(col("text"))}
    )
    digests = materialize(hashed.drop("text"), "digests")
    duplicate_groups = materialize(
        merge_digests(digests, run_entries), "duplicate-groups"
    )
    joined = join_lookup(digests, duplicate_groups, "digest", spread_by="id")
    if compare_texts:
        _check_digest_collisions(docs, key, text, joined.where(col("group_size") > 1))
    keep_id = coalesce("keep_id", "id")
    return joined.select(
        col("id").alias(key),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "content_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Return the full rows that ``find_exact_duplicates`` marks as kept, deduplicated by key and text."""
    return filter_kept_documents(
        docs, find_exact_duplicates(docs, key=key, text=text, **options), key, text
    )


def merge_digests(digests: DataFrame, run_entries: int = RUN_ENTRIES) -> DataFrame:
    """Return each duplicated ``digest`` in a materialized table, with its ``keep_id`` and ``group_size``.

    Sorted runs are distributed over 2**n partitions, identified by ``holder``. At each level, partitions whose
    IDs differ only in that level's bits exchange slices of their runs and merge them, as in a binomial tree.
    Each partition is the root of one such tree, for the digests prefixed with its ID. This keeps runs at about
    ``run_entries`` entries at every level, and a text has at most one entry per run however often it is duplicated.
    """
    n_partitions = max(
        -(-digests.count() // run_entries), 4 * get_parallelism(digests.sparkSession)
    )
    n_bits = (n_partitions - 1).bit_length()
    entries = digests.select("digest", "witness", col("id").cast("long"))
    runs = entries.mapInArrow(partial(_build_initial_runs, n_bits), _RUN_SCHEMA)
    for lowest_bit in reversed(range(0, n_bits, BITS_PER_LEVEL)):
        runs = runs.groupBy("holder").applyInArrow(
            _make_exchange_step(n_bits, lowest_bit), _RUN_SCHEMA
        )
    return runs.groupBy("holder").applyInArrow(
        _extract_duplicate_digests, "digest binary, keep_id long, group_size long"
    )


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into a single run with one entry per digest, checking for collisions."""
    # The stable sort detects and merges the presorted runs instead of sorting from scratch.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    is_first = np.append(True, entries["digest"][1:] != entries["digest"][:-1])
    if (~is_first[1:] & (entries["witness"][1:] != entries["witness"][:-1])).any():
        raise DigestCollisionError(
            "two entries with one digest have different witnesses"
        )
    starts = np.flatnonzero(is_first)
    merged = entries[starts]
    for field, reducer in (
        ("keep_id", np.minimum),
        ("has_id", np.logical_or),
        ("size", np.add),
    ):
        merged[field] = reducer.reduceat(entries[field], starts)
    return merged


def _build_initial_runs(
    n_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["digest"] = text_bytes(batch["digest"])[0].view(_ENTRY_DTYPE["digest"])
        entries["witness"] = batch["witness"].to_numpy()
        entries["keep_id"] = batch["id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        entries["has_id"] = batch["id"].is_valid().to_numpy(zero_copy_only=False)
        run = merge_runs(entries).tobytes()
        yield pa.record_batch(
            {"holder": [zlib.crc32(run) % (1 << n_bits)], "run": [run]}
        )


def _merge_received_runs(runs: pa.Table) -> np.ndarray:
    return merge_runs(np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE))


def _make_exchange_step(n_bits: int, lowest_bit: int):
    def merge_and_split(runs: pa.Table) -> pa.Table:
        """Merge runs and route each entry to the partition whose ID matches its digest prefix down to ``lowest_bit``."""
        run = _merge_received_runs(runs)
        prefixes = run["digest"].astype("S4").view(">u4").astype(np.int64) >> (
            32 - n_bits
        )
        low_bits = runs["holder"][0].as_py() % (1 << lowest_bit)
        target_partitions, starts = np.unique(
            prefixes >> lowest_bit << lowest_bit | low_bits, return_index=True
        )
        return pa.table(
            {
                "holder": target_partitions,
                "run": [part.tobytes() for part in np.split(run, starts[1:])],
            }
        )

    return merge_and_split


def _extract_duplicate_digests(runs: pa.Table) -> pa.Table:
    run = _merge_received_runs(runs)
    run = run[run["size"] > 1]
    digests = np.frombuffer(run["digest"].tobytes(), np.uint8)
    return pa.table(
        {
            "digest": split_bytes(
                digests, np.arange(len(run) + 1) * _ENTRY_DTYPE["digest"].itemsize
            ).cast(pa.binary()),
            "keep_id": pa.array(run["keep_id"].copy(), mask=~run["has_id"]),
            "group_size": run["size"].copy(),
        }
    )


def _check_digest_collisions(
    docs: DataFrame, key: str, text: str, duplicates: DataFrame
) -> None:
    """Raise ``DigestCollisionError`` if a duplicate group contains different normalized texts.

    Texts are deduplicated map-side before the shuffle, so a large group costs no more than a small one.
    """
    # Include the ID in the join key so that copies of the same text do not skew the join.
    join_key = xxhash64("id", "content_hash").alias("member")
    duplicate_keys = materialize(
        duplicates.select(join_key).distinct(), "duplicate-members"
    )
    texts = docs.select(
        col(key).alias("id"), content_hash(text), sanitize_text(text).alias("text")
    ).select(join_key, "text")
    duplicate_texts = texts.join(
        broadcast_if_small(duplicate_keys), "member", "left_semi"
    )
    distinct_texts = duplicate_texts.select(
        normalize_whitespace(col("text")).alias("text")
    ).distinct()
    if (
        not distinct_texts.groupBy(digest_of(col("text")))
        .count()
        .where(col("count") > 1)
        .isEmpty()
    ):
        raise DigestCollisionError("two different texts have one digest")
