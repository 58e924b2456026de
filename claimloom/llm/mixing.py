"""Mix corpus sources to target weights by upsampling and downsampling documents."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.frames import wrap_rows, unwrap_rows, uniform
from claimloom.operators.skew import salted_join
from claimloom.storage.scratch import materialize

# Broadcast threshold for the rates table. Larger tables (more or longer source names) use a salted shuffle join.
BROADCAST_BYTES = 16 << 20
_BYTES_PER_RATE = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    ``weights`` need not sum to 1. Sources missing from it get rate 0, and the weight of a source with no
    documents is redistributed. By default, a source's weight is its size raised to ``exponent``: 1 preserves
    the original proportions and 0 makes them uniform. The expected output is ``epochs`` times the corpus size.
    ``size`` is the size of a document (default 1; null or negative counts as 0). Null is a valid source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    sizes = docs.groupBy(col(source).alias("source")).agg(F.sum(doc_size).alias("size"))
    weight = (
        F.pow("size", lit(exponent))
        if weights is None
        else _source_weight(col("source"), weights)
    )
    weighted = materialize(
        sizes.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0)),
        "sources",
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = when(
        share > 0, share * epochs * (total_size or 0.0) / col("size")
    ).otherwise(0.0)
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    number_copies: bool = True,
) -> DataFrame:
    """Poisson-sample each document at its source's rate and shuffle the result globally.

    ``rates`` has one ``rate`` per ``source`` (see ``compute_sampling_rates``); unlisted sources are dropped.
    Sampling and ordering use hashes of ``keys`` and ``seed``, so task retries are deterministic.
    Rows with equal keys, including null keys, get the same draw. No other columns are inspected.

    If ``number_copies`` is set, add ``copy`` (zero-based) and ``shuffle_key``, overwriting existing columns.
    Each partition is a uniform sample of the mix, sorted by the shuffle key.
    """
    rated = _with_rates(
        wrap_rows(
            docs, source=col(source), hash=xxhash64(lit("mix"), lit(seed), *keys)
        ),
        rates,
    )
    sampled = rated.select(
        "row",
        "hash",
        poisson_quantile(uniform(col("hash")), col("rate")).alias("n_copies"),
    )
    copy_index = explode(
        when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))
    )
    copies = sampled.withColumn("copy", copy_index).select(
        "row", "copy", xxhash64("hash", "copy").alias("shuffle_key")
    )
    shuffled = copies.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    return (
        unwrap_rows(shuffled, "copy", "shuffle_key")
        if number_copies
        else unwrap_rows(shuffled)
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF reaches ``probability``, or 0 if the mean is not positive.

    Terms are computed in log space because ``exp(-mean)`` underflows for a mean above 745. The sum is truncated
    at ``mean + 10 * sqrt(mean) + 10``, beyond which the tail probability is below double precision.
    """

    def add_term(state: Column, count: Column) -> Column:
        cumulative = state["cumulative"] + exp(state["log_term"])
        n_below = state["n"] + (cumulative < probability).cast("int")
        return _poisson_state(
            state["log_term"] + log(mean / (count + 1)), cumulative, n_below
        )

    counts = sequence(lit(0), ceil(mean + 10 * sqrt(mean) + 10))
    final_state = aggregate(counts, _poisson_state(-mean, lit(0.0), lit(0)), add_term)
    return when(mean > 0, final_state["n"]).otherwise(0)


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the rates with a broadcast join if they are small enough, otherwise with a join salted on ``hash``."""
    n_bytes = F.sum(
        coalesce(octet_length(col("source").cast("string")), lit(0)) + _BYTES_PER_RATE
    )
    can_broadcast = (rates.agg(n_bytes).first()[0] or 0) <= BROADCAST_BYTES
    # Wrap the join key in a struct to make the join null-safe.
    rows, rates = (
        df.withColumn("source", struct("source"))
        for df in (rows, rates.select("source", "rate"))
    )
    return (
        rows.join(broadcast(rates), "source")
        if can_broadcast
        else salted_join(rows, rates, ["source"], ["hash"])
    )


def _poisson_state(log_term: Column, cumulative: Column, n: Column) -> Column:
    return struct(
        log_term.alias("log_term"), cumulative.alias("cumulative"), n.alias("n")
    )


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))
