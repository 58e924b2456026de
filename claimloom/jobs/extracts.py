"""Store the claims history as one extract per date window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from claimloom.functions.values import as_date
from claimloom.operators.skew import salted_join
from claimloom.operators.windows import WindowRule, split_by_date_window
from claimloom.sinks.formats import write_dataset, write_parquet
from claimloom.sinks.steps import GroupedTable, VersionedTable
from claimloom.storage.hadoop import HadoopFiles


def split_claims_by_window(
    claims: DataFrame, output: str, as_of: date | str, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Write ``output/claims_by_window/window_start=<day>`` for every window, even if empty, and return the rows."""
    path = f"{output}/claims_by_window"
    windowed = split_by_date_window(claims, "claim_created_date", as_of, rule)
    stored = write_dataset(windowed, path, "parquet", ["window_start"])
    fs = HadoopFiles(claims.sparkSession)
    for window in rule.windows(as_of):
        extract_path = f"{path}/window_start={window.start}"
        if not fs.exists(extract_path):
            write_parquet(claims.limit(0), extract_path)
    return stored


def refresh_changed_windows(
    claims: DataFrame, store: str, as_of: date | str, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Incrementally update the store to match a full load as of ``as_of``, and return its claims.

    A load contains the deduplicated claims entered and created before its date, as one extract per site
    and window. Only extracts with new rows are replaced. They are written to
    ``store/step=<YYYYMMDD>/window_start=<day>`` sorted by site, so the last committed step also serves
    as the high-water mark.
    """
    as_of = as_date(as_of)
    keys = ["window_start", "site_id"]
    load_df = split_by_date_window(
        claims.where(_is_known_before(as_of)), "claim_created_date", as_of, rule
    )
    versioned_table = VersionedTable(
        claims.sparkSession, store, partition_by=("window_start",)
    )
    extracts = GroupedTable(versioned_table, load_df.schema, keys, row_id="claim_id")

    high_water_mark = (
        date.fromisoformat(f"{step:08}") if (step := extracts.last_step()) else None
    )
    if high_water_mark is not None:
        if as_of < high_water_mark:
            raise ValueError(
                f"the store is already at {high_water_mark} and cannot go back to {as_of}"
            )
        changed_keys = (
            load_df.where(~_is_known_before(high_water_mark)).select(*keys).distinct()
        )
        load_df = salted_join(load_df, changed_keys, keys, ["claim_id"])
    if as_of != high_water_mark:
        extracts.upsert(
            int(f"{as_of:%Y%m%d}"),
            load_df.distinct().hint("rebalance", *keys).sortWithinPartitions(*keys),
        )
    return extracts.read()


def _is_known_before(cutoff: date) -> Column:
    return (col("entered_at").cast("date") < lit(cutoff)) & (
        col("claim_created_date") < lit(cutoff)
    )
