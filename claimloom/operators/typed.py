"""Apply types to report columns, either inferred from their values or taken from the known claims schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from claimloom.config import FILE_KEY
from claimloom.functions import inference
from claimloom.functions.columns import evaluate_once, let
from claimloom.functions.records import count_where, values_at
from claimloom.functions.values import parse_amount, parse_date, parse_id
from claimloom.operators.clean import merge_report_rows, nullify_missing_cells
from claimloom.operators.union import Layout, explode_columns, union_column_names
from claimloom.sources.naming import get_file_key_columns
from claimloom.sources.reports import Reports

CLAIM_PARSERS = {
    "claim_id": parse_id,
    "patient_id": parse_id,
    "claim_created_date": parse_date,
    "date_of_service": parse_date,
    "total_charge": parse_amount,
}


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Return one row per file and column, with the inferred ``column_type`` and the ``non_null`` cell count."""
    cells = col("cells")
    grouped = explode_columns(nullify_missing_cells(blocks)).groupBy(
        *get_file_key_columns(blocks), "position", "column_name"
    )
    return grouped.agg(
        inference.infer_array_type(cells).alias("column_type"),
        F.sum(count_where(cells, isnotnull)).alias("non_null"),
    )


def format_by_inferred_type(reports: Reports) -> DataFrame:
    """Return the blocks of readable files, with each cell formatted by its column's inferred type in that file.

    A column containing a number that overflows a double stays text. Types for small files are inferred
    in the same pass; only large (split) files are read twice.
    """
    records = col("records")
    masked_records = transform(
        records, lambda record: transform(record, _mask_overflow)
    )

    def infer_type_at(_: Column, position: Column) -> Column:
        return let(
            transform(values_at(records, position), _mask_overflow),
            inference.type_of_array,
        )

    types = transform("columns", infer_type_at)
    if reports.any_split:
        reports = reports.stored()
        ordered_types = sort_array(
            collect_list(struct("position", "column_type"))
        ).column_type
        column_types = infer_column_types(
            reports.blocks().where("is_split").withColumn("records", masked_records)
        )
        split_file_types = column_types.groupBy(*FILE_KEY).agg(
            ordered_types.alias("types")
        )
        reports = reports.choose(
            reports.manifest.join(split_file_types, list(FILE_KEY), "left")
        )
        types = coalesce("types", types)
    formatted_records = transform(
        records, lambda record: zip_with(record, col("types"), inference.print_typed)
    )
    return (
        evaluate_once(nullify_missing_cells(reports.blocks()), types=types)
        .withColumn("records", formatted_records)
        .drop("types")
    )


def _mask_overflow(cell: Column) -> Column:
    return when(inference.overflows_double(cell), "too large").otherwise(cell)


def scan_typed_csv(reports: Reports) -> DataFrame:
    """Union the raw rows of all readable files and cast each column to the type inferred from all its values."""
    readable_reports = reports.readable().stored()
    layout = Layout(union_column_names(readable_reports.manifest))
    df = merge_report_rows(readable_reports, layout)
    if not layout.names:
        return df
    types = df.agg(
        *(inference.infer_column_type(layout.column(name)) for name in layout.names)
    ).first()
    typed_columns = {
        stored_name: layout.column(name).cast(inference.SPARK_TYPES[column_type])
        for (name, stored_name), column_type in zip(
            layout.stored_names.items(), types, strict=True
        )
    }
    return df.withColumns(typed_columns)


def with_claim_types(df: DataFrame) -> DataFrame:
    """Parse the ids, dates and charge of cleaned claim rows, listing malformed columns in ``bad_columns``.

    An empty cell counts as missing rather than malformed, except in ``claim_id``. Values are not repaired.
    """
    expects_value = {name: col(name) != "" for name in CLAIM_PARSERS} | {
        "claim_id": lit(True)
    }
    flagged = df.withColumn(
        "_expected", struct(*(flag.alias(name) for name, flag in expects_value.items()))
    )
    parsed = flagged.withColumns(
        {name: parse(col(name)) for name, parse in CLAIM_PARSERS.items()}
    )
    bad_columns = (
        when(col("_expected")[name] & col(name).isNull(), name)
        for name in CLAIM_PARSERS
    )
    return parsed.withColumn("bad_columns", array_compact(array(*bad_columns))).drop(
        "_expected"
    )


def with_claim_ids(df: DataFrame) -> DataFrame:
    """Parse ``claim_id`` as a number and drop rows where it is missing or malformed."""
    return evaluate_once(df, claim_id=parse_id(col("claim_id"))).where(
        col("claim_id").isNotNull()
    )
