"""Workbook sheets stored as cells (one row per stored cell) read as typed tables.

Row 1 of a sheet is its header. Column names come from the header text (missing or empty →
col_{i}, repeats get _1, _2 in column order). Cell kinds follow the stored cell type and number
format: number cells whose format has both y and d are dates (day serial numbers from
1899-12-30 UTC). Every step is a join or grouped aggregate over the cell table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.sources.typed_tables import write_tables

# Day zero of workbook date serial numbers, as Unix microseconds (1899-12-30 00:00 UTC).
SERIAL_EPOCH_MICROS = -2209161600 * 1_000_000
# Text values read as missing in workbook cells.
NA_TEXT = ["#N/A", "NA", "N/A", "null", "NaN", "None", ""]
SHEET = ["book_path", "sheet_index"]


def list_sheets(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    sizes = cells.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("n_cells"), F.max("row_num").alias("n_rows"))
    return sheets.join(sizes, SHEET, "left").select(
        *SHEET,
        "sheet_name",
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("int").alias("n_rows"),
        (F.coalesce(F.col("n_cells"), F.lit(0)) == 0).alias("is_empty"),
    )


def column_names(cells: DataFrame) -> DataFrame:
    """(book_path, sheet_index, col_num, col_name) for every column holding any cell."""
    columns = cells.select(*SHEET, "col_num").distinct()
    header = cells.filter(F.col("row_num") == 1).select(*SHEET, "col_num", F.col("value").alias("raw"))
    named = columns.join(header, SHEET + ["col_num"], "left")
    base = F.when(F.col("raw").isNull() | (F.col("raw") == ""), F.concat(F.lit("col_"), (F.col("col_num") - 1).cast("string"))).otherwise(
        F.col("raw")
    )
    named = named.withColumn("base", base)
    nth = F.row_number().over(Window.partitionBy(*SHEET, "base").orderBy("col_num")) - 1
    name = F.when(nth == 0, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("_"), nth.cast("string")))
    return named.select(*SHEET, "col_num", name.alias("col_name"))


def cell_kind(cell_type: Column, number_format: Column) -> Column:
    fmt = F.lower(F.coalesce(number_format, F.lit("")))
    is_date = fmt.contains("y") & fmt.contains("d")
    return (
        F.when((cell_type == "n") & is_date, F.lit("date"))
        .when(cell_type == "n", F.lit("number"))
        .when(cell_type.isin("s", "inlineStr"), F.lit("text"))
        .when(cell_type == "b", F.lit("boolean"))
        .when(cell_type == "e", F.lit("error"))
    )


def serial_time(days: Column) -> Column:
    return F.timestamp_micros((F.lit(SERIAL_EPOCH_MICROS) + F.round(days * F.lit(86400.0 * 1e6))).cast("long"))


def is_missing(kind: Column, text: Column) -> Column:
    return (kind == "error") | ((kind == "text") & text.isin(*NA_TEXT))


def typed_cells(cells: DataFrame) -> DataFrame:
    """One row per stored data cell (row_num > 1) with its column name, kind and typed value."""
    names = column_names(cells)
    data = cells.filter(F.col("row_num") > 1).join(names, SHEET + ["col_num"])
    kind = cell_kind(F.col("cell_type"), F.col("number_format"))
    value = F.col("value")
    return data.select(
        *SHEET,
        "row_num",
        "col_num",
        "col_name",
        kind.alias("kind"),
        value.alias("text"),
        F.when(kind == "number", value.try_cast("double")).alias("number"),
        F.when(kind == "boolean", value == "1").alias("flag"),
        F.when(kind == "date", serial_time(value.try_cast("double"))).alias("at"),
    )


def column_report(cells: DataFrame) -> DataFrame:
    """(book_path, sheet_index, col_num, col_name, col_type, n_rows, n_null, n_beyond_long) per column holding any
    cell of a non-empty sheet. Missing, error and NA-text cells are null; the type follows all
    non-null data values."""
    typed = typed_cells(cells)
    present = typed.filter(~is_missing(F.col("kind"), F.col("text")))
    number = F.col("kind") == "number"
    stats = present.groupBy(*SHEET, "col_num").agg(
        F.count(F.lit(1)).alias("nn"),
        F.count_if(~(number & (F.col("number") == F.floor("number")))).alias("not_int"),
        F.count_if(~number).alias("not_num"),
        F.count_if(F.col("kind") != "boolean").alias("not_bool"),
        F.count_if(F.col("kind") != "date").alias("not_date"),
        F.count_if(number & F.col("number").try_cast("long").isNull()).alias("n_beyond_long"),
    )
    depth = cells.groupBy(*SHEET).agg((F.max("row_num") - 1).alias("n_rows"))
    names = column_names(cells)
    out = names.join(depth, SHEET).join(stats, SHEET + ["col_num"], "left").fillna(0, subset=["nn", "not_int", "not_num", "not_bool", "not_date", "n_beyond_long"])
    kind = (
        F.when(F.col("nn") == 0, F.lit("double"))
        .when(F.col("not_int") == 0, F.lit("bigint"))
        .when(F.col("not_num") == 0, F.lit("double"))
        .when(F.col("not_bool") == 0, F.lit("boolean"))
        .when(F.col("not_date") == 0, F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    return out.select(
        *SHEET,
        "col_num",
        "col_name",
        kind.alias("col_type"),
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("nn")).cast("long").alias("n_null"),
        F.when(kind == "bigint", F.col("n_beyond_long")).otherwise(0).alias("n_beyond_long"),
    )


def write_typed_tables(cells: DataFrame, report: DataFrame, out: str) -> None:
    """Write each non-empty sheet as a table with the columns of ``column_report``; blank rows are kept.

    Integer columns with numbers beyond 64 bits are stored as doubles.
    """
    stored_type = F.when(F.col("n_beyond_long") > 0, "double").otherwise(F.col("col_type"))
    columns = report.select(table_id(), F.col("col_num").alias("place"), F.col("col_name").alias("name"), stored_type.alias("type"))
    present = ~is_missing(cell_kind(F.col("cell_type"), F.col("number_format")), F.col("value"))
    stored = cells.where("row_num > 1").where(present).select(*SHEET, "row_num", F.struct("col_num", "value").alias("cell"))
    last = cells.groupBy(*SHEET).agg(F.max("row_num").alias("last")).where("last > 1")
    every = last.select(*SHEET, F.explode(F.sequence(F.lit(2), "last")).alias("row_num"), F.lit(None).cast(stored.schema["cell"].dataType).alias("cell"))
    rows = stored.unionByName(every).groupBy(*SHEET, "row_num").agg(F.map_from_entries(F.collect_set("cell")).alias("cells"))

    def value(place: int, kind: str) -> Column:
        text = F.try_element_at("cells", F.lit(place))
        if kind == "timestamp":
            return serial_time(text.try_cast("double"))
        if kind == "bigint":
            return F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))
        return text == "1" if kind == "boolean" else text.try_cast(kind)

    write_tables(rows.select(table_id(), "cells"), columns, value, out)


def table_id() -> Column:
    return F.md5(F.concat_ws("#", *SHEET)).alias("table_id")
