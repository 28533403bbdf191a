"""Import of a whole workbook: every usable tab under canonical names, and a report of what each tab gave.

A header may stand over several columns of its tab.  Blank cells of the first one take the value of the next that has
one; then the repeats go.  Only afterwards do headers with different texts for the same question merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.operators.lookups import collect_rules
from tejido.operators.schema import TabLayout, ingest_form_tabs, used_aliases

TAB_COLUMNS = "tab string, place int, has_header boolean, repeated_headers long"


def header_columns(cells: list[str | None]) -> dict[str, list[int]]:
    """Stripped header texts and the 1-based positions of their columns; blank headers name nothing."""
    columns: dict[str, list[int]] = {}
    for position, text in enumerate(cells, start=1):
        if name := (text or "").strip():
            columns.setdefault(name, []).append(position)
    return columns


def _filled(columns: dict[str, list[int]]) -> Column:
    """How many blank cells of a row take a value from a repeat of their header."""
    def content(position: int) -> Column:
        return F.coalesce(F.try_element_at("cells", F.lit(position)) != "", F.lit(False))

    total = F.lit(0)
    for first, *repeats in columns.values():
        for at, repeat in enumerate(repeats):  # the first repeat with a value fills the cell
            before = [first, *repeats[:at]]
            total = total + (content(repeat) & ~F.greatest(*map(content, before), F.lit(False))).cast("int")
    return total


def import_workbook(cells: DataFrame, aliases: DataFrame, tabs: list[str]) -> tuple[DataFrame, DataFrame]:
    """The combined table of all usable ``tabs``, and one report row per tab.

    ``cells`` holds ``(sheet, row_no, cells)``, row 0 of a tab being its header.  The report has ``status`` (``imported``,
    ``empty`` without data rows, or ``no_header``), ``rows_read``, ``rows_imported`` (those with any content),
    ``repeated_headers`` and ``cells_filled``.  Raises an error if no tab can be imported.
    """
    header_rows = cells.filter((F.col("row_no") == 0) & F.col("sheet").isin(tabs)).select("sheet", "cells")
    headers = {row["sheet"]: header_columns(row["cells"] or []) for row in collect_rules(header_rows, ["sheet"])}
    canonical = used_aliases(aliases, header_rows)

    data = cells.filter((F.col("row_no") != 0) & F.col("sheet").isin(tabs))
    filled = F.lit(0)
    for tab, columns in headers.items():
        if any(len(positions) > 1 for positions in columns.values()):
            filled = F.when(F.col("sheet") == tab, _filled(columns)).otherwise(filled)
    content = F.exists("cells", lambda cell: cell.isNotNull() & (cell != ""))
    counted = (data.groupBy(F.col("sheet").alias("tab"))
               .agg(F.count("*").alias("rows_read"), F.count_if(content).alias("with_content"), F.sum(filled).alias("filled")))
    known = cells.sparkSession.createDataFrame(
        [(tab, place, tab in headers, sum(len(positions) - 1 for positions in headers.get(tab, {}).values()))
         for place, tab in enumerate(tabs)], TAB_COLUMNS)
    status = F.when(F.col("rows_read").isNull(), "empty").when(~F.col("has_header"), "no_header").otherwise("imported")
    report = known.join(counted, "tab", "left").withColumn("status", status)
    used = F.col("status") == "imported"
    report = report.select("tab", "status", F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                           F.when(used, F.col("with_content")).otherwise(0).alias("rows_imported"), "repeated_headers",
                           F.when(used, F.col("filled")).otherwise(0).alias("cells_filled"))

    usable = [row["tab"] for row in report.filter(used).collect()]  # one row per tab
    if not usable:
        raise ValueError(f"none of the tabs can be imported: {', '.join(tabs)}")
    layouts = []
    for tab in sorted(usable, key=tabs.index):
        columns: dict[str, list[int]] = {}
        for name, positions in headers[tab].items():
            columns.setdefault(canonical.get(name, name), []).extend(positions)
        layouts.append(TabLayout(tab, columns))
    return ingest_form_tabs(cells, aliases, sheet_order=tabs, layouts=layouts), report
