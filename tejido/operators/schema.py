"""Schema alignment of raw form tabs: ragged rows to one canonical activity table.

Each tab of the response spreadsheet lands as rows ``(row_id, sheet, row_no, cells)``.
Row 0 of a tab is its header; the tabs word the same questions differently, so header
texts are stripped and mapped through an alias table to canonical column names.  Headers
are one row per tab, so they are read to the driver to build the projection; the data
rows are mapped in a single pass with one ``CASE sheet`` expression per canonical column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.functions.text import PLACEHOLDERS, is_blank, strip
from tejido.operators.lookups import collect_rules

SOURCE_COL = "Hoja_Origen"

# Default fill values per canonical column, applied to null or '' cells.
FORM_DEFAULTS = {
    "Enmarca_En": "No especificado",
    "Enfoque_Estrategico": "No especificado",
    "Enfoque_Actividad": "No especificado",
    "Responsable_Actividad": "No especificado",
    "Articulacion": "N/A",
    "Linea_Seguridad": "No aplica",
    "Linea_Convivencia": "No aplica",
    "Linea_Justicia": "No aplica",
    "Estado": "Pendiente",
    "Recibir_Correo": "No",
    "ID_Evento": "",
    "Quien_Rechazo": "",
    "Fecha_Cancelacion": "",
}
# Per-UPZ barrio columns share one default.
BARRIO_COLUMN_PREFIX = "Barrios_UPZ"
BARRIO_COLUMN_DEFAULT = "N/A"

# Stripped copies added to the canonical table, with the constant used when the source
# column does not exist at all.
DERIVED_STRIPPED = (("UPZ_Enriquecida", "UPZ", "Sin UPZ"),
                    ("Zona_Enriquecida", "Zona", "Sin Zona"),
                    ("Estrategia", "Estrategia_Impactar", "Sin estrategia"))

# UPZ codes tried, in order, when picking the barrio column named in the UPZ answer.
BARRIO_CODE_ORDER = ("41", "42", "43", "58", "57")


@dataclass(frozen=True)
class TabLayout:
    """Header of one tab: canonical column -> the 1-based cell positions that feed it."""

    sheet: str
    columns: dict[str, list[int]]


def used_aliases(aliases: DataFrame, header_rows: DataFrame) -> dict[str, str]:
    """Canonical names of the stripped texts in ``header_rows``; all other aliases, however many, stay where they are."""
    texts = header_rows.select(F.explode("cells").alias("text")).select(strip("text").alias("name")).distinct()
    used = aliases.select("header", strip("header").alias("name"), "canonical").join(texts, "name", "left_semi")
    return {row["name"]: row["canonical"] for row in collect_rules(used, ["header"])}


def read_layouts(sheet_rows: DataFrame, aliases: DataFrame, header_row_no: int = 0) -> list[TabLayout]:
    """Read each tab's header row and map its stripped header texts to canonical names.

    Headers without an alias keep their stripped text.  The result is a few dozen names
    per tab, so it is collected; data rows never reach the driver.
    """
    header_rows = sheet_rows.filter(F.col("row_no") == header_row_no).select("sheet", "cells")
    alias_map = used_aliases(aliases, header_rows)
    headers = collect_rules(header_rows, ["sheet"])
    layouts = []
    for row in headers:
        columns: dict[str, list[int]] = {}
        for pos, text in enumerate(row["cells"] or [], start=1):
            name = (text or "").strip()
            canonical = alias_map.get(name, name)
            if canonical:
                columns.setdefault(canonical, []).append(pos)
        layouts.append(TabLayout(row["sheet"], columns))
    return layouts


def first_column_only(layouts: list[TabLayout]) -> list[TabLayout]:
    """Layouts where a name repeated in a header keeps only its first (leftmost) column."""
    return [TabLayout(lay.sheet, {name: positions[:1] for name, positions in lay.columns.items()})
            for lay in layouts]


def canonical_order(layouts: list[TabLayout], sheet_order: list[str] | None = None) -> list[str]:
    """Canonical names in order of first appearance, tabs taken in ``sheet_order``."""
    ordered = _ordered_layouts(layouts, sheet_order)
    names: list[str] = []
    for lay in ordered:
        for name in lay.columns:
            if name not in names:
                names.append(name)
    return names


# Rows of a tab are ordered after all rows of the tabs before it, in one long key.
_TAB_SHIFT = 1 << 42


def tab_order(tabs: list[str], first: tuple[str, ...] | list[str] = (), tab_col: str = "sheet", row_col: str = "row_no") -> Column:
    """One long ordering key: each tab's own rank in the high bits, the row number below.

    Tabs go as in ``first``, all others of ``tabs`` after them by name.
    """
    ranked = [*first, *sorted(set(tabs) - set(first))]
    rank = F.array_position(F.array(*map(F.lit, ranked)), F.col(tab_col)) - 1
    return rank * F.lit(_TAB_SHIFT) + F.col(row_col)


def _ordered_layouts(layouts: list[TabLayout], sheet_order: list[str] | None) -> list[TabLayout]:
    if not sheet_order:
        return layouts
    rank = {s: i for i, s in enumerate(sheet_order)}
    return sorted(layouts, key=lambda lay: rank.get(lay.sheet, len(rank)))


def _cell(pos: int, pad_missing: bool) -> Column:
    cell = F.try_element_at(F.col("cells"), F.lit(pos))
    return F.coalesce(cell, F.lit("")) if pad_missing else cell


def _merged(positions: list[int], skip_empty: bool, pad_missing: bool) -> Column:
    cells = [_cell(p, pad_missing) for p in positions]
    if len(cells) == 1:
        return cells[0]
    if skip_empty:
        # leftmost non-empty value; '' only when every source is empty
        merged = F.coalesce(*[F.nullif(c, F.lit("")) for c in cells])
        return F.coalesce(merged, F.lit("")) if pad_missing else merged
    return F.coalesce(*cells)


def ingest_form_tabs(sheet_rows: DataFrame, aliases: DataFrame, sheet_order: list[str] | None = None,
                     pad_missing: bool = True, skip_empty: bool = True,
                     layouts: list[TabLayout] | None = None) -> DataFrame:
    """Raw tab rows to the canonical activity table, one row per non-empty data row.

    - short rows are padded with '' (``pad_missing``) or left null;
    - several headers of one tab mapping to one column merge to the leftmost non-empty
      value (``skip_empty``) or the leftmost non-null one;
    - rows whose cells are all '' or null are dropped;
    - ``Hoja_Origen`` carries the tab name; columns absent from a tab are null.

    Output: ``sheet, row_no`` then the canonical columns, then ``Hoja_Origen``.
    """
    layouts = layouts if layouts is not None else read_layouts(sheet_rows, aliases)
    if not layouts:
        raise ValueError("no tab has a header row; there is nothing to ingest")
    names = canonical_order(layouts, sheet_order)
    sheets = [lay.sheet for lay in layouts]
    data = sheet_rows.filter((F.col("row_no") != 0) & F.col("sheet").isin(sheets))

    def per_sheet(build) -> Column:
        expr = None
        for lay in layouts:
            value = build(lay)
            if value is None:
                continue
            cond = F.col("sheet") == lay.sheet
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr if expr is not None else F.lit(None).cast("string")

    cols = [per_sheet(lambda lay, n=n: _merged(lay.columns[n], skip_empty, pad_missing)
                      if n in lay.columns else None).alias(n) for n in names]
    # content counts wherever it stands, also under a blank header or past its end
    nonempty = F.exists("cells", lambda cell: cell.isNotNull() & (cell != ""))
    return (data.filter(nonempty)
            .select("sheet", "row_no", *cols, F.col("sheet").alias(SOURCE_COL)))


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None,
                  barrio_prefix: str = BARRIO_COLUMN_PREFIX, barrio_default: str = BARRIO_COLUMN_DEFAULT,
                  create_missing: bool = True) -> DataFrame:
    """Replace null or '' cells with a per-column default; absent columns are created filled."""
    defaults = dict(FORM_DEFAULTS if defaults is None else defaults)
    for c in df.columns:
        if c.startswith(barrio_prefix):
            defaults.setdefault(c, barrio_default)
    updates = {}
    for c, d in defaults.items():
        if c in df.columns:
            updates[c] = F.when(is_blank(c), F.lit(d)).otherwise(F.col(c))
        elif create_missing:
            updates[c] = F.lit(d)
    return df.withColumns(updates)


def derive_stripped(df: DataFrame, spec=DERIVED_STRIPPED) -> DataFrame:
    """Add stripped copies (blank gives ''); a constant only when the source column is absent."""
    return df.withColumns({
        target: F.coalesce(strip(source), F.lit("")) if source in df.columns else F.lit(const)
        for target, source, const in spec
    })


def barrio_from_code(df: DataFrame, selector: str = "UPZ", codes=BARRIO_CODE_ORDER,
                     prefix: str = BARRIO_COLUMN_PREFIX, out: str = "Barrio_Extraido",
                     empty_label: str = "Sin barrio") -> DataFrame:
    """Take the barrio from the column of the first code found in the UPZ answer.

    The first code that occurs anywhere in the answer ends the search, even if its column
    is empty; an empty, 'N/A' or 'nan' value, or no code, gives ``empty_label``.
    """
    expr = None
    sel = F.col(selector) if selector in df.columns else F.lit(None).cast("string")
    for code in codes:
        col_name = f"{prefix}{code}"
        value = strip(col_name) if col_name in df.columns else F.lit(None).cast("string")
        picked = F.when(value.isNull() | value.isin("", "N/A", "nan"), F.lit(empty_label)).otherwise(value)
        cond = sel.contains(code)
        expr = F.when(cond, picked) if expr is None else expr.when(cond, picked)
    return df.withColumn(out, expr.otherwise(F.lit(empty_label)) if expr is not None else F.lit(empty_label))


def conform_columns(df: DataFrame, expected: list[str], required: list[str]) -> DataFrame:
    """Report which expected columns exist; raise if a required one is missing."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    rows = [(c, c in present, c in required) for c in expected]
    return df.sparkSession.createDataFrame(rows, "column string, present boolean, required boolean")


def complete_flag(required: list[str]) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & ~is_blank(c)
    return cond


def tabs_without_header(sheet_rows: DataFrame, layouts: list[TabLayout]) -> DataFrame:
    """``sheet, n_rows``: tabs that hold data rows but no header, which ingest skips."""
    known = [lay.sheet for lay in layouts]
    rows = sheet_rows.filter(F.col("row_no") != 0)
    if known:
        rows = rows.filter(~F.coalesce(F.col("sheet").isin(known), F.lit(False)))
    return rows.groupBy("sheet").agg(F.count(F.lit(1)).alias("n_rows"))


def merge_suffixed(df: DataFrame, suffix: str = ".1") -> DataFrame:
    """Fill nulls of each column ``X`` from ``X<suffix>`` (a repeated header), then drop the copy.

    A copy whose base column is absent is renamed to the base name.  Names may contain
    dots, so every reference is quoted.
    """
    names = df.columns
    copies = {c[: -len(suffix)]: c for c in names if c.endswith(suffix) and len(c) > len(suffix)}
    out = []
    for c in names:
        if c in copies.values() and c[: -len(suffix)] in names:
            continue
        q = F.col(f"`{c}`")
        if c in copies:
            out.append(F.coalesce(q, F.col(f"`{copies[c]}`")).alias(c))
        elif c in copies.values():
            out.append(q.alias(c[: -len(suffix)]))
        else:
            out.append(q.alias(c))
    return df.select(*out)


def filter_placeholders(df: DataFrame, col: str, values=PLACEHOLDERS) -> DataFrame:
    """Rows whose ``col`` is non-null and, stripped, none of the placeholder values."""
    return df.filter(F.col(col).isNotNull() & ~strip(col).isin(*values))
