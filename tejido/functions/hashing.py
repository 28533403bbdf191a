"""Deterministic activity identifiers built from row content with MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tejido.functions.dates import parse_timestamp

# Fields hashed, in order, after the row position, by :func:`row_hash_id`.
ROW_HASH_FIELDS = ("Nombre_Actividad", "Fecha_Actividad", "Hora_Inicio", "Direccion_Actividad",
                   "Email_Responsable", "Hoja_Origen")
# Fields concatenated by :func:`content_hash_id`.
CONTENT_FIELDS = ("Nombre_Actividad", "Fecha_Actividad", "Hora_Inicio", "Direccion_Actividad")


def _text_or_nan(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit("nan")).otherwise(c)


def row_hash_id(position: Column, columns: list[str], timestamp_col: str = "Marca_Temporal") -> Column:
    """16 upper-case hex digits of MD5 over position, parsed timestamp and six text fields.

    The timestamp renders as ``yyyy-MM-dd HH:mm:ss`` or ``NaT``; blank text renders as
    ``nan``; an absent column contributes ''.  ``columns`` is the frame's column list.
    """
    ts = parse_timestamp(timestamp_col) if timestamp_col in columns else None
    parts = [position.cast("string"),
             F.coalesce(ts.cast("string"), F.lit("NaT")) if ts is not None else F.lit("")]
    for name in ROW_HASH_FIELDS:
        parts.append(_text_or_nan(F.col(name)) if name in columns else F.lit(""))
    return F.upper(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 16))


def content_hash_id(fields: tuple[str, ...] = CONTENT_FIELDS, sep: str = "", length: int = 12) -> Column:
    """Upper-case hex MD5 prefix of the fields concatenated (null as ''), order-independent of rows."""
    parts = [F.coalesce(F.col(f), F.lit("")) for f in fields]
    return F.upper(F.substring(F.md5(F.concat_ws(sep, *parts)), 1, length))
