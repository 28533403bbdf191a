"""Date and timestamp parsing for form answers, free of session time-zone effects.

Dates are typed day-first (``7/10/2025``) or ISO (``2025-10-07``).  Parsing pulls the
numeric parts out with a regular expression and builds the value with
``try_make_timestamp_ntz``, so impossible dates give null instead of an error and no
wall-clock time is shifted by a daylight-saving gap of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tejido.functions.text import strip

_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_DMY_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):([0-5]\d)$"
_ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"

# Spanish month and weekday names, January..December and Monday..Sunday.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).cast("int")


def _build(s: Column, pattern: str, order: tuple[int, ...]) -> Column:
    parts = [_part(s, pattern, i) for i in order]
    if len(parts) == 3:
        parts += [F.lit(0), F.lit(0), F.lit(0)]
    return F.when(s.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def parse_date(c) -> Column:
    """Day-first ``d/m/yyyy`` or ISO ``yyyy-mm-dd`` text to a DATE; null when not a real date."""
    s = strip(F.col(c) if isinstance(c, str) else c)
    ts = F.coalesce(_build(s, _DMY, (3, 2, 1)), _build(s, _ISO_DATE, (1, 2, 3)))
    return ts.cast("date")


def parse_timestamp(c) -> Column:
    """Day-first ``d/m/yyyy H:MM:SS`` or ISO ``yyyy-mm-dd HH:MM:SS`` to TIMESTAMP_NTZ, else null."""
    s = strip(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(
        _build(s, _DMY_TIME, (3, 2, 1, 4, 5, 6)),
        _build(s, _ISO_TIME, (1, 2, 3, 4, 5, 6)),
    )


def parse_start(date, time) -> Column:
    """When an activity starts: its date at ``H:MM:SS`` or ``h:MM a. m.`` / ``p. m.`` as TIMESTAMP_NTZ; null without either."""
    day = parse_date(date)
    clock = strip(F.col(time) if isinstance(time, str) else time)
    full, half = r"^([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)$", r"^(0?[1-9]|1[0-2]):([0-5]\d) ([ap])\. m\.$"
    afternoon = F.when(F.regexp_extract(clock, half, 3) == "p", 12).otherwise(0)
    hour = F.when(clock.rlike(full), _part(clock, full, 1)).when(clock.rlike(half), _part(clock, half, 1) % 12 + afternoon)
    minute = F.when(clock.rlike(full), _part(clock, full, 2)).when(clock.rlike(half), _part(clock, half, 2))
    second = F.when(clock.rlike(full), _part(clock, full, 3)).otherwise(0)
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Calendar attributes of a date: yyyymmdd key, year, month, Spanish names, day."""
    d = F.col(date_col)
    return {
        "ID_Fecha": F.date_format(d, "yyyyMMdd").cast("int"),
        "Año": F.year(d),
        "Mes": F.month(d),
        "Nombre_Mes": F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)),
        "Día": F.dayofmonth(d),
        "Día_Semana": F.element_at(F.array(*[F.lit(w) for w in WEEKDAY_NAMES]), F.weekday(d) + 1),
    }
