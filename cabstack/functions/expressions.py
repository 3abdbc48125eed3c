"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator between borough and zone in a zone label.
LABEL_SEPARATOR = " | "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_label(borough: str | Column, zone: str | Column) -> Column:
    """Borough, ' | ', zone; a NULL part counts as empty and the separator stays."""
    return F.concat(F.coalesce(_col(borough), F.lit("")), F.lit(LABEL_SEPARATOR),
                    F.coalesce(_col(zone), F.lit("")))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_label(ts: str | Column, sep: str = "-") -> Column:
    """``yyyy-MM`` (or ``yyyy_MM``) of a date or timestamp, month zero-padded."""
    return F.date_format(_col(ts), f"yyyy{sep}MM")


def money(c: str | Column) -> Column:
    """Exact decimal form of a money double, for sums that must not drift."""
    return _col(c).cast(T.DecimalType(38, 9))


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero in exact decimal arithmetic."""
    return F.round(_col(c).cast(T.DecimalType(38, 18)), digits)


def plain_number_text(c: str | Column) -> Column:
    """A double as the shortest decimal that reads back as it, without exponent
    and without trailing zeros or point: 8.6, 5, 10000000, 0.00001.

    Spark prints the shortest repr, with an exponent outside [1e-3, 1e7). Only then are the
    digits placed anew around the point; other numbers just lose zeros at their end. Plain string
    functions on few copies of the text keep this cheap enough for every row of a large table."""
    s = _col(c).cast("string")
    digits = F.rtrim(F.translate(F.substring_index(s, "E", 1), "-.", ""), F.lit("0"))
    exp = F.substring_index(s, "E", -1).cast("int")
    placed = (F.when(exp < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
              .when(F.length(digits) <= exp + 1, F.rpad(digits, exp + 1, F.lit("0")))
              .otherwise(F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, F.length(digits)))))
    return (F.when(~s.contains("."), s)  # whole numbers of other types, and those that aren't finite
            .when(s.contains("E"), F.concat(F.when(s.startswith("-"), "-").otherwise(""), placed))
            .otherwise(F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))))


def time_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus a fraction of seconds only when nonzero."""
    return _col(ts).cast("string")


def json_field(payload: str | Column, key: str, default: str | None = None) -> Column:
    """One top-level member of a JSON object as text; ``default`` when absent,
    NULL when it is JSON null or the payload is not an object."""
    m = F.from_json(_col(payload), T.MapType(T.StringType(), T.StringType()))
    present = F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
    return F.when(m.isNull(), F.lit(None).cast("string")) \
        .when(present, m.getItem(key)).otherwise(F.lit(default).cast("string"))
