"""Landed monthly CSV files, held as a table of lines.

Each row of a line table is one line of one landing of a file:
``source_file``, ``landed_at``, ``line_no`` (1-based; line 1 is the header)
and ``line``.  Working on lines rather than on a CSV reader lets every job
see the raw text - to report why a line is rejected, to bind fields by each
file's own header, or to apply one of the three sets of loading rules:

* by name   - fields bind by the file's header; the frame profile;
* strict    - positional, exact field count, plain literals (bulk copy);
* tolerant  - positional, surplus fields ignored, blank lines skipped,
              integers may carry a zero fraction (warehouse external table).

All parsing is built-in Spark string functions: a quote-aware split, regex
validation and ``try_cast``.  A file's header is attached to its data lines by
a join on the landing, broadcast when the number of landings is proved small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstack.session import stored_side
from cabstack.schemas import MONEY, Service
from cabstack.session import cut_lineage

# A comma outside double quotes: the field separator of RFC 4180 CSV.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Monthly file names: {service}_tripdata_{yyyy}-{MM}[-{n}].{csv|csv.gz|parquet}
FILE_NAME = r"^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})(?:-([0-9]+))?\.(csv\.gz|csv|parquet)$"

# Literal forms accepted for each kind of field.
INTEGER_TEXT = r"^-?[0-9]+$"
INTEGER_ZERO_FRACTION_TEXT = r"^-?[0-9]+(\.0+)?$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

LANDING = ["source_file", "landed_at"]

# Reasons a line is rejected, in the order they are checked.
REASONS = ("blank", "field_count", "bad_integer", "bad_number", "bad_time")


# ------------------------------------------------------------ file names

def file_name_parts(name: str | Column = "source_file") -> dict[str, Column]:
    """service, month (yyyy-MM), month_underscore, chunk, format and filename
    (the name without a final .gz) of a monthly file name; NULL parts when the
    name does not follow the pattern."""
    c = F.col(name) if isinstance(name, str) else name
    ok = c.rlike(FILE_NAME)

    def part(i):
        return F.when(ok, F.regexp_extract(c, FILE_NAME, i))

    return {
        "filename": F.regexp_replace(c, r"\.gz$", ""),
        "service": part(1),
        "month": F.when(ok, F.concat(part(2), F.lit("-"), part(3))),
        "month_underscore": F.when(ok, F.concat(part(2), F.lit("_"), part(3))),
        "chunk": F.when(ok & (part(4) != ""), part(4).cast("int")),
        "format": part(5),
    }


# ------------------------------------------------------------ fields

def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def split_fields(line: str | Column = "line") -> Column:
    """The fields of a CSV line, quotes removed ('' for an empty field).

    Only lines holding a quote take the quote-aware split; the rest are split
    on every comma."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.contains('"'), F.transform(F.split(c, FIELD_SPLIT, -1), _unquote)) \
        .otherwise(F.split(c, ",", -1))


# ------------------------------------------------------------ landings

def latest_landings(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest landing (largest landed_at)."""
    latest = lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(stored_side(latest), LANDING, "left_semi")


def service_lines(lines: DataFrame, svc: Service, months: list[str] | None = None) -> DataFrame:
    """Lines of one service's files (optionally only some months)."""
    parts = file_name_parts()
    out = lines.where(F.col("source_file").startswith(f"{svc.name}_tripdata_") & (parts["service"] == svc.name))
    if months is not None:
        out = out.where(parts["month"].isin(list(months)))
    return out


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields("line"))


def attach_headers(lines: DataFrame, one_file: bool = False) -> DataFrame:
    """Data lines (line_no > 1) with their landing's header fields as ``header``.

    The headers, one row per landing, are stored first so that Spark knows their
    size when it plans the join; with ``one_file`` there is only one."""
    headers = (lines.where(F.col("line_no") == 1)
               .select(*LANDING, split_fields("line").alias("header")))
    data = with_fields(lines.where(F.col("line_no") > 1))
    return data.join(headers if one_file else stored_side(headers), LANDING, "left")


# ------------------------------------------------------------ typing

def integer_value(v: Column) -> Column:
    """Whole number from text, a zero fraction allowed (2.0 -> 2)."""
    return F.regexp_replace(v, r"\.0+$", "").try_cast("bigint")


def time_ntz(v: Column) -> Column:
    return F.when(v.rlike(TIME_TEXT), v.try_cast("timestamp_ntz"))


def time_utc(v: Column) -> Column:
    return F.when(v.rlike(TIME_TEXT), F.concat(v, F.lit("+00:00")).try_cast("timestamp"))


# ------------------------------------------------------------ value arrays
#
# A line's values for the service's columns are first gathered into one array
# column ``vals`` (service order, NULL for a missing or empty field); checks
# and casts then read ``vals[i]``.  Keeping the split and the lookup in one
# expression evaluated once per line keeps generated code small and avoids
# re-splitting the line for every column.

def values_by_name(svc: Service) -> Column:
    """Values bound by the landing's header names (``header`` column)."""
    names = F.array(*[F.lit(c) for c in svc.columns])
    return F.transform(names, lambda c: F.nullif(
        F.try_element_at(F.col("fields"), F.nullif(F.array_position(F.col("header"), c), F.lit(0)).cast("int")),
        F.lit("")))


def values_by_position(svc: Service) -> Column:
    n = len(svc.columns)
    return F.transform(F.sequence(F.lit(1), F.lit(n)),
                       lambda p: F.nullif(F.try_element_at(F.col("fields"), p), F.lit("")))


def _val(svc: Service, c: str) -> Column:
    return F.col("vals")[svc.columns.index(c)]


# Fault codes, in the order the reasons are checked.
FAULTS = ("bad_integer", "bad_number", "bad_time")


def fault_code(svc: Service, integer_pattern: str, integer_cols=None, integer_type: str = "bigint",
               number_type: str = "double") -> Column:
    """0 when every value of ``vals`` reads as its kind, else the code of the
    first applicable fault: 1 integer, 2 number, 3 time.  A number beyond the
    range of the type that stores it doesn't read as its kind.

    One higher-order function walks the values once, so the result can be
    filtered on and projected without re-reading the line per column."""
    def code(c: str) -> str:
        k = svc.kind(c)
        if k == "integer" and (integer_cols is None or c in integer_cols):
            return "i"
        return {"decimal": "d", "time": "t"}.get(k, "-")

    kinds = F.array(*[F.lit(code(c)) for c in svc.columns])

    def in_range(v):
        number = v.try_cast(number_type)
        return F.abs(number) < float("inf") if number_type == "double" else number.isNotNull()

    def one(v, i):
        k = F.element_at(kinds, i + 1)
        return (F.when(v.isNull(), F.lit(0))
                .when((k == "i") & (~v.rlike(integer_pattern) | integer_value(v).try_cast(integer_type).isNull()), F.lit(1))
                .when((k == "d") & ~(v.rlike(DECIMAL_TEXT) & in_range(v)), F.lit(2))
                .when((k == "t") & (~v.rlike(TIME_TEXT) | v.try_cast("timestamp_ntz").isNull()), F.lit(3))
                .otherwise(F.lit(0)))

    codes = F.filter(F.transform(F.col("vals"), one), lambda x: x > 0)
    return F.coalesce(F.array_min(codes), F.lit(0))


def _reason(checks: list[tuple[str, Column]], otherwise: Column | None = None) -> Column:
    out = otherwise if otherwise is not None else F.lit(None).cast("string")
    for name, cond in reversed(checks):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


# ------------------------------------------------------------ by header name

def bind_by_name(lines: DataFrame, svc: Service, one_file: bool = False) -> DataFrame:
    """Data lines with ``reason`` (NULL when accepted) and ``vals``, the
    service's columns as text, each bound by the file's own header."""
    data = attach_headers(lines, one_file=one_file).select(*LANDING, "line_no", "line", "fields", "header",
                                        values_by_name(svc).alias("vals"))
    fault = fault_code(svc, INTEGER_ZERO_FRACTION_TEXT)
    reason = _reason([
        ("blank", F.col("line") == ""),
        ("field_count", F.size("fields") != F.size("header")),
    ], F.when(fault > 0, F.element_at(F.array(*[F.lit(f) for f in FAULTS]), fault)))
    return data.select(*LANDING, "line_no", "line", "vals", reason.alias("reason"))


def type_frame(svc: Service) -> list[Column]:
    """``vals`` to the frame profile: integers bigint, times timestamp_ntz,
    flag text, other columns double."""
    out = []
    for c in svc.columns:
        kind = svc.kind(c)
        v = _val(svc, c)
        if kind == "integer":
            v = integer_value(v)
        elif kind == "time":
            v = time_ntz(v)
        elif kind == "decimal":
            v = v.try_cast("double")
        out.append(v.alias(c))
    return out


def frame_values(lines: DataFrame, svc: Service) -> DataFrame:
    """Data lines that aren't blank, with ``vals`` bound by each file's own header and ``bad`` where one can't be read.

    An empty field and N/A are NULL, and so are fields that a short line lacks; a surplus field is a fault."""
    data = attach_headers(lines).where(F.col("line") != "")
    data = data.select(*LANDING, "line_no", "fields", "header",
                       F.transform(values_by_name(svc), lambda v: F.nullif(v, F.lit("N/A"))).alias("vals"))
    bad = (F.size("fields") > F.size("header")) | (fault_code(svc, INTEGER_ZERO_FRACTION_TEXT) > 0)
    return data.select(*LANDING, "line_no", "vals", bad.alias("bad"))


def parse_by_name(lines: DataFrame, svc: Service, one_file: bool = False
                  ) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines with reason) of one service;
    ``one_file`` says that ``lines`` holds a single landing."""
    bound = bind_by_name(service_lines(lines, svc), svc, one_file)
    accepted = bound.where(F.col("reason").isNull()).select(*LANDING, "line_no", *type_frame(svc))
    rejected = bound.where(F.col("reason").isNotNull()).select(*LANDING, "line_no", "line", "reason")
    return accepted, rejected


def quarantine_lines(lines: DataFrame, services: list[Service]) -> DataFrame:
    """Rejected data lines of all given services, with the first failing reason."""
    out = None
    for svc in services:
        _, rejected = parse_by_name(lines, svc)
        out = rejected if out is None else out.unionByName(rejected)
    return out


# ------------------------------------------------------------ by position

def with_positional_values(data: DataFrame, svc: Service) -> DataFrame:
    return data.withColumn("vals", values_by_position(svc))


def strict_bad(svc: Service, integer_cols=None) -> Column:
    """TRUE when a data line breaks the strict bulk-load rules: blank, another
    field count, or a value that is not a plain literal of its kind."""
    return ((F.col("line") == "") | (F.size("fields") != len(svc.columns))
            | (fault_code(svc, INTEGER_TEXT, integer_cols) > 0))


def tolerant_bad(svc: Service) -> Column:
    """TRUE when a non-blank data line breaks the tolerant rules: too few fields,
    or a typed value (counts, money, times) that does not read as its type."""
    typed_ints = {c for c in svc.columns if isinstance(svc.spark_type(c, "warehouse"), T.LongType)}
    money = MONEY.simpleString()
    return (F.size("fields") < len(svc.columns)) | (fault_code(svc, INTEGER_ZERO_FRACTION_TEXT, typed_ints, number_type=money) > 0)


def staged_bad(svc: Service) -> Column:
    """TRUE when a line cannot be bulk-copied into the staged table: blank,
    another field count, or a value that is not a plain literal of its staged
    type (ids and codes are text there and take any value)."""
    typed_ints = {c for c in svc.columns if isinstance(svc.spark_type(c, "staged"), T.IntegerType)}
    return ((F.col("line") == "") | (F.size("fields") != len(svc.columns))
            | (fault_code(svc, INTEGER_TEXT, typed_ints, "int") > 0))


def type_profile(svc: Service, profile: str) -> list[Column]:
    """``vals`` of a validated line typed by ``profile`` (``staged`` or
    ``warehouse``).  Text columns keep the field as written."""
    out = []
    for c in svc.columns:
        v = _val(svc, c)
        t = svc.spark_type(c, profile)
        kind = svc.kind(c)
        if isinstance(t, T.StringType):
            out.append(v.alias(c))
        elif kind == "time":
            out.append((time_utc(v) if profile == "warehouse" else time_ntz(v)).alias(c))
        elif kind == "integer":
            out.append(integer_value(v).cast(t).alias(c))
        else:
            out.append(v.try_cast(t).alias(c))
    return out


def check_strict(lines: DataFrame, services: list[Service]) -> DataFrame:
    """Per landing of every given service: data_lines, bad_lines and whether the
    strict positional bulk load would accept it."""
    out = None
    for svc in services:
        svc_lines = service_lines(lines, svc)
        data = with_positional_values(with_fields(svc_lines.where(F.col("line_no") > 1)), svc)
        per = (data.groupBy(*LANDING)
               .agg(F.count(F.lit(1)).alias("data_lines"), F.count_if(strict_bad(svc)).alias("bad_lines")))
        # a landing holding only its header still gets a row
        heads = svc_lines.where(F.col("line_no") == 1).select(*LANDING)
        per = heads.join(per, LANDING, "left").select(
            *LANDING, F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"))
        out = per if out is None else out.unionByName(per)
    return out.withColumn("accepted", F.col("bad_lines") == 0)


def tolerant_rows(lines: DataFrame, svc: Service) -> tuple[DataFrame, DataFrame]:
    """(typed rows of accepted landings, per-landing report) under the tolerant
    positional rules.  One bad line rejects its whole landing."""
    data = with_fields(service_lines(lines, svc).where((F.col("line_no") > 1) & (F.col("line") != "")))
    data = with_positional_values(data, svc).withColumn("_bad", tolerant_bad(svc))
    # one row per landing, materialised once for the report and the filter
    report = cut_lineage(data.groupBy(*LANDING)
                         .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_bad").alias("bad_lines"))
                         .withColumn("accepted", F.col("bad_lines") == 0))
    bad_landings = report.where(~F.col("accepted")).select(*LANDING)
    good = data.join(bad_landings, LANDING, "left_anti")
    rows = good.select(*LANDING, "line_no", *type_profile(svc, "warehouse"))
    return rows, report
