"""Jobs over landed CSV lines: parse by header, quarantine, strict and tolerant checks."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.operators import sinks as W
from cabstack.schemas import SERVICES, service
from cabstack.sources import csv_lines as C
from cabstack.session import work_dir
from cabstack.sources.tables import read_table

log = logging.getLogger(__name__)


def _lines(spark, root):
    return read_table(spark, root, "trip_csv_lines")


def parse_trip_csv_by_name(spark: SparkSession, root: str, svc: str = "yellow",
                           quarantine_path: str | None = None) -> DataFrame:
    """Typed trip rows of every landing of a service's files, fields bound by each
    file's header.  Rejected lines, with their reason, are written to
    ``quarantine_path`` (by default a fresh folder in the shared work area)."""
    accepted, rejected = C.parse_by_name(_lines(spark, root), service(svc))
    quarantine_path = quarantine_path or os.path.join(work_dir(spark, "quarantine"), f"{svc}_rejected")
    W.publish(rejected, quarantine_path)
    return accepted


def quarantine_bad_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected data line of both services, with the first reason that applies."""
    return C.quarantine_lines(_lines(spark, root), list(SERVICES.values()))


def check_trip_csv_strict(spark: SparkSession, root: str) -> DataFrame:
    """Would each landing pass the strict positional bulk load?"""
    return C.check_strict(_lines(spark, root), list(SERVICES.values()))


def parse_trip_csv_tolerant(spark: SparkSession, root: str, svc: str = "yellow",
                            report_path: str | None = None) -> DataFrame:
    """Typed rows (warehouse profile) of the landings that read cleanly under the
    tolerant positional rules; the per-landing report goes to ``report_path``."""
    rows, report = C.tolerant_rows(_lines(spark, root), service(svc))
    report_path = report_path or os.path.join(work_dir(spark, "tolerant"), f"{svc}_landings")
    stored = spark.read.parquet(W.publish(report, report_path))
    rejected = [r["source_file"] for r in stored.where(~F.col("accepted")).collect()]
    if rejected:
        log.warning("landings rejected by the tolerant rules: %s", rejected)
    return rows


# --- SQL statements of the same results --------------------------------------
# Fields are tokenised with a CSV field pattern (quoted or bare, then a comma)
# instead of a split, as an independent statement of the same rules.

_TOKENS = r"""list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
    lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                   THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)"""
_TIME_OK = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _bad(v: str, kind: str, int_pattern: str) -> str:
    test = {
        "integer": f"NOT regexp_full_match({v}, '{int_pattern}')",
        "decimal": f"NOT regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?')",
        "time": f"(NOT regexp_full_match({v}, '{_TIME_OK}') OR try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NULL)",
    }.get(kind)
    return f"(nullif({v}, '') IS NOT NULL AND {test})" if test else "FALSE"


def _kind_any(svc, value, kind: str, int_pattern: str) -> str:
    parts = [_bad(value(i, c), kind, int_pattern) for i, c in enumerate(svc.columns) if svc.kind(c) == kind]
    return "(" + " OR ".join(parts or ["FALSE"]) + ")"


def _strict_bad_sql(svc) -> str:
    def pos(i, c):
        return f"f[{i + 1}]"
    return (f"(line = '' OR len(f) <> {len(svc.columns)} OR {_kind_any(svc, pos, 'integer', '-?[0-9]+')} "
            f"OR {_kind_any(svc, pos, 'decimal', '')} OR {_kind_any(svc, pos, 'time', '')})")


def _by_name(i, c):
    return f"f[list_position(h, '{c}')]"


def _reason_sql(svc) -> str:
    zf = "-?[0-9]+(\\.0+)?"
    return (f"CASE WHEN line = '' THEN 'blank' WHEN len(f) <> len(h) THEN 'field_count' "
            f"WHEN {_kind_any(svc, _by_name, 'integer', zf)} THEN 'bad_integer' "
            f"WHEN {_kind_any(svc, _by_name, 'decimal', '')} THEN 'bad_number' "
            f"WHEN {_kind_any(svc, _by_name, 'time', '')} THEN 'bad_time' END")


def _lines_cte(svc) -> str:
    return f"""l AS (SELECT *, {_TOKENS} AS f FROM trip_csv_lines WHERE starts_with(source_file, '{svc.name}_tripdata_')),
hd AS (SELECT source_file, landed_at, f AS h FROM l WHERE line_no = 1),
b AS (SELECT l.*, hd.h FROM l LEFT JOIN hd USING (source_file, landed_at) WHERE l.line_no > 1)"""


def _strict_sql(svc) -> str:
    return f"""SELECT source_file, landed_at, count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND {_strict_bad_sql(svc)}) AS bad_lines
FROM (SELECT *, {_TOKENS} AS f FROM trip_csv_lines WHERE starts_with(source_file, '{svc.name}_tripdata_'))
GROUP BY source_file, landed_at"""


CHECK_TRIP_CSV_STRICT_SQL = ("SELECT *, bad_lines = 0 AS accepted FROM (" + _strict_sql(SERVICES["yellow"])
                             + "\nUNION ALL\n" + _strict_sql(SERVICES["green"]) + ")")

QUARANTINE_BAD_CSV_LINES_SQL = "\nUNION ALL\n".join(
    f"""(WITH {_lines_cte(svc)}
SELECT source_file, landed_at, line_no, line, {_reason_sql(svc)} AS reason FROM b
WHERE {_reason_sql(svc)} IS NOT NULL)""" for svc in (SERVICES["yellow"], SERVICES["green"]))


def _typed_sql(svc) -> str:
    cols = []
    for c in svc.columns:
        v = _by_name(0, c)
        k = svc.kind(c)
        if k == "integer":
            cols.append(f"CAST(regexp_replace(nullif({v}, ''), '\\.0+$', '') AS BIGINT) AS {c}")
        elif k == "time":
            cols.append(f"strptime(nullif({v}, ''), '%Y-%m-%d %H:%M:%S') AS {c}")
        elif k == "decimal":
            cols.append(f"CAST(nullif({v}, '') AS DOUBLE) AS {c}")
        else:
            cols.append(f"nullif({v}, '') AS {c}")
    return ", ".join(cols)


PARSE_TRIP_CSV_BY_NAME_SQL = f"""WITH {_lines_cte(SERVICES["yellow"])}
SELECT source_file, landed_at, line_no, {_typed_sql(SERVICES["yellow"])} FROM b
WHERE ({_reason_sql(SERVICES["yellow"])}) IS NULL
"""


def _tolerant_statement() -> str:
    from cabstack.plans.loads import tolerant_parse_sql
    return tolerant_parse_sql("yellow")


PARSE_TRIP_CSV_TOLERANT_SQL = _tolerant_statement()
