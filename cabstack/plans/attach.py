"""Show monthly Parquet files as lasting tables where they lie.

A table is a view in the catalog with one branch for each month, which names that month's
files. No trip is copied; dropping the table leaves the files; and a query about some months opens
only their files, since the other branches fall away when the query is planned.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cabstack.schemas import GREEN, YELLOW, Service
from cabstack.session import child_names
from cabstack.sources.csv_lines import FILE_NAME

#: Tables that show the files of each service.
ATTACHED_TABLES = {"yellow": "yellow_trip_files", "green": "green_trip_files"}


def attach_service(spark: SparkSession, folder: str, svc: Service, table: str) -> list[str]:
    """(Re)make ``table`` over the service's monthly Parquet files in ``folder``; returns the months it shows.

    The table has the trip columns, ``month`` (yyyy-MM, from the file name) and ``source_file``. Without
    files it is left as it is."""
    files: dict[str, list[str]] = {}
    for name in sorted(child_names(spark, folder)):
        found = re.match(FILE_NAME, name)
        if found and found[1] == svc.name and found[5] == "parquet":
            files.setdefault(f"{found[2]}-{found[3]}", []).append(name)
    columns = ", ".join(f"CAST({c} AS {svc.spark_type(c, 'frame').simpleString()}) AS {c}" for c in svc.columns)
    branches = [f"SELECT {columns}, '{month}' AS month, _metadata.file_name AS source_file FROM parquet.`{folder.rstrip('/')}/{{{','.join(names)}}}`"
                for month, names in files.items()]
    if branches:
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS {' UNION ALL '.join(branches)}")
    return list(files)


#: Files, trips and revenue by service and month, asked of the attached tables.
MONTHLY_FILES_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS service, month, count(DISTINCT source_file) AS files, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(28, 9))) AS DOUBLE) AS total_revenue
FROM {table} GROUP BY month""" for name, table in ATTACHED_TABLES.items())


def report_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Attach both services' files in ``folder`` and report what each month holds."""
    for svc in (YELLOW, GREEN):
        attach_service(spark, folder, svc, ATTACHED_TABLES[svc.name])
    return spark.sql(MONTHLY_FILES_REPORT_SQL)
