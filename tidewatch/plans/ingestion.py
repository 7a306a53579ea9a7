"""Jobs over exported CSV lines and files: header names and flow-export ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.csv import header_conflicts, header_names, ingest_flow_csv, read_csv_inferred
from tidewatch.sources.tables import read_table
from tidewatch.workspace import new_work_dir


def strip_flow_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's header names, as written and with surrounding spaces stripped.

    Raises ValueError if two names of one file become equal by stripping.
    """
    names = header_names(read_table(spark, data_dir, "flow_csv_lines"))
    conflict = header_conflicts(names).first()
    if conflict:
        raise ValueError(f"{conflict['file_name']}: columns {conflict['raw_names']} have the same name when stripped")
    return names


def ingest_flow_export(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest a folder of exported flow CSV files; returns the written clean flow table."""
    out_dir = out_dir or new_work_dir(spark, "flow_csv_ingestion")
    good, _ = ingest_flow_csv(spark, csv_dir, out_dir)
    return good


def read_clinical_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """A clinical CSV export with column types inferred from its values."""
    return read_csv_inferred(spark, csv_path)


# --- the same results stated as DuckDB SQL, checked against the jobs by the tests ---

STRIP_FLOW_HEADER_NAMES_SQL = """
SELECT file_name, CAST(p AS INTEGER) AS position, raw_name, trim(raw_name) AS name
FROM (SELECT file_name, unnest(string_split(line, ',')) AS raw_name,
             generate_subscripts(string_split(line, ','), 1) AS p
      FROM flow_csv_lines WHERE line_no = 1)
"""
