"""Data quality checks to run on a delivery before it is processed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull, lit

from tickframe.jobs.screening import write_report
from tickframe.sources.layouts import Field, parse_lines
from tickframe.sources.manifest import DEFAULT_MARKER, audit_deliveries, read_manifest
from tickframe.sources.readers import list_files, read_lines
from tickframe.sources.writers import write_table


def write_audit(
    manifest: DataFrame,
    trade_lines: DataFrame,
    index_files: DataFrame,
    output_root: str,
) -> DataFrame:
    """Write and return each trade file's status. Report entries with no path under ``unnamed``."""
    audit = write_table(
        audit_deliveries(manifest, trade_lines, index_files), output_root
    )
    write_report(
        manifest.filter(isnull("file_path")).select("entry"), output_root, "unnamed"
    )
    return audit


def audit_manifest(
    spark: SparkSession,
    manifest: str,
    trade_root: str,
    index_root: str,
    output_root: str,
    marker: str = DEFAULT_MARKER,
) -> DataFrame:
    """Reconcile a manifest against the delivered trade and index files."""
    entries = read_manifest(spark, manifest, marker)
    return write_audit(
        entries,
        read_lines(spark, trade_root),
        list_files(spark, index_root),
        output_root,
    )


def quarantine_lines(
    archives: Mapping[str, tuple[DataFrame, Sequence[Field]]], output_root: str
) -> DataFrame:
    """Write and return the archived lines that fail layout validation, with the failure reason.

    ``archives`` maps each table name to its lines and layout. The ``counts`` report contains the
    number of invalid lines per file and reason.
    """
    parsed_tables = (
        parse_lines(lines, layout).select(
            lit(name).alias("table_name"), "line_id", "file_path", "reason", "line_text"
        )
        for name, (lines, layout) in archives.items()
    )
    invalid_lines = reduce(DataFrame.unionByName, parsed_tables).filter(
        isnotnull("reason")
    )
    quarantine = write_table(invalid_lines, output_root, "table_name")
    counts = quarantine.groupBy("table_name", "file_path", "reason").agg(
        count("*").alias("n_lines")
    )
    write_report(counts, output_root, "counts")
    return quarantine
