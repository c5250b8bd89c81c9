"""Input validation for jobs: quarantine invalid input in ``<output>/_reports``, or fail fast.

Spark's readers skip paths that start with an underscore, so one job's output folder can be used
directly as the next job's input.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tickframe.functions.fields import parent_folder
from tickframe.sources.manifest import validate_manifest, read_manifest
from tickframe.sources.readers import list_files, malformed, select_valid_rows
from tickframe.sources.writers import write_table


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match the expected format."""


def write_report(rows: DataFrame, output_root: str, name: str) -> DataFrame:
    """Write a Parquet report to ``<output_root>/_reports/<name>`` and return the written table."""
    return write_table(rows, f"{output_root}/_reports/{name}")


def read_report(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """Read the Parquet report at ``<output_root>/_reports/<name>``."""
    return spark.read.parquet(f"{output_root}/_reports/{name}")


@contextmanager
def good_lines(
    parsed: DataFrame, output_root: str, strict: bool, report: str = "rejects"
) -> Iterator[DataFrame]:
    """Yield the valid lines, then report the malformed lines on exit using a separate scan.

    Nothing is cached, so the caller's filters are pushed down to the scan. With ``strict``, a
    malformed line raises ``MalformedLineError`` before anything is written.
    """
    if strict and (line := malformed(parsed).first()):
        raise MalformedLineError(
            f"{line.reason} in {line.file_path}: {line.line_text!r}"
        )
    yield select_valid_rows(parsed)
    write_report(malformed(parsed), output_root, report)


def validate_manifest_files(
    spark: SparkSession, manifest: str, root: str, marker: str
) -> DataFrame:
    """Return the manifest entries, validated against the dated files under ``root``."""
    return validate_manifest(
        read_manifest(spark, manifest, marker), list_files(spark, root)
    )


def validate_manifest_folders(
    spark: SparkSession, manifest: str, root: str, marker: str
) -> DataFrame:
    """Return the manifest entries, validated against the folders under ``root`` that contain files."""
    folders = list_files(spark, root).selectExpr(
        f"{parent_folder('file_path')} AS file_path"
    )
    return validate_manifest(
        read_manifest(spark, manifest, marker), folders, dated=False
    )


@contextmanager
def usable_entries(
    checked: DataFrame, output_root: str, report: str = "manifest"
) -> Iterator[DataFrame]:
    """Yield the entries whose ``problem`` is null, then report the invalid entries on exit.

    The validation result is collected to the driver so that files are listed only once. This takes
    one row per manifest entry, no more than a scan of those files already holds in memory.
    """
    entries = checked.sparkSession.createDataFrame(checked.toArrow())
    yield entries.filter(isnull("problem"))
    write_report(entries.filter(isnotnull("problem")), output_root, report)


def collect_paths(entries: DataFrame) -> list[str]:
    """Collect the sorted, distinct paths for a scan, which holds one entry per file in memory anyway."""
    return sorted({path for (path,) in entries.select("file_path").collect()})
