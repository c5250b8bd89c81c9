"""Load text files into typed Parquet tables. Every input line ends up in a table or a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull

from tickframe import schemas
from tickframe.functions.clock import format_month
from tickframe.jobs.screening import (
    validate_manifest_files,
    good_lines,
    collect_paths,
    read_report,
    write_report,
)
from tickframe.operators.bars import BAR_KEY, ID_ORDER, latest_per_key
from tickframe.operators.dumps import reconcile_records, parse_records
from tickframe.sources import readers
from tickframe.sources.filesystem import require_absent
from tickframe.sources.manifest import DEFAULT_MARKER
from tickframe.sources.store import Store, TableSpec
from tickframe.sources.writers import write_table


def load_trade_files(
    spark: SparkSession, input_root: str, output_root: str, strict: bool = False
) -> DataFrame:
    """Load all raw daily trade files into a table partitioned by month and day, and return it."""
    require_absent(spark, output_root)
    parsed = readers.read_trades(spark, input_root, on_error="keep").drop("id_text")
    with good_lines(parsed, output_root, strict) as trades:
        trades_with_month = trades.withColumn("trade_month", format_month("trade_date"))
        return write_table(trades_with_month, output_root, "trade_month", "trade_date")


def load_index_files(
    spark: SparkSession, input_root: str, output_root: str, strict: bool = False
) -> DataFrame:
    """Load daily index files, with line numbers, into a table partitioned by day, and return it."""
    require_absent(spark, output_root)
    parsed = readers.read_index_ticks(spark, input_root, on_error="keep")
    with good_lines(parsed, output_root, strict) as ticks:
        return write_table(
            ticks.withColumnRenamed("seq", "line_no"), output_root, "trade_date"
        )


def convert_bar_files(
    spark: SparkSession, input_root: str, output_root: str, strict: bool = False
) -> DataFrame:
    """Deduplicate text bars by symbol and minute into a table partitioned by month, and return it.

    Fails unless the retained, superseded and rejected line counts add up to the input line count.
    """
    require_absent(spark, output_root)
    parsed = readers.read_minute_bars(spark, input_root, on_error="keep")
    with good_lines(parsed, output_root, strict) as valid_lines:
        bars = latest_per_key(
            valid_lines, BAR_KEY, [*ID_ORDER, "volume"], n_lines=count("*")
        )
        table = write_table(
            bars.withColumn("bar_month", format_month("ts")), output_root, "bar_month"
        )
    n_stored = table.agg(F.sum("n_lines")).first()[0] or 0
    n_rejected = read_report(spark, output_root, "rejects").count()
    n_input = readers.read_lines(spark, input_root).count()
    if n_stored + n_rejected != n_input:
        raise RuntimeError(
            f"{n_stored} stored and {n_rejected} rejected lines, but {n_input} read"
        )
    return table


def recover_trades_from_dumps(
    spark: SparkSession, dump_root: str, output_root: str, strict: bool = False
) -> DataFrame:
    """Load trades from grouped dumps into a table partitioned by day.

    Returns a per-company reconciliation. Malformed lines are written to the ``rejects`` report,
    and invalid or undated records to ``rejected_records``.
    """
    require_absent(spark, output_root)
    parsed = readers.read_grouped_dump(spark, dump_root, on_error="keep")
    with good_lines(parsed, output_root, strict) as dump:
        records = parse_records(dump)
        trades = write_table(
            readers.select_valid_rows(records), output_root, "trade_date"
        )
        invalid_records = records.filter(isnotnull("reason")).select(
            "source_path", "company", "trade_date", "reason", "line_text"
        )
        rejected_records = write_report(
            invalid_records, output_root, "rejected_records"
        )
    return reconcile_records(trades, rejected_records.filter(isnotnull("trade_date")))


class TradeLoad:
    """Idempotent loader that ingests each daily trade file in a manifest exactly once.

    A file's trades, rejected lines and completion record are committed atomically.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(
            spark,
            root,
            trades=TableSpec(schemas.LOADED_TRADES, "trade_date"),
            rejects=TableSpec(schemas.REJECTED_LINES),
            files=TableSpec("file_path string, trade_date date, n_rejected bigint"),
        )

    def load(
        self,
        manifest: str,
        input_root: str,
        marker: str = DEFAULT_MARKER,
        files_per_commit: int = 256,
        stop_after_files: int | None = None,
    ) -> list[str]:
        """Load the manifest's files that have not been ingested yet, and return their paths."""
        spark = self.store.spark
        valid_files = validate_manifest_files(
            spark, manifest, input_root, marker
        ).filter(isnull("problem"))
        pending_files = valid_files.join(
            self.store.read("files"), "file_path", "left_anti"
        )
        pending_paths = collect_paths(pending_files)[:stop_after_files]
        for start in range(0, len(pending_paths), files_per_commit):
            batch_paths = pending_paths[start : start + files_per_commit]
            parsed = readers.read_trades(spark, input_root, batch_paths, "keep").drop(
                "id_text"
            )
            with self.store.change("load") as tables:
                lines_by_file = parsed.groupBy("file_path", "trade_date")
                tables.append("trades", readers.select_valid_rows(parsed))
                tables.append("rejects", readers.malformed(parsed))
                tables.append(
                    "files", lines_by_file.agg(count("reason").alias("n_rejected"))
                )
        return pending_paths

    def result(self) -> DataFrame:
        """Return trade statistics and the rejected line count for each loaded file."""
        tables = self.store.snapshot()
        trade_stats = (
            tables.read("trades")
            .groupBy("file_path")
            .agg(
                count("*").alias("n_trades"),
                F.sum("volume").alias("volume"),
                F.max("ts").alias("last_ts"),
            )
        )
        return (
            tables.read("files")
            .join(trade_stats, "file_path", "left")
            .fillna(0)
            .select(
                "file_path", "trade_date", "n_trades", "n_rejected", "volume", "last_ts"
            )
        )
