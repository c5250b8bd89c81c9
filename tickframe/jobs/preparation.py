"""Transform raw exchange files into tagged trades, bars and per-company records.

Every job fails if ``output_root`` already exists. A manifest entry's path is the text after its
last ``marker``. Invalid entries and malformed lines are reported in ``<output_root>/_reports``.
"""

from contextlib import ExitStack

from pyspark.sql import SparkSession

from tickframe.jobs.screening import (
    validate_manifest_files,
    validate_manifest_folders,
    good_lines,
    collect_paths,
    usable_entries,
)
from tickframe.operators.bars import AverageMethod, IdOrder, minute_bars, second_bars
from tickframe.operators.dumps import explode_records
from tickframe.operators.market_index import attach_index, index_per_second
from tickframe.operators.universe import clean_symbols, restrict_to_universe
from tickframe.sources import readers, writers
from tickframe.sources.filesystem import require_absent
from tickframe.sources.layouts import tag_trade_date
from tickframe.sources.manifest import (
    DEFAULT_MARKER,
    validate_manifest,
    build_index_manifest,
)
from tickframe.sources.writers import Format


def tag_daily_files(
    spark: SparkSession,
    manifest: str,
    input_root: str,
    output_root: str,
    marker: str = DEFAULT_MARKER,
    fmt: Format = "text",
) -> None:
    """Tag every line of the manifest's daily trade files with the date from the file name.

    Lines are not parsed, so blank and malformed lines are preserved. Each input file produces one
    output folder.
    """
    require_absent(spark, output_root)
    with usable_entries(
        validate_manifest_files(spark, manifest, input_root, marker), output_root
    ) as files:
        lines = readers.read_lines(
            spark, input_root, collect_paths(files), with_order=True
        )
        writers.write_tagged_trades(tag_trade_date(lines), output_root, fmt)


def universe_minute_bars(
    spark: SparkSession,
    input_root: str,
    symbol_list: str,
    output_root: str,
    method: AverageMethod = "pairwise",
    strict: bool = False,
    fmt: Format = "text",
) -> None:
    """Aggregate tagged trade files into minute bars for the listed symbols, partitioned by month.

    The symbol list is used as is, without cleaning.
    """
    require_absent(spark, output_root)
    parsed = readers.read_tagged_trades(spark, input_root, on_error="keep")
    with good_lines(parsed, output_root, strict) as trades:
        universe_trades = restrict_to_universe(
            trades, readers.read_symbols(spark, symbol_list)
        )
        writers.write_minute_bars(
            minute_bars(universe_trades, method), output_root, fmt
        )


def enriched_second_bars(
    spark: SparkSession,
    manifest: str,
    trade_root: str,
    index_root: str,
    symbol_list: str,
    output_root: str,
    marker: str = DEFAULT_MARKER,
    id_order: IdOrder = "lexical",
    method: AverageMethod = "pairwise",
    strict: bool = False,
    fmt: Format = "text",
) -> None:
    """Aggregate the manifest's daily trade files into second bars joined with the index level.

    The symbol list is cleaned first, and the output is partitioned by day. Bars without an index
    tick in the same second are dropped, so days with no index file are listed in the
    ``missing_index`` report.
    """
    require_absent(spark, output_root)
    with ExitStack() as stack:
        entries = validate_manifest_files(spark, manifest, trade_root, marker)
        trade_files = stack.enter_context(usable_entries(entries, output_root))
        entries = validate_manifest(
            build_index_manifest(trade_files), readers.list_files(spark, index_root)
        )
        index_files = stack.enter_context(
            usable_entries(entries, output_root, "missing_index")
        )

        parsed = readers.read_trades(
            spark, trade_root, collect_paths(trade_files), "keep"
        )
        trades = stack.enter_context(good_lines(parsed, output_root, strict))
        parsed = readers.read_index_ticks(
            spark, index_root, collect_paths(index_files), "keep"
        )
        ticks = stack.enter_context(
            good_lines(parsed, output_root, strict, "index_rejects")
        )

        symbols = clean_symbols(readers.read_symbols(spark, symbol_list))
        bars = second_bars(restrict_to_universe(trades, symbols), id_order)
        enriched_bars = attach_index(bars, index_per_second(ticks, method))
        writers.write_enriched_bars(enriched_bars, output_root, fmt)


def split_by_company(
    spark: SparkSession,
    manifest: str,
    dump_root: str,
    company_list: str,
    output_root: str,
    marker: str = DEFAULT_MARKER,
    strict: bool = False,
    fmt: Format = "text",
) -> None:
    """Explode the manifest's grouped dumps into records, one folder per dump and listed company."""
    require_absent(spark, output_root)
    entries = validate_manifest_folders(spark, manifest, dump_root, marker)
    with usable_entries(entries, output_root) as folders:
        parsed = readers.read_grouped_dump(
            spark, dump_root, collect_paths(folders), "keep"
        )
        with good_lines(parsed, output_root, strict) as dump:
            companies = readers.read_symbols(spark, company_list)
            records = explode_records(restrict_to_universe(dump, companies))
            writers.write_by_company(records, output_root, fmt, companies)
