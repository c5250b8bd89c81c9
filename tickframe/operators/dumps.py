"""Parse grouped dumps, in which each line holds multiple records for one company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    ltrim,
    posexplode,
    rtrim,
    split,
    struct,
    when,
)

from tickframe.functions.columns import int_div
from tickframe.runtime import get_shuffle_partitions
from tickframe.sources.layouts import parse_trade_lines
from tickframe.sources.readers import LINE_ORDER

_RECORDS_PER_CHUNK = 1000


def explode_records(dump: DataFrame) -> DataFrame:
    """Explode comma-separated items into ``item_no`` and ``record``; drop trailing empty items."""
    payload = rtrim("records", lit(","))
    items = when(payload != "", split(payload, ","))
    return dump.select("*", posexplode(items).alias("item_no", "record")).drop(
        "records"
    )


def parse_records(dump: DataFrame) -> DataFrame:
    """Parse each record as a trade dated by its directory. The line's key becomes ``company``.

    Records are repartitioned first to avoid skew, as one line may hold all of a company's records.
    """
    repartitioned = explode_records(dump).repartition(
        get_shuffle_partitions(dump),
        *LINE_ORDER,
        int_div("item_no", _RECORDS_PER_CHUNK)
    )
    records = repartitioned.select(
        "file_path",
        "source_path",
        col("symbol").alias("company"),
        ltrim("record").alias("line_text"),
    )
    return parse_trade_lines(
        records.filter(col("line_text") != ""), "source_path"
    ).drop("id_text")


def reconcile_records(trades: DataFrame, rejected: DataFrame) -> DataFrame:
    """Report parsed and rejected counts, volume and closing price per directory and company."""
    records = trades.unionByName(rejected, allowMissingColumns=True)
    is_trade = col("reason").isNull()
    last_trade = F.max(when(is_trade, struct("ts", "trade_id", "price")))
    return records.groupBy(
        "source_path", col("company").alias("symbol"), "trade_date"
    ).agg(
        count_if(is_trade).alias("n_trades"),
        count_if(~is_trade).alias("n_rejected"),
        coalesce(F.sum("volume"), lit(0.0)).alias("volume"),
        last_trade["price"].alias("close_price"),
    )
