"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """Return the raw UTF-8 bytes of ``text``, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def row_key() -> Column:
    """Build a join key that uses a text hash to distinguish documents with null or duplicate ids.

    The key's type is unchanged by a Parquet round trip, so joins can reuse existing partitioning.
    """
    return struct("doc_id", xxhash64(text_bytes())).cast(ROW_KEY_TYPE)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC-32 of the ``doc_id`` string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores to avoid case-insensitive column collisions in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def column_sums(df: DataFrame, *columns: str) -> list[int]:
    """Return the sum of each column, or 0 if there are no rows."""
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]
