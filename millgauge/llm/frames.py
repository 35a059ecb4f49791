"""DataFrame helpers for selecting operator inputs and applying the results to the source documents.

Operators use only the id and text columns, aliased to internal names to avoid collisions with other columns.
Ids may be null or duplicated, so results are joined back on ``ROW_KEY``: the id and a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.functions.numeric import quoted
from millgauge.operators.groups import measured

ROW_KEY = ["doc_id", "text_hash"]


def column(df: DataFrame, name: str) -> Column:
    """Return the column with this exact name, quoted so that special characters are treated literally."""
    return df[quoted(name)]


def text_or_empty(df: DataFrame, name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(column(df, name).cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the ``ROW_KEY`` columns and a non-null ``text`` column."""
    text = text_or_empty(docs, text_column)
    return docs.select(
        column(docs, id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def drop_rows_by_key(
    docs: DataFrame, rows_to_drop: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Anti-join ``docs`` against ``rows_to_drop`` on ``ROW_KEY``, preserving all columns of ``docs``."""
    keys = measured(rows_to_drop.select(*ROW_KEY).distinct())
    same_id = column(docs, id_column).eqNullSafe(keys["doc_id"])
    return docs.join(
        keys,
        same_id & (F.xxhash64(text_or_empty(docs, text_column)) == keys["text_hash"]),
        "left_anti",
    )


def assign_salt(num_salts: Column, *hash_columns: Column | str) -> Column:
    """Hash each row to one of ``num_salts`` salts. Use ``explode_salts`` on the other side of the join."""
    return F.pmod(F.xxhash64(*hash_columns), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Return a generator column that replicates each row once for each of ``num_salts`` salts."""
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
