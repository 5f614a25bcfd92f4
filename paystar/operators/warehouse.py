"""Star schema: dimensions with dense ids and the fact that references them.

A dimension is joined by broadcast only when its counted size is under
``paystar.broadcast.maxRows``; larger dimensions (account names grow with the
data) use a shuffle join, where adaptive execution splits the partitions of
hot accounts (skew join) instead of leaving one task with a third of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.keys import NumberedKeys, number_distinct, number_distinct_by_group
from paystar.operators.staging import STAGED_SELECT_SQL
from paystar.schemas import FACT_BASE_COLUMNS, FACT_COLUMNS

BROADCAST_ROWS_CONF = "paystar.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# (dimension, key column, id column) of the three dimensions.
DIMENSIONS: dict[str, tuple[str, str]] = {
    "payment_type": ("payment_type", "id_payment_type"),
    "sender": ("name_sender", "id_sender"),
    "recipient": ("name_recipient", "id_recipient"),
}


@dataclass(frozen=True)
class StarDimensions:
    payment_type: NumberedKeys
    sender: NumberedKeys
    recipient: NumberedKeys


def build_dimension(staged: DataFrame, key: str, id_col: str) -> NumberedKeys:
    """Each distinct value of ``key`` (NULL included) with a dense id: NULL
    first, then ascending by code point, compared exactly."""
    return number_distinct(staged.select(key), key, id_col)


def build_dimensions(staged: DataFrame) -> StarDimensions:
    """All three dimensions from one scan of staging and one numbering pass."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), F.col(key).alias("key")) for name, (key, _) in DIMENSIONS.items()]
    )
    tagged = staged.select(F.inline(pairs))
    frame, sizes = number_distinct_by_group(tagged, "dimension", "key", "id")
    built = {}
    for name, (key, id_col) in DIMENSIONS.items():
        part = frame.where(F.col("dimension") == F.lit(name)).select(
            F.col("id").alias(id_col), F.col("key").alias(key)
        )
        built[name] = NumberedKeys(frame=part, key=key, id_col=id_col, size=sizes.get(name, 0))
    return StarDimensions(**built)


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def attach_id(df: DataFrame, dim: NumberedKeys, broadcast_rows: int | None = None) -> DataFrame:
    """Inner equality join on the dimension key, adding its id column.

    Rows whose key is NULL are dropped (NULL equals nothing); no row is
    multiplied since the dimension is distinct on its key.
    """
    limit = broadcast_limit(df) if broadcast_rows is None else broadcast_rows
    side = dim.frame.select(dim.key, dim.id_col)
    if dim.size <= limit:
        side = F.broadcast(side)
    return df.join(side, on=dim.key, how="inner")


def build_fact(staged: DataFrame, dims: StarDimensions) -> DataFrame:
    """Staged rows with payment-type, sender and recipient ids (fact column order)."""
    joined = attach_id(staged, dims.payment_type)
    joined = attach_id(joined, dims.sender)
    joined = attach_id(joined, dims.recipient)
    return joined.select(*FACT_COLUMNS)


def dimension_frame(dim: NumberedKeys) -> DataFrame:
    """The published dimension: id first, then the key."""
    return dim.frame.select(dim.id_col, dim.key)


__all__ = [
    "DIMENSIONS",
    "BROADCAST_ROWS_CONF",
    "FACT_BASE_COLUMNS",
    "StarDimensions",
    "attach_id",
    "build_dimension",
    "build_dimensions",
    "build_fact",
    "dimension_frame",
]


# Reference SQL (DuckDB, over raw_fraud) for the dimensions, the joins and the fact.
def _dimension_sql(key: str, id_col: str) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {key} NULLS FIRST) AS BIGINT) AS {id_col}, {key} "
        f"FROM (SELECT DISTINCT {key} FROM stg) d"
    )


_STAR_CTES_SQL = f"""
WITH stg AS ({STAGED_SELECT_SQL}),
pt AS ({_dimension_sql("payment_type", "id_payment_type")}),
sd AS ({_dimension_sql("name_sender", "id_sender")}),
rp AS ({_dimension_sql("name_recipient", "id_recipient")})
"""
DISTINCT_PAYMENT_TYPES_SQL = f"WITH stg AS ({STAGED_SELECT_SQL}) SELECT DISTINCT payment_type FROM stg"
PAYMENT_TYPE_DIMENSION_SQL = _STAR_CTES_SQL + "SELECT * FROM pt"
SENDER_DIMENSION_SQL = _STAR_CTES_SQL + "SELECT * FROM sd"
RECIPIENT_DIMENSION_SQL = _STAR_CTES_SQL + "SELECT * FROM rp"
ROWS_WITH_PAYMENT_TYPE_ID_SQL = _STAR_CTES_SQL + "SELECT stg.*, pt.id_payment_type FROM stg JOIN pt USING (payment_type)"
ROWS_WITH_SENDER_ID_SQL = _STAR_CTES_SQL + "SELECT stg.*, sd.id_sender FROM stg JOIN sd USING (name_sender)"
ROWS_WITH_RECIPIENT_ID_SQL = _STAR_CTES_SQL + "SELECT stg.*, rp.id_recipient FROM stg JOIN rp USING (name_recipient)"
FACT_SELECT_SQL = (
    _STAR_CTES_SQL
    + """
SELECT stg.id_transaction, stg.step, stg.date_transaction, stg.amount, stg.name_sender,
       stg.old_balance_sender, stg.new_balance_sender, stg.name_recipient,
       stg.old_balance_recipient, stg.new_balance_recipient, stg.is_fraud, stg.is_flagged_fraud,
       pt.id_payment_type, sd.id_sender, rp.id_recipient
FROM stg
JOIN pt ON stg.payment_type = pt.payment_type
JOIN sd ON stg.name_sender = sd.name_sender
JOIN rp ON stg.name_recipient = rp.name_recipient
"""
)
FACT_SQL = FACT_SELECT_SQL
