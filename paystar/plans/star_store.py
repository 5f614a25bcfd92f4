"""A stored star schema that grows without renumbering what it holds.

The fact and its three dimensions are tables of one store (see
``paystar.sources.commits``), so they always switch to a new state together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.messages import DECODED_MESSAGES_SQL
from paystar.operators.keys import number_distinct
from paystar.operators.staging import STAGED_LANDING_ROWS_SQL, STAGED_SELECT_SQL, stage_landing
from paystar.operators.warehouse import DIMENSIONS, broadcast_limit, build_dimensions, build_fact, dimension_frame
from paystar.schemas import FACT_COLUMNS, LANDING_SCHEMA
from paystar.sources.commits import commit, manifest, read_parts, write_part
from paystar.sources.tables import files_as_table, publish_view

FACT = "fact"
# Streamed rows as they landed, so that a repeated load finds them again.
ADDED = "added"


def create_star(staged: DataFrame, store: str) -> None:
    """Build the fact and the dimensions from staged batch rows, in a new store."""
    dims = build_dimensions(staged)
    tables = {name: [write_part(dimension_frame(getattr(dims, name)), store, name)] for name in DIMENSIONS}
    tables[FACT] = [write_part(build_fact(staged, dims), store, FACT)]
    spark = staged.sparkSession
    tables[ADDED] = [write_part(spark.createDataFrame([], LANDING_SCHEMA), store, ADDED)]
    commit(spark, store, tables)


def _same(left: DataFrame, right: DataFrame) -> Column:
    """True for equal rows, NULLs and NaNs included."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in left.columns])


def _grown(held: DataFrame, values: DataFrame, key: str, id_col: str) -> DataFrame:
    """The values that ``held`` lacks, numbered on from its largest id: NULL first, then ascending."""
    distinct = values.select(key).distinct()
    missing = distinct.join(held, distinct[key].eqNullSafe(held[key]), "left_anti")
    largest = held.agg(F.max(id_col)).first()[0] or 0
    new = number_distinct(missing, key, id_col).frame
    return new.select((F.col(id_col) + largest).alias(id_col), key)


def add_transactions(landing: DataFrame, store: str) -> int:
    """Add landing rows to the store, each distinct row once, and return how many were new.

    Known ids and fact rows stay as they are. Rows that an earlier call added
    are left out, so a repeated load changes nothing. Rows without a payment
    type, sender or recipient give ids to their other values but do not join
    the fact. Only the new rows and the dimension rows they need are written.
    """
    spark = landing.sparkSession
    tables = manifest(spark, store)
    added = read_parts(spark, store, ADDED)
    rows = landing.select(*LANDING_SCHEMA.fieldNames()).distinct()
    folder = write_part(rows.join(added, _same(rows, added), "left_anti"), store, ADDED)
    fresh = stage_landing(spark.read.parquet(f"{store}/{folder}"))
    count = fresh.count()
    if not count:
        return 0
    tables[ADDED].append(folder)
    fact = fresh.dropna(subset=[key for key, _ in DIMENSIONS.values()])
    for name, (key, id_col) in DIMENSIONS.items():
        held = read_parts(spark, store, name)
        new_folder = write_part(_grown(held, fresh, key, id_col), store, name)
        tables[name].append(new_folder)
        ids = held.union(spark.read.parquet(f"{store}/{new_folder}"))
        # The new rows' values are few beside all accounts: find their ids first.
        wanted = fresh.select(key).distinct()
        wanted = F.broadcast(wanted) if count <= broadcast_limit(landing) else wanted
        fact = fact.join(ids.join(wanted, key, "left_semi"), key)
    tables[FACT].append(write_part(fact.select(*FACT_COLUMNS), store, FACT))
    commit(spark, store, tables)
    return count


def publish_star(spark: SparkSession, store: str, namespace: str) -> None:
    """Publish the store's last state as the views ``dim__<name>`` and
    ``star__fact``, which later sessions can read."""
    tables = manifest(spark, store)
    for view, table in [("star__fact", FACT), *[(f"dim__{name}", name) for name in DIMENSIONS]]:
        parts = [f"SELECT * FROM {files_as_table(f'{store}/{folder}')}" for folder in tables[table]]
        publish_view(spark, f"{namespace}.{view}", " UNION ALL ".join(parts))


def star_with_payment_type(spark: SparkSession, store: str) -> DataFrame:
    """The whole stored fact with each row's payment type looked up by id."""
    types = read_parts(spark, store, "payment_type")
    types = F.broadcast(types) if types.count() <= broadcast_limit(types) else types
    return read_parts(spark, store, FACT).join(types, "id_payment_type", "left").select(*FACT_COLUMNS, "payment_type")



# Reference SQL (DuckDB, over raw_fraud, fraud_messages and fraud_online_stream).
def _grown_dimension_sql(key: str, id_col: str) -> str:
    return f"""
  SELECT {id_col}, {key} FROM (
    SELECT row_number() OVER (ORDER BY later, {key} NULLS FIRST) AS {id_col}, {key}
    FROM (SELECT {key}, min(later) AS later FROM both_rows GROUP BY {key}) v)"""


_LANDING_COLUMNS = ", ".join(f'"{c}"' for c in LANDING_SCHEMA.fieldNames())
GROWN_STAR_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
landing AS (SELECT {_LANDING_COLUMNS} FROM fraud_online_stream UNION ALL SELECT {_LANDING_COLUMNS} FROM decoded WHERE good),
fresh AS (
  SELECT DISTINCT * FROM landing l
  WHERE transactionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_fraud r WHERE r.transactionID = l.transactionID)),
both_rows AS (
  SELECT *, 0 AS later FROM ({STAGED_SELECT_SQL}) b
  UNION ALL SELECT *, 1 AS later FROM ({STAGED_LANDING_ROWS_SQL.replace("fraud_online_stream", "fresh")}) n),
pt AS ({_grown_dimension_sql("payment_type", "id_payment_type")}),
sd AS ({_grown_dimension_sql("name_sender", "id_sender")}),
rp AS ({_grown_dimension_sql("name_recipient", "id_recipient")})
SELECT {", ".join(FACT_COLUMNS)}, payment_type
FROM both_rows JOIN pt USING (payment_type) JOIN sd USING (name_sender) JOIN rp USING (name_recipient)
"""
