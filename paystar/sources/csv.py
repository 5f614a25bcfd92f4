"""CSV lines to typed transactions, by field position.

Fields are split per RFC 4180 at commas outside double quotes, in one pass over
the line whatever its length; a quoted field loses its outer quotes and its
doubled quotes are undone. An empty field or exactly ``\\N`` is NULL. Each
field then converts by the type of its position (see
``paystar.functions.parsing``). A line with other than 13 fields, a badly
quoted field or a value that does not convert is rejected whole, with a reason.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.functions.parsing import parse_bigint, parse_double, parse_timestamp_ntz
from paystar.schemas import RAW_COLUMNS, RAW_FIELDS

# A noncharacter, which valid text never holds, marks the commas between fields.
FIELD_MARK = "\uffff"
NULL_TOKEN = "\\N"


def _split_fields(line: Column) -> Column:
    """Fields with their quotes: between quotes lie the pieces at odd places of
    the line cut at every quote, and only commas in the others separate."""
    pieces = F.transform(
        F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", FIELD_MARK)).otherwise(piece)
    )
    return F.when(line.contains('"'), F.split(F.array_join(pieces, '"'), FIELD_MARK, -1)).otherwise(F.split(line, ",", -1))


def _inner(field: Column) -> Column:
    return F.substring(field, F.lit(2), F.length(field) - 2)


def _is_quoted(field: Column) -> Column:
    inside = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return inside & ~F.replace(_inner(field), F.lit('""'), F.lit("")).contains('"')


def _unquote(field: Column) -> Column:
    return F.when(_is_quoted(field), F.replace(_inner(field), F.lit('""'), F.lit('"'))).otherwise(field)


def _well_formed(field: Column) -> Column:
    return ~field.contains('"') | _is_quoted(field)


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return parse_bigint(text)
    if isinstance(dtype, T.DoubleType):
        return parse_double(text)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp_ntz(text)
    return text


def parse_fields(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Add the 13 typed raw columns and ``reason`` (NULL for a good line) to each line.

    Unquoting and the quoting check run once over the array of fields as
    higher-order functions, which keeps the generated code small; the typed
    conversions then read fields by position.
    """
    lines = lines.select(*keep, line_col, _split_fields(F.col(line_col)).alias("_fields"))
    fields = F.col("_fields")
    texts = F.transform(
        fields, lambda f: F.when((_unquote(f) != F.lit("")) & (_unquote(f) != F.lit(NULL_TOKEN)), _unquote(f))
    )
    split = lines.select(
        *keep,
        F.col(line_col),
        F.size(fields).alias("_n"),
        F.forall(fields, _well_formed).alias("_quoting_ok"),
        texts.alias("_texts"),
    )
    values, problems = [], []
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        text = F.try_element_at(F.col("_texts"), F.lit(i + 1))
        value = _convert(text, dtype)
        values.append(value.alias(name))
        problems.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"bad {dtype.simpleString()} in {name}")))
    reason = (
        F.when(
            F.col("_n") != F.lit(len(RAW_FIELDS)),
            F.concat(F.lit("expected 13 fields, got "), F.col("_n").cast("string")),
        )
        .when(~F.col("_quoting_ok"), F.lit("bad quoting"))
        .otherwise(F.coalesce(*problems))
    )
    return split.select(*keep, line_col, reason.alias("reason"), *values)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """What each column of each CSV source holds, by all its values, beside the
    type declared for its position.

    ``lines`` has source, line_no (1 is the header) and line. Lines whose number of
    fields differs from the header's are skipped; empty fields and \\N are NULL.
    """
    split = lines.select("source", "line_no", F.transform(_split_fields(F.col("line")), _unquote).alias("_fields"))
    headers = split.where(F.col("line_no") == 1).select("source", F.col("_fields").alias("_header"))
    data = split.where(F.col("line_no") > 1).join(headers, "source").where(F.size("_fields") == F.size("_header"))
    values = data.select("source", F.posexplode("_fields").alias("_at", "value"))
    values = values.where(~F.col("value").isin("", NULL_TOKEN))
    fits = {kind.simpleString(): _convert(F.col("value"), kind).isNotNull() for kind in (T.LongType(), T.DoubleType(), T.TimestampNTZType())}
    counts = values.groupBy("source", "_at").agg(
        F.count(F.lit(1)).alias("filled"), *[F.count_if(ok).alias(f"_{kind}") for kind, ok in fits.items()]
    )
    columns = headers.select("source", F.posexplode("_header").alias("_at", "column")).join(counts, ["source", "_at"], "left")
    filled = F.coalesce("filled", F.lit(0))
    inferred = F.when(filled == 0, F.lit(None).cast("string"))
    for kind in fits:
        inferred = inferred.when(F.col(f"_{kind}") == filled, F.lit(kind))
    declared = F.try_element_at(F.array(*[F.lit(kind.simpleString()) for _, kind in RAW_FIELDS]), F.col("_at") + 1)
    misfits = F.when(declared == "string", F.lit(0))
    for kind in fits:
        misfits = misfits.when(declared == kind, filled - F.coalesce(f"_{kind}", F.lit(0)))
    return columns.select(
        "source", (F.col("_at") + 1).alias("position"), "column", declared.alias("declared_type"),
        inferred.otherwise("string").alias("inferred_type"), filled.alias("filled"), misfits.cast("bigint").alias("misfits"),
    )


def typed_lines(lines: DataFrame, keep: list[str], skip_header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split data lines into (accepted rows, rejected lines).

    Accepted rows carry ``keep`` plus the 13 raw columns; rejects carry
    ``keep``, the line text and the reason. ``line_no`` 1 is the header.
    """
    data = lines.where(F.col("line_no") > 1) if skip_header else lines
    parsed = parse_fields(data, keep)
    accepted = parsed.where(F.col("reason").isNull()).select(*keep, *RAW_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*keep, F.col("line").alias("text"), "reason")
    return accepted, rejected


def require_csv_path(path: str) -> str:
    """Refuse any path that does not end in '.csv' (case-sensitive)."""
    if not path.endswith(".csv"):
        raise ValueError(f"not a CSV file: {path!r}")
    return path


def read_csv_inferred(spark: SparkSession, path: str | list[str], null_value: str = NULL_TOKEN) -> DataFrame:
    """Read CSV with a header and types inferred from the values, numbers in
    64 bits, refusing paths that do not end in '.csv'.

    Inference costs an extra pass over the data, so prefer an explicit
    schema (``typed_lines``) for large inputs.
    """
    paths = [path] if isinstance(path, str) else list(path)
    for p in paths:
        require_csv_path(p)
    read = (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("preferDate", "false")
        .csv(paths)
    )
    wide = {"int": "bigint", "float": "double"}
    return read.select(*[F.col(f"`{name}`").cast(wide.get(kind, kind)).alias(name) for name, kind in read.dtypes])


def csv_files_to_parquet(files: DataFrame, location: str) -> None:
    """Rewrite CSV files (a DataFrame of files, as the binaryFile source gives)
    as Parquet in the 13 raw columns, replacing earlier output.

    Any file whose path does not end in '.csv' is refused with an error before
    anything is written; malformed lines are left out.
    """
    from paystar.sources.landed import plain_csv_lines

    others = files.where(~F.col("path").endswith(".csv")).select("path").limit(1).collect()
    if others:
        require_csv_path(others[0]["path"])
    accepted, _ = typed_lines(plain_csv_lines(files), ["path", "line_no"])
    accepted.select(*RAW_COLUMNS).write.mode("overwrite").parquet(location)
