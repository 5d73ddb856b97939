"""Validate landing lines against a table contract and convert them to typed rows.

A line's fields are matched to the declared columns by header name, ignoring
case and surrounding spaces; a column missing from the header is null. Each
field is checked for the three kinds of failure the contracts declare:

* null  - a required or key column is empty or absent,
* type  - a non-empty field does not convert to its declared type
  (integers in range, plain decimal numbers, yyyy-MM-dd or dd.MM.yyyy dates
  that exist on the calendar),
* width - text longer than its declared width once trailing spaces are removed.

Every check is a column expression evaluated in the same projection, so a
file of any size is validated in one pass with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.contracts import ROUTABLE_TABLES, TableContract
from ledgerflow.functions.dates import parse_date_any
from ledgerflow.sources.landing import data_lines, decode_lines, file_info, headers

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"

FAILURE = "struct<column_name:string,reason:string,value:string,length:int,width:int>"


def field(name: str) -> Column:
    """The text of declared column `name` on a line: null when empty or absent from the header."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.nullif(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)), F.lit(""))


def typed(value: Column, dtype: T.DataType) -> Column:
    """The field converted to its declared type; null when it does not convert."""
    t = F.trim(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(value.rlike(INTEGER_TEXT), t.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.DecimalType)):
        return F.when(value.rlike(DECIMAL_TEXT), t.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return parse_date_any(value)
    return value


def check_fields(lines: DataFrame, contract: TableContract) -> DataFrame:
    """Lines of one table with `v_<column>` texts and `failures`, an array of every failed check."""
    vals = {c.name: field(c.name) for c in contract.columns}
    df = lines.select(*lines.columns, *[v.alias(f"v_{n}") for n, v in vals.items()])
    checks = []
    for c in contract.columns:
        v = F.col(f"v_{c.name}")
        if c.name in contract.not_null:
            checks.append(F.when(v.isNull(), F.struct(
                F.lit(c.name).alias("column_name"), F.lit("null").alias("reason"), F.lit(None).cast("string").alias("value"),
                F.lit(None).cast("int").alias("length"), F.lit(None).cast("int").alias("width"))))
        if not isinstance(c.dtype, T.StringType):
            checks.append(F.when(v.isNotNull() & typed(v, c.dtype).isNull(), F.struct(
                F.lit(c.name).alias("column_name"), F.lit("type").alias("reason"), v.alias("value"),
                F.lit(None).cast("int").alias("length"), F.lit(None).cast("int").alias("width"))))
        if c.width is not None:
            n = F.char_length(F.rtrim(v))
            checks.append(F.when(v.isNotNull() & (n > c.width), F.struct(
                F.lit(c.name).alias("column_name"), F.lit("width").alias("reason"), v.alias("value"),
                n.cast("int").alias("length"), F.lit(c.width).cast("int").alias("width"))))
    arr = F.array(*[x.cast(FAILURE) for x in checks]) if checks else F.array().cast(f"array<{FAILURE}>")
    return df.withColumn("failures", F.filter(arr, lambda x: x.isNotNull()))


def typed_rows(checked: DataFrame, contract: TableContract, trim_text: bool = False) -> DataFrame:
    """Accepted lines (no failure) as typed rows in declared order, with lineage columns."""
    ok = checked.filter(F.size("failures") == 0)
    cols = []
    for c in contract.columns:
        v = F.col(f"v_{c.name}")
        if isinstance(c.dtype, T.StringType) and trim_text:
            v = F.trim(v)
        cols.append(typed(v, c.dtype).cast(c.dtype).alias(c.name))
    return ok.select(*cols, F.col("file_name").alias("src_file"), F.col("line_no").alias("src_line"),
                     F.col("file_arrived_at").alias("loaded_at"))


def routed_lines(landing: DataFrame, tables=ROUTABLE_TABLES) -> tuple[DataFrame, DataFrame]:
    """(file info, data lines with header) for files routed to one of `tables`."""
    info = file_info(landing, tables)
    routed = info.filter(F.col("target_table").isNotNull())
    decoded = decode_lines(landing, routed)
    return info, data_lines(decoded, headers(decoded))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, T.DecimalType):
        return "decimal"
    if isinstance(dtype, T.DateType):
        return "date"
    return "string"


def column_specs(tables=ROUTABLE_TABLES) -> Column:
    """Map of table name to its declared columns: name, kind, width and whether a value is required."""
    entries = []
    for name, c in tables.items():
        specs = [
            F.struct(F.lit(col.name).alias("column_name"), F.lit(_kind(col.dtype)).alias("kind"),
                     F.lit(col.width).cast("int").alias("width"), F.lit(col.name in c.not_null).alias("required"))
            for col in c.columns
        ]
        entries += [F.lit(name), F.array(*specs)]
    return F.create_map(*entries)


def _type_ok(value: Column, kind: Column) -> Column:
    t = F.trim(value)
    return (
        F.when(kind == "long", value.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull())
        .when(kind == "int", value.rlike(INTEGER_TEXT) & t.try_cast("int").isNotNull())
        .when(kind == "double", value.rlike(DECIMAL_TEXT) & t.try_cast("double").isNotNull())
        .when(kind == "decimal", value.rlike(DECIMAL_TEXT) & t.try_cast("decimal(23,8)").isNotNull())
        .when(kind == "date", parse_date_any(value).isNotNull())
        .otherwise(F.lit(True))
    )


def all_failures(landing: DataFrame, tables=ROUTABLE_TABLES) -> DataFrame:
    """Every failed check of every routed file: file_name, line_no, column_name, reason, value, length, width.

    Lines are expanded to one row per declared column of their table, and one
    generic set of checks runs over those rows, so the plan stays the same
    size whatever the number of tables and columns.
    """
    _, lines = routed_lines(landing, tables)
    per_col = lines.select(
        "file_name", "line_no", "header", "fields",
        F.explode(F.element_at(column_specs(tables), F.col("target_table"))).alias("c"),
    )
    pos = F.array_position(F.col("header"), F.col("c.column_name")).cast("int")
    v = per_col.select(
        "file_name", "line_no", "c",
        F.nullif(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)), F.lit("")).alias("v"),
    )
    val, n = F.col("v"), F.char_length(F.rtrim(F.col("v")))
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    checks = F.array(
        F.when(F.col("c.required") & val.isNull(),
               F.struct(F.lit("null").alias("reason"), none_s.alias("value"), none_i.alias("length"), none_i.alias("width"))),
        F.when(val.isNotNull() & ~_type_ok(val, F.col("c.kind")),
               F.struct(F.lit("type").alias("reason"), val.alias("value"), none_i.alias("length"), none_i.alias("width"))),
        F.when(val.isNotNull() & F.col("c.width").isNotNull() & (n > F.col("c.width")),
               F.struct(F.lit("width").alias("reason"), val.alias("value"), n.cast("int").alias("length"),
                        F.col("c.width").alias("width"))),
    )
    return v.select("file_name", "line_no", F.col("c.column_name").alias("column_name"),
                    F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("f")).select(
        "file_name", "line_no", "column_name", "f.reason", "f.value", "f.length", "f.width")


def cast_rejects(landing: DataFrame) -> DataFrame:
    return all_failures(landing).filter(F.col("reason") == "type").select("file_name", "line_no", "column_name", "value")


def null_key_rejects(landing: DataFrame) -> DataFrame:
    return all_failures(landing).filter(F.col("reason") == "null").select("file_name", "line_no", "column_name")


def width_rejects(landing: DataFrame) -> DataFrame:
    return all_failures(landing).filter(F.col("reason") == "width").select(
        "file_name", "line_no", "column_name", "length", "width")


def quarantine_rows(landing: DataFrame) -> DataFrame:
    return all_failures(landing).select("file_name", "line_no", "column_name", "reason").distinct()


def _header_columns(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    info = file_info(landing)
    routed = info.filter(F.col("target_table").isNotNull())
    decoded = decode_lines(landing, routed)
    hdr = headers(decoded)
    cols = hdr.select("file_name", F.posexplode("header").alias("p", "column_name")).groupBy(
        "file_name", "column_name").agg(F.min("p").alias("p"))
    values = field_values(decoded, hdr)
    return cols, values


def field_values(decoded: DataFrame, hdr: DataFrame) -> DataFrame:
    """Non-empty data values with their header column name."""
    d = data_lines(decoded, hdr)
    ex = d.select("file_name", "header", F.posexplode("fields").alias("p", "value"))
    return ex.select("file_name", F.try_element_at(F.col("header"), (F.col("p") + 1).cast("int")).alias("column_name"),
                     "value").filter(F.col("column_name").isNotNull() & (F.col("value") != ""))


def infer_column_types(landing: DataFrame) -> DataFrame:
    """A type per routed file and header column from its non-empty values; digit codes stay text."""
    cols, values = _header_columns(landing)
    v = F.col("value")
    is_int = v.rlike(r"^(-?[1-9][0-9]*|0)$") & v.try_cast("bigint").isNotNull()
    is_num = is_int | v.rlike(r"^-?[0-9]+\.[0-9]+$")
    is_date = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | v.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$")
    stats = values.groupBy("file_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_values"), F.bool_and(is_int).alias("i"),
        F.bool_and(is_num).alias("n"), F.bool_and(is_date).alias("d"))
    j = cols.join(stats, ["file_name", "column_name"], "left")
    t = (F.when(F.coalesce(F.col("n_values"), F.lit(0)) == 0, "string").when(F.col("i"), "bigint")
         .when(F.col("n"), "double").when(F.col("d"), "date").otherwise("string"))
    return j.select("file_name", "column_name", t.alias("inferred_type"),
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"))


def detect_date_columns(landing: DataFrame) -> DataFrame:
    """Date columns of routed files: formats used, value count and impossible dates."""
    _, values = _header_columns(landing)
    v = F.col("value")
    iso = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    dmy = v.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$")
    g = values.groupBy("file_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(iso).alias("n_iso"), F.count_if(dmy).alias("n_dmy"),
        F.count_if((iso | dmy) & parse_date_any(v).isNull()).alias("n_invalid"))
    g = g.filter((F.col("n_iso") + F.col("n_dmy") == F.col("n_values")) & (F.col("n_values") > 0))
    fmt = (F.when(F.col("n_dmy") == 0, "yyyy-MM-dd").when(F.col("n_iso") == 0, "dd.MM.yyyy").otherwise("both"))
    return g.select("file_name", "column_name", fmt.alias("formats"), F.col("n_values").cast("long"),
                    F.col("n_invalid").cast("long"))


def conform_columns(landing: DataFrame) -> DataFrame:
    """Each routed file's header matched to its table's declared columns: position or null."""
    info = file_info(landing)
    routed = info.filter(F.col("target_table").isNotNull())
    hdr = headers(decode_lines(landing, routed))
    spec = F.create_map(*[x for t, c in ROUTABLE_TABLES.items()
                          for x in (F.lit(t), F.array(*[F.lit(n) for n in c.names]))])
    j = hdr.join(routed.select("file_name", "target_table"), "file_name")
    ex = j.select("file_name", "target_table", "header",
                  F.posexplode(F.element_at(spec, F.col("target_table"))).alias("o", "column_name"))
    pos = F.array_position(F.col("header"), F.col("column_name")).cast("int")
    return ex.select("file_name", "target_table", "column_name", (F.col("o") + 1).cast("int").alias("ordinal"),
                     F.when(pos > 0, pos).alias("position"))
