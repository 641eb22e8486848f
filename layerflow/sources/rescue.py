"""Rescued data: read records with a declared schema and keep what does not fit.

For each JSON line, values that fit their declared type fill their column,
nested ones too. Unknown fields, and fields that hold a misfit anywhere inside,
go to ``_rescued_data`` as a JSON object with their original values; within
such a field only the misfit itself is null. A line that is not a JSON object
gives null columns and ``{"_line": <the line>}``. Clean rows have a null rescue
column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.changes import is_object, json_type, parse_json
from layerflow.functions.names import quoted
from layerflow.sources.files import ARRIVAL, DECIMAL_RE, INTEGER_RE, SURPLUS, arrival, is_blank, read_lines

RESCUE = "_rescued_data"
#: The reader option with which a JSON flow with a declared schema asks for a rescue column, by name.
RESCUE_OPTION = "rescuedDataColumn"


def fitted(value: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """A JSON value (variant) as its declared type, and whether all of it fits.

    A text is no number and a number no text; a number fits if it keeps all its
    digits. Null and absent values fit every type. Names match exactly.
    """
    kind = json_type(value)
    as_type = lambda t: F.try_variant_get(value, "$", t)
    match data_type:
        case T.ArrayType():
            items = as_type("array<variant>")
            wanted, typed = "array", F.transform(items, lambda x: fitted(x, data_type.elementType)[0])
            whole = F.forall(items, lambda x: fitted(x, data_type.elementType)[1])
        case T.StructType():
            fields = as_type("map<string,variant>")
            parts = {f.name: fitted(F.element_at(fields, F.lit(f.name)), f.dataType) for f in data_type.fields}
            wanted, typed = "object", F.struct(*(part.alias(name) for name, (part, _) in parts.items()))
            whole = F.forall(F.map_keys(fields), lambda k: k.isin(*parts))
            for _, fits_type in parts.values():
                whole = whole & fits_type
        case T.StringType() | T.BooleanType():
            wanted, typed, whole = data_type.typeName(), as_type(data_type.simpleString()), F.lit(True)
        case T.DateType() | T.TimestampType() | T.TimestampNTZType():
            wanted, typed = "string", as_type("string").try_cast(data_type)
            whole = typed.isNotNull()
        case T.FloatType() | T.DoubleType():
            wanted, typed = "number", as_type(data_type.simpleString())
            whole = typed.isNotNull()
        case T.NumericType():
            exact = as_type("decimal(38,18)")
            own = as_type(data_type.simpleString())
            whole = own.isNotNull() & F.coalesce(own == exact, F.lit(True))
            wanted, typed = "number", F.when(whole, own)
        case _:
            raise ValueError(f"cannot rescue values of type {data_type.simpleString()}")
    return F.when(kind == wanted, typed), F.coalesce(kind == "null", F.lit(True)) | (kind == wanted) & whole


def rescue_json(lines: DataFrame, schema: T.StructType, rescue_col: str = RESCUE) -> DataFrame:
    """Columns of ``schema`` plus the rescue column, from a ``line`` column; other columns stay in front."""
    parsed = lines.select("*", F.explode(F.array(parse_json(F.col("line")))).alias("v"))
    fields = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    parsed = parsed.withColumn("m", F.when(is_object(F.col("v")), fields)).drop("v")
    cols = [fitted(F.element_at("m", F.lit(f.name)), f.dataType)[0].alias(f.name) for f in schema.fields]

    def is_misfit(name: Column, value: Column) -> Column:
        known = F.when(F.lit(False), F.lit(False))
        for f in schema.fields:
            known = known.when(name == f.name, ~fitted(value, f.dataType)[1])
        return known.otherwise(F.lit(True))

    bad = F.map_filter("m", is_misfit)
    as_text = F.transform_values(bad, lambda k, x: F.to_json(x))
    rescued = (
        F.when(F.col("m").isNull(), F.to_json(F.create_map(F.lit("_line"), F.col("line"))))
        .when(F.size(bad) > 0, _object_text(as_text))
    )
    keep = [c for c in lines.columns if c != "line"]
    return parsed.select(*keep, *cols, rescued.alias(rescue_col))


def read_json_with_rescue(spark: SparkSession, path: str, options: Mapping[str, str], schema: T.StructType,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Read JSON-lines files by :func:`rescue_json`; the option ``rescuedDataColumn`` names the rescue column."""
    lines = read_lines(spark, path, options).where(~is_blank(F.col("line")))
    if ARRIVAL in keep:
        lines = lines.select("*", arrival("file_modified", "file_path", "block_start", "pos"))
    return rescue_json(lines.select(*keep, "line"), schema, options.get(RESCUE_OPTION, RESCUE))


def _object_text(m):
    """A JSON object from a map of key to JSON value text."""
    pairs = F.transform(
        F.map_entries(m),
        lambda e: F.concat(F.to_json(F.array(e["key"])).substr(F.lit(2), F.length(F.to_json(F.array(e["key"]))) - 2),
                           F.lit(":"), e["value"]),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def fits(value: Column, data_type: str) -> Column:
    """Whether a text is a value of an inferred type: int, bigint, double or string."""
    if data_type == "string":
        return F.lit(True)
    return value.rlike(DECIMAL_RE if data_type == "double" else INTEGER_RE) & value.try_cast(data_type).isNotNull()


def rescue_text(records: DataFrame, types: Mapping[str, str], rescue_col: str = RESCUE) -> DataFrame:
    """Give text columns their types and keep the values that do not fit in the rescue column.

    That column is a JSON object of the texts by column name, with the fields
    beyond a CSV line's header, if ``records`` carry them in ``_surplus``, as
    ``_extra``. It is null where all fits. Columns without a type stay as they are.
    """
    unfit = {c: F.when(~fits(F.col(quoted(c)), t), F.col(quoted(c))) for c, t in types.items() if t != "string"}
    kept = [value.alias(c) for c, value in unfit.items()]
    if SURPLUS in records.columns:
        kept.append(F.when(F.size(SURPLUS) > 0, F.col(SURPLUS)).alias("_extra"))
    text = F.to_json(F.struct(*kept)) if kept else F.lit("{}")
    typed = [F.when(fits(F.col(quoted(c)), types[c]), F.col(quoted(c)).try_cast(types[c])).alias(c) if c in unfit else F.col(quoted(c))
             for c in records.columns if c != SURPLUS]
    return records.select(*typed, F.nullif(text, F.lit("{}")).alias(rescue_col))
