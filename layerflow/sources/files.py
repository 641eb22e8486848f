"""File sources: list a flow's landing folder and read CSV, JSON-lines or Parquet.

All readers walk the source folder recursively (landing folders are laid out
by date) and skip hidden and marker files, whose names start with '_' or '.'.
Reader options of a flow are split into file-selection options, which go to
the ``DataFrameReader``, and parse options, which shape how a record is read.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Options that select files rather than shape records.
FILE_OPTIONS = (
    "pathGlobFilter",
    "recursiveFileLookup",
    "modifiedBefore",
    "modifiedAfter",
    "ignoreCorruptFiles",
    "ignoreMissingFiles",
)

#: CSV options that shape how one line is split into fields.
CSV_PARSE_OPTIONS = (
    "sep",
    "delimiter",
    "quote",
    "escape",
    "charToEscapeQuoteEscaping",
    "nullValue",
    "emptyValue",
    "ignoreLeadingWhiteSpace",
    "ignoreTrailingWhiteSpace",
    "comment",
)

#: Further options that CSV sources understand.
CSV_READ_OPTIONS = ("header", "inferSchema", "mode", "multiLine", "maxColumns", "lineSep")

#: CSV options that need Spark's own reader, because they decide what a line is or which lines count.
CSV_PARSER_OPTIONS = ("encoding", "charset", "comment", "unescapedQuoteHandling", "maxCharsPerColumn")

CORRUPT = "_corrupt_record"

#: When a record arrived: its file's time and path, then its place there. Records of one read all differ in it.
ARRIVAL = "_arrival"


#: The non-null fields of a CSV line beyond its file's header.
SURPLUS = "_surplus"


def arrival(modified: str = "_metadata.file_modification_time", path: str = "_metadata.file_path",
            block_start: str = "_metadata.file_block_start", pos: str | None = None) -> Column:
    """The ``_arrival`` of each record: from the metadata of a file read, or from columns that hold it."""
    return F.struct(
        F.col(modified).alias("modified_at"), F.col(path).alias("path"), F.col(block_start).alias("block_start"),
        (F.col(pos) if pos else F.monotonically_increasing_id()).alias("pos"),
    ).alias(ARRIVAL)


def with_arrival(files: DataFrame) -> DataFrame:
    """Add ``_arrival`` to a DataFrame that reads files directly, unless the files hold it already."""
    return files if ARRIVAL in files.columns else files.select("*", arrival())


def _file_opts(options: Mapping[str, str] | None) -> dict[str, str]:
    opts = {k: v for k, v in (options or {}).items() if k in FILE_OPTIONS}
    opts["recursiveFileLookup"] = "true"
    return opts


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (Hadoop FileSystem API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, such as a schema; None if there is none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an earlier one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def list_data_files(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Data files under ``path`` as (path, size_bytes, modified_at); markers excluded.

    The listing uses the ``binaryFile`` source with only metadata columns
    selected, so file contents are never read. A missing folder gives no rows.
    """
    schema = "path string, size_bytes bigint, modified_at timestamp"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.format("binaryFile").options(**_file_opts(options)).load(path)
    return df.select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def has_data_files(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> bool:
    """True when ``path`` holds at least one data file (glob filter applied, markers skipped).

    Uses the Hadoop FileSystem listing on the driver, as Spark's own file
    index does, and stops at the first match; no Spark job is started.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    glob = (options or {}).get("pathGlobFilter")
    accept = jvm.org.apache.hadoop.fs.GlobFilter(glob) if glob else None
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        p = files.next().getPath()
        if _hidden_below(p.toUri().getPath(), hpath.toUri().getPath()):
            continue
        if accept is None or accept.accept(p):
            return True
    return False


def _hidden_below(file_path: str, root: str) -> bool:
    rel = file_path[len(root.rstrip("/")):].lstrip("/")
    return any(part.startswith(("_", ".")) for part in rel.split("/"))


def read_lines(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Every line of every data file with its file and an in-file order.

    Columns: ``file_path``, ``file_modified``, ``block_start`` and ``pos``
    (together they order the lines of a file: splits by offset, lines within
    a split by read order) and ``line``. Large files stay splittable.
    """
    df = spark.read.options(**_file_opts(options)).text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")


def csv_parse_options(options: Mapping[str, str] | None) -> dict[str, str]:
    """Options for splitting one CSV line: the flow's own, with RFC 4180 quote doubling."""
    opts = {k: v for k, v in (options or {}).items() if k in CSV_PARSE_OPTIONS}
    if "delimiter" in opts and "sep" not in opts:
        opts["sep"] = opts.pop("delimiter")
    opts.setdefault("escape", opts.get("quote", '"'))
    opts["mode"] = "PERMISSIVE"
    return opts


def csv_width(lines: DataFrame, line: str, options: Mapping[str, str] | None) -> int:
    """The most fields that any text of column ``line`` can have, by its separators."""
    sep = csv_parse_options(options).get("sep", ",")
    fields = F.size(F.split(F.col(line), "\\Q" + sep + "\\E", -1))
    return max(1, lines.agg(F.max(fields).alias("n")).first()["n"] or 1)


def with_csv_fields(df: DataFrame, line: str, options: Mapping[str, str] | None, out: str, width: int) -> DataFrame:
    """Add ``out``, the first ``width`` fields of CSV text column ``line``, parsing each line once.

    The line is parsed into a positional struct in one projection and the
    array is built from that struct's fields in the next, so the parse is not
    repeated per field.
    """
    ddl = ", ".join(f"c{i} string" for i in range(width))
    tmp = f"__{out}_parsed"
    opts = csv_parse_options(options) | {"maxColumns": str(max(20480, width + 1))}
    parsed = df.withColumn(tmp, F.from_csv(F.col(line), ddl, opts))
    # One SQL expression instead of one client call per field.
    items = ", ".join(f"`{tmp}`.c{i}" for i in range(width))
    return parsed.withColumn(out, F.expr(f"array({items})")).drop(tmp)


def header_names(fields: Column) -> Column:
    """Column names from a header's fields: nulls at the end go, a blank name becomes ``_c`` and its position."""
    last = F.array_max(F.transform(fields, lambda x, i: F.when(x.isNull(), 0).otherwise(i + 1)))
    return F.transform(F.slice(fields, 1, last), lambda x, i: F.coalesce(x, F.concat(F.lit("_c"), i.cast("string"))))


def csv_by_header(lines: DataFrame, options: Mapping[str, str] | None, width: int, file_key: str = "file_path") -> DataFrame:
    """Turn CSV lines into records whose values follow each file's own header.

    ``lines`` has ``file_key``, ``line`` and ``is_header`` (true on each file's
    first line). Every later non-blank line becomes a record with ``header``
    (the file's column names) and ``fields`` (its values). Headers are one
    row per file and reach the records through a join on the file, which
    adaptive execution broadcasts when small and splits when skewed.
    """
    headers = with_csv_fields(lines.where("is_header").select(file_key, "line"), "line", options, "header", width)
    headers = headers.select(file_key, header_names(F.col("header")).alias("header"))
    body = lines.where(~F.col("is_header") & ~is_blank(F.col("line")))
    body = with_csv_fields(body, "line", options, "fields", width)
    return body.join(headers, file_key, "left")


def header_columns(headers: DataFrame, order_col: str) -> list[str]:
    """Union of header names over files, in order of first appearance.

    Only distinct headers reach the driver, one small row per header variant.
    """
    variants = headers.groupBy("header").agg(F.min(order_col).alias("first_seen")).orderBy("first_seen").collect()
    names: list[str] = []
    for row in variants:
        for n in row["header"] or []:
            if n not in names:
                names.append(n)
    return names


def project_by_header(records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Select each named column from ``fields`` at the position its file's header gives it."""
    beyond = F.expr("filter(slice(fields, size(header) + 1, greatest(size(fields) - size(header), 0)), x -> x IS NOT NULL)")
    cols = [beyond.alias(SURPLUS) if k == SURPLUS else F.col(k) for k in keep]
    for name in columns:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        cols.append(F.when(idx > 0, F.get(F.col("fields"), idx - 1)).alias(name))
    return records.select(*cols)


def first_lines(lines: DataFrame) -> DataFrame:
    """Each file's first line and its position, one row per file.

    Only a file's first split (offset 0) can hold its header, and within a
    split lines keep their order, so the header is the earliest line there.
    The aggregation combines map-side, so a large file adds one row per task.
    """
    return (
        lines.where(F.col("block_start") == 0)
        .groupBy("file_path")
        .agg(
            F.min("pos").alias("header_pos"),
            F.min_by("line", "pos").alias("header_line"),
            F.first("file_modified").alias("file_modified"),
        )
    )


def read_csv_files(spark: SparkSession, path: str, options: Mapping[str, str] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Read CSV files whose columns are matched by each file's own header names.

    Line 1 of a file is its header, unless ``header`` is given as false; each
    later non-blank line is a record. Every column is text; absent columns and
    missing trailing fields are null, surplus fields are dropped. Columns are
    the union of all headers in order of first appearance. With ``multiLine``
    a quoted value may hold line feeds, and a file is read by one task; give
    ``lineSep`` too if other line breaks inside values must stay as they are.
    Options that are not understood raise an error. ``keep`` names columns of
    the lines to carry along: ``file_path``, ``_arrival`` or ``_surplus``.
    """
    unknown = set(options or {}) - {*FILE_OPTIONS, *CSV_PARSE_OPTIONS, *CSV_READ_OPTIONS, *CSV_PARSER_OPTIONS}
    if unknown:
        raise ValueError(f"unsupported CSV reader options: {', '.join(sorted(unknown))}")
    if _is_true(options, "multiLine") or _is_strict(options) or set(options or {}) & set(CSV_PARSER_OPTIONS):
        return read_parsed_csv(spark, path, options, keep)
    if "lineSep" in (options or {}):
        raise ValueError("lineSep needs multiLine; otherwise lines end at any line break")
    return csv_records_from_lines(read_lines(spark, path, options), options, keep)


def csv_records_from_lines(lines: DataFrame, options: Mapping[str, str] | None = None, keep: Sequence[str] = (),
                           columns: Sequence[str] | None = None) -> DataFrame:
    """CSV records from lines in :func:`read_lines` layout, matched by each file's header.

    With ``columns`` the output has exactly those columns (a supplied schema);
    otherwise the union of all headers in order of first appearance.
    """
    if ARRIVAL in keep:
        lines = lines.select("*", arrival("file_modified", "file_path", "block_start", "pos"))
    if not _is_true(options, "header", "true"):
        body = lines.where(~is_blank(F.col("line")))
        width = len(columns) if columns is not None else csv_width(body, "line", options)
        names = columns if columns is not None else [f"_c{i}" for i in range(width)]
        records = with_csv_fields(body, "line", options, "fields", max(1, width))
        return records.select(*keep, *(F.col("fields")[i].alias(n) for i, n in enumerate(names)))
    first = first_lines(lines)
    width = csv_width(first, "header_line", options)
    if SURPLUS in keep:
        width = max(width, csv_width(lines, "line", options))
    headers = with_csv_fields(first, "header_line", options, "header", width).withColumn("header", header_names(F.col("header")))
    if columns is None:
        columns = header_columns(
            headers.select("header", F.struct("file_modified", "file_path").alias("order")), "order"
        )
    body = lines.join(headers.select("file_path", "header_pos", "header"), "file_path", "left").where(
        ~((F.col("block_start") == 0) & (F.col("pos") == F.col("header_pos"))) & ~is_blank(F.col("line"))
    )
    return project_by_header(with_csv_fields(body, "line", options, "fields", width), columns, keep)


def _is_true(options: Mapping[str, str] | None, name: str, default: str = "false") -> bool:
    return (options or {}).get(name, default).lower() == "true"


def _is_strict(options: Mapping[str, str] | None) -> bool:
    return (options or {}).get("mode", "PERMISSIVE").upper() != "PERMISSIVE"


def read_parsed_csv(spark: SparkSession, path: str, options: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """CSV records that Spark's own reader delimits, matched by each file's header (itself one line).

    Quoted values may hold line feeds with ``multiLine``; encodings, comment
    lines and modes other than PERMISSIVE apply as that reader has them. Such a
    mode judges a record by the number of its fields, so all headers must then
    be equally long.
    """
    comment = options.get("comment")
    lines = read_lines(spark, path, options)
    width = csv_width(first_lines(lines.where(~F.col("line").startswith(comment)) if comment else lines), "header_line", options)
    own = {k: v for k, v in options.items() if k in (*CSV_PARSER_OPTIONS, "lineSep", "multiLine", "maxColumns")}
    if options.get("encoding", options.get("charset", "UTF-8")).upper().startswith(("UTF-16", "UTF-32")):
        own["multiLine"] = "true"  # The bytes of a line feed do not end a line there.

    def rows(width: int, mode: str) -> DataFrame:
        reader = spark.read.options(**{**_file_opts(options), **csv_parse_options(options), **own, "header": "false", "mode": mode})
        return reader.schema(", ".join(f"c{i} string" for i in range(width))).csv(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("pos"),
            F.array(*(f"c{i}" for i in range(width))).alias("fields"),
            arrival(),
        )

    found = rows(width, "PERMISSIVE")
    if not _is_true(options, "header", "true"):
        if _is_strict(options):
            found = rows(width, options["mode"])
        return found.select(*keep, *(F.col("fields")[i].alias(f"_c{i}") for i in range(width)))
    first = found.where("block_start = 0").groupBy("file_path").agg(
        F.min("pos").alias("header_pos"), F.min_by("fields", "pos").alias("header"), F.first("file_modified").alias("modified")
    ).withColumn("header", header_names(F.col("header")))
    columns = header_columns(first.select("header", F.struct("modified", "file_path").alias("order")), "order")
    if _is_strict(options):
        widths = [row[0] for row in first.select(F.size("header")).distinct().collect()]
        if len(widths) > 1:
            raise ValueError(f"mode={options['mode']} needs headers of one length, found {sorted(widths)}")
        found = rows(max(1, *widths), options["mode"])
    return project_by_header(found.join(first, "file_path").where("block_start > 0 OR pos <> header_pos"), columns, keep)


INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_text_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer a type per text column: int, bigint, double or string, in one aggregation.

    Over the non-null values of a column: int when every value is a signed
    base-10 integer within 32 bits, else bigint within 64 bits, else double
    when every value is a decimal number, else string. A column without
    values is string. Returns one row per column (column_name, data_type).
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        present = v.isNotNull()
        is_int = v.rlike(INTEGER_RE)
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & is_int & v.try_cast("int").isNotNull()).alias(f"i{i}"),
            F.count_if(present & is_int & v.try_cast("bigint").isNotNull()).alias(f"l{i}"),
            F.count_if(present & v.rlike(DECIMAL_RE)).alias(f"d{i}"),
        ]
    counts = df.agg(*aggs)
    pairs = []
    for i, c in enumerate(columns):
        n, it, lt, dt = (F.col(f"{s}{i}") for s in "nild")
        t = (
            F.when(n == 0, "string")
            .when(it == n, "int")
            .when(lt == n, "bigint")
            .when(dt == n, "double")
            .otherwise("string")
        )
        pairs.append(F.struct(F.lit(c).alias("column_name"), t.alias("data_type")))
    return counts.select(F.explode(F.array(*pairs)).alias("t")).select("t.*")


def apply_text_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to inferred types; values were checked during inference."""
    return df.select(*[F.col(c).cast(types.get(c, "string")).alias(c) if types.get(c, "string") != "string"
                       else F.col(c) for c in df.columns])


def json_from_lines(lines: DataFrame, schema: T.StructType, options: Mapping[str, str] | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """One record of ``schema`` for each non-blank line, in :func:`read_lines` layout, after the columns ``keep``.

    Field names match exactly. A text field holds a string as it is and any
    other value as its JSON text. A line that is not a JSON object leaves all
    fields null; ``_corrupt_record``, if the schema has it, then holds the line.
    """
    if ARRIVAL in keep and ARRIVAL not in lines.columns:
        lines = lines.select("*", arrival("file_modified", "file_path", "block_start", "pos"))
    is_object = F.ltrim(F.regexp_replace("line", r"^\s+", "")).startswith("{")
    opts = {k: v for k, v in (options or {}).items() if k not in FILE_OPTIONS}
    opts |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    names = [f"_field{i}" for i in range(len(schema))]
    parsed = lines.where(~is_blank(F.col("line"))).withColumn("_record", F.when(is_object, F.from_json("line", schema, opts)))
    # Positions, not names, since names may differ in case only.
    items = parsed.select(*keep, "line", F.col("_record").cast(T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, schema, strict=True)])).alias("_record"))
    values = [F.coalesce(F.col(f"_record.{n}"), F.when(F.col("_record").isNull(), F.col("line"))) if f.name == CORRUPT else F.col(f"_record.{n}")
              for n, f in zip(names, schema, strict=True)]
    return items.select(*keep, *(value.alias(f.name) for value, f in zip(values, schema, strict=True)))


def read_json_files(spark: SparkSession, path: str, options: Mapping[str, str] | None = None,
                    schema: T.StructType | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Read JSON-lines files; one row per non-blank line, as :func:`json_from_lines` describes.

    Without a schema, Spark infers one over all records with primitives kept
    as their JSON text, so an id given as a number reads as its digits, and
    ``_corrupt_record`` is added. With a schema there is no inference pass.
    Documents that ``multiLine``, ``lineSep`` or ``encoding`` describe are left
    to Spark's own reader.
    """
    opts = _file_opts(options)
    opts.update({k: v for k, v in (options or {}).items() if k not in FILE_OPTIONS and k != "mode"})
    opts["mode"] = "PERMISSIVE"
    opts["columnNameOfCorruptRecord"] = CORRUPT
    found = schema
    if found is None:
        opts.setdefault("primitivesAsString", "true")
        found = spark.read.options(**opts).json(path).schema
        if CORRUPT not in found.fieldNames():
            found = T.StructType([*found.fields, T.StructField(CORRUPT, T.StringType())])
    if _is_true(options, "multiLine") or {"lineSep", "encoding"} & set(options or {}):
        files = spark.read.options(**opts).schema(found).json(path)
        return with_arrival(files) if ARRIVAL in keep else files
    return json_from_lines(read_lines(spark, path, options), found, options, keep)


def read_parquet_files(spark: SparkSession, path: str | list[str], options: Mapping[str, str] | None = None,
                       schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet files with their own schema; nested columns and types unchanged.

    Columns that only the folder names hold (``name=value``) are kept as text.
    A declared schema is matched by name: columns that a file lacks are null,
    undeclared ones are dropped.
    """
    opts = {**(options or {}), **_file_opts(options)}
    if not isinstance(path, str):
        return (spark.read.schema(schema) if schema else spark.read).options(**opts).parquet(*path)
    if schema is not None:
        return spark.read.schema(schema).options(**opts).parquet(path)
    files = spark.read.options(**opts).parquet(path)
    below = [f.split("://")[-1].rsplit("/", 1)[0] for f in files.inputFiles()[:1]]
    if not any("=" in part for folder in below for part in folder[len(path.split("://")[-1].rstrip("/")):].split("/")):
        return files
    opts.pop("recursiveFileLookup")
    table = spark.read.options(**opts).parquet(path)
    folders = [c for c in table.columns if c not in files.columns]
    if not folders:
        return files
    schema = T.StructType([*files.schema.fields, *(T.StructField(c, T.StringType()) for c in folders)])
    return spark.read.schema(schema).options(**opts).parquet(path)


def schema_from_json(text: str | None) -> T.StructType | None:
    """A ``StructType`` from its JSON text, or None."""
    if not text:
        return None
    return T.StructType.fromJson(json.loads(text))


def read_csv_with_schema(spark: SparkSession, path: str, options: Mapping[str, str] | None, schema: T.StructType,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Read CSV files with declared columns and types; nothing is inferred.

    Files without a header (``header=false``) give their fields by position,
    and every option goes to Spark's own reader. Files with one are matched by
    name: an absent column is null, an undeclared one is dropped. A value that
    does not fit its type is null.
    """
    if not _is_true(options, "header", "true"):
        files = spark.read.schema(schema).options(**{**(options or {}), **_file_opts(options)}).csv(path)
        return with_arrival(files) if ARRIVAL in keep else files
    rows = read_csv_files(spark, path, options, keep)
    value = lambda f: F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)
    return rows.select(*keep, *(value(f).alias(f.name) for f in schema.fields))


def read_source(spark: SparkSession, fmt: str, path: str | list[str], options: Mapping[str, str] | None = None,
                schema: str | None = None, arrival: bool = False) -> DataFrame:
    """Read a flow's source by format (csv, json or parquet, any case); ``arrival`` adds ``_arrival``."""
    kind = (fmt or "").lower()
    opts = dict(options or {})
    declared = schema_from_json(schema)
    keep = [ARRIVAL] if arrival else []
    if kind == "csv":
        if declared is not None:
            return read_csv_with_schema(spark, path, opts, declared, keep)
        df = read_csv_files(spark, path, opts, keep)
        if opts.get("inferSchema", "false").lower() == "true":
            values = [c for c in df.columns if c not in keep]
            types = {r["column_name"]: r["data_type"] for r in infer_text_types(df, values).collect()}
            df = apply_text_types(df, types)
        return df
    if kind not in ("json", "parquet"):
        raise ValueError(f"unsupported source format {fmt!r}")
    if kind == "json":
        return read_json_files(spark, path, opts, declared, keep)
    df = read_parquet_files(spark, path, opts, declared)
    return with_arrival(df) if arrival else df


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the exact 1-based ``line_no`` of every line within its file.

    Lines of a split are counted per (file, split); a running sum over a
    file's splits (a small table, one row per split) gives each split's first
    line number, so no task ever holds a whole file.
    """
    from pyspark.sql.window import Window

    splits = lines.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    w = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return lines.join(splits.select("file_path", "block_start", "first_pos", "before"), ["file_path", "block_start"]).withColumn(
        "line_no", (F.col("before") + F.col("pos") - F.col("first_pos") + 1).cast("int")
    ).drop("first_pos", "before")
