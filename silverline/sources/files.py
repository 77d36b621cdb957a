"""File scans: CSV bound by each file's own header, Parquet datasets, and single objects by key.

A multi-file CSV scan binds columns by position, so files whose headers differ would silently swap values.
:func:`read_csv_by_header` reads each file's header on the executors, scans all files once by position, and picks
each value by its own file's header.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from silverline.operators.columns import ColumnCollisionError
from silverline.workspace import new_work_dir

_GLOB_CHARS = "\\[]{}*?"
# Stands in, while parsing, for a quoted empty field ("") so that it stays an empty text, apart from an
# unquoted empty field, which is missing (NULL).
EMPTY_TEXT_MARK = "\u0001"


def keep_empty_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the quoted-empty marker back into ``''`` in text columns."""
    cols = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(c)) for c in cols})


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so a literal file name is read as itself."""
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in path)


def decoded_file_name(uri_name: Column) -> Column:
    """Undo the URI escaping of ``_metadata`` names exactly once (``%2520`` -> ``%20``), leaving ``+`` alone."""
    return F.url_decode(F.replace(uri_name, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, prefix: str | list[str], glob: str | None = None) -> DataFrame:
    """``(path, uri, length)`` of every file under ``prefix``, nested folders included, without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(prefix).select("path", F.col("_metadata.file_path").alias("uri"), "length")


def new_files(spark: SparkSession, prefix: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of files under ``prefix`` as a stream, each one once; their contents are not read."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    reader = reader.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(prefix).select("path")


def filesystem_for(path: str):
    """A pyarrow file system and the path inside it, for a local path, ``file:`` URI or remote URI."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    uri = path.replace("s3a://", "s3://", 1)
    return pafs.FileSystem.from_uri(uri)


def _first_line(path: str) -> str | None:
    """The first line of a (possibly gzip-compressed) text file, read in chunks without loading the file."""
    filesystem, inner = filesystem_for(path)
    with filesystem.open_input_stream(inner, compression=None) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        chunks = []
        while chunk := stream.read(65536):
            chunks.append(chunk)
            if b"\n" in chunk:
                break
    if not chunks:
        return None
    return b"".join(chunks).split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r")


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"uri": pdf["uri"], "header": [_first_line(p) for p in pdf["path"]]})


def file_headers(spark: SparkSession, prefix: str | list[str], glob: str | None = None) -> DataFrame:
    """``(uri, header)`` for each file under ``prefix``; the first line is read on the executors."""
    files = list_files(spark, prefix, glob)
    return files.mapInPandas(_headers, "uri string, header string")


def _split_header(header: str, sep: str) -> list[str]:
    import csv

    return next(csv.reader([header], delimiter=sep))


_RECORD = "\u0001record"


def _record_schema(width: int) -> StructType:
    return StructType([StructField(c, StringType()) for c in [*(f"_{i}" for i in range(width)), _RECORD]])


def _record_options(sep: str, multi_line: bool) -> dict[str, str]:
    return {"sep": sep, "escape": '"', "emptyValue": EMPTY_TEXT_MARK, "multiLine": str(multi_line).lower(),
            "columnNameOfCorruptRecord": _RECORD, "columnPruning": "false", "recursiveFileLookup": "true"}


def _placed(rows: DataFrame, width: int) -> DataFrame:
    """Records by position: ``uri, fields`` and the record's own text where the parser kept it."""
    return rows.select(F.col("_metadata.file_path").alias("uri"), F.array(*(f"_{i}" for i in range(width))).alias("fields"), _RECORD)


def _named_records(rows: DataFrame, headers: DataFrame, layouts: list[str], sep: str) -> tuple[DataFrame, list[str]]:
    """Give each record the column names of its own file's header in lower case, count its fields, and leave out the headers.

    Also returns every column once, as the first header with it spells it.
    """
    split = {h: _split_header(h, sep) for h in layouts}
    if len(layouts) == 1:
        rows = rows.withColumn("header", F.lit(layouts[0]))
    else:
        rows = rows.join(headers, "uri")
    record = F.regexp_replace(_RECORD, "^\ufeff|[\r\n]+$", "")
    bare = F.regexp_replace(record, '"(?:[^"]|"")*+"', "")
    count = F.coalesce(F.char_length(bare) - F.char_length(F.replace(bare, F.lit(sep), F.lit(""))) + 1, F.size("fields"))
    lowered = {h: [c.lower() for c in split[h]] for h in layouts}
    for h, names in lowered.items():
        if len(set(names)) < len(names):
            raise ColumnCollisionError(f"two columns of one file differ in case at most: {h}")
    names = F.create_map(*(x for h in layouts for x in (F.lit(h), F.array(*map(F.lit, lowered[h])))))[F.col("header")]
    rows = rows.select("uri", names.alias("names"), "fields", count.alias("field_count"), record.alias("record"), "header")
    every = list({c.lower(): c for h in reversed(layouts) for c in reversed(split[h])}.values())[::-1]
    # Spark refuses to read records by their text alone, as a count would, so the filter looks at a field too.
    parsed = F.coalesce(F.col("fields")[0], F.lit("")) != _RECORD
    return rows.where(parsed & (F.col("record").isNull() | (F.col("record") != F.col("header")))).drop("header"), every


def _csv_records(spark: SparkSession, prefix: str | list[str], sep: str, glob: str | None, multi_line: bool) -> tuple[DataFrame, list[str]]:
    """Every record under ``prefix`` with its file's column names, in one scan whatever the number of layouts.

    Returns ``uri, names, fields, field_count, record`` and all column names in order of appearance.  Only the distinct
    header lines come to the driver.
    """
    headers = file_headers(spark, prefix, glob).where(F.col("header").isNotNull())
    layouts = sorted(r["header"] for r in headers.select("header").distinct().collect())
    if not layouts:
        raise FileNotFoundError(f"no files under {prefix}")
    # One field more than the widest header, so that the parser hands over each record's own text.
    width = max(len(_split_header(h, sep)) for h in layouts) + 1
    reader = spark.read.options(**_record_options(sep, multi_line)).schema(_record_schema(width))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _named_records(_placed(reader.csv(prefix), width), headers, layouts, sep)


def _file_of(uri: Column) -> Column:
    return decoded_file_name(F.substring_index(uri, "/", -1))


def malformed_csv_records(
    spark: SparkSession, prefix: str, sep: str = ",", glob: str | None = None, multi_line: bool = False
) -> DataFrame:
    """The records whose number of fields isn't their file header's: ``source_file, field_count, fields``.

    ``fields`` holds the texts without outer quotes; a missing field and an empty one are both the empty text.
    """
    rows, _ = _csv_records(spark, prefix, sep, glob, multi_line)
    mark = re.escape(sep)
    # Each match begins with a separator, so that none is empty and an empty first field counts.
    parts = F.regexp_extract_all(F.concat(F.lit(sep), "record"), F.lit(f'{mark}("(?:[^"]|"")*+"|[^{mark}]*+)'), F.lit(1))
    plain = F.transform(parts, lambda t: F.when(t.startswith('"'), F.replace(F.substr(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))).otherwise(t))
    # The parser keeps no text of a record that fills its columns exactly; there the columns hold every field.
    filled = F.transform("fields", lambda t: F.when(t.isNull() | (t == EMPTY_TEXT_MARK), "").otherwise(t))
    return rows.where(F.col("field_count") != F.size("names")).select(
        _file_of(F.col("uri")).alias("source_file"), F.col("field_count").cast("int"), F.coalesce(plain, filled).alias("fields"))


def narrowest_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """For each text column the narrowest type that all its present values take, found in one aggregation."""
    options = ["int", "bigint", "double", "boolean", "date", "timestamp_ntz"]
    value = lambda c: F.when(F.trim(F.col(f"`{c}`")) != "", F.col(f"`{c}`"))
    # Text that a cast would take but that isn't written as a number, such as "1d", stays text.
    numeric = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$|^(NaN|-?Infinity)$"
    day = r"^\d{4}-\d{2}-\d{2}"
    shape = {"int": numeric, "bigint": numeric, "double": numeric, "boolean": "(?i)^(true|false)$", "date": day + "$", "timestamp_ntz": day + "[ T]"}
    fits = lambda c, t: F.every(F.when(value(c).isNotNull(), value(c).rlike(shape[t]) & value(c).try_cast(t).isNotNull() & (
        ~value(c).contains(".") if t in ("int", "bigint") else F.lit(True))))
    found = df.agg(*(F.coalesce(F.array_min(F.filter(F.array(*(F.when(fits(c, t), i) for i, t in enumerate(options))), lambda i: i.isNotNull())),
                                F.lit(len(options))) for c in columns)).first()
    return {c: [*options, "string"][i] for c, i in zip(columns, found)}


def _columns_by_name(rows: DataFrame, names: list[str], skip_malformed: bool) -> DataFrame:
    fits = F.col("field_count") == F.size("names")
    if not skip_malformed:
        fits = F.when(fits, True).otherwise(F.raise_error(F.format_string(
            "%s: a record has %d fields, its header %d: %s", "uri", "field_count", F.size("names"), "record")))
    value = lambda c: F.get("fields", F.array_position("names", F.lit(c.lower())).cast("int") - 1)
    return keep_empty_text(rows.where(fits).select("uri", *(value(c).alias(c) for c in names)), names)


def _parsed_once(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet, dealt evenly to tasks whatever the sizes of their files, and read back."""
    path = new_work_dir(rows.sparkSession, "parsed-csv")
    rows.hint("rebalance").write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_csv_by_header(
    spark: SparkSession,
    prefix: str | list[str],
    types: dict[str, str] | None = None,
    infer: bool = False,
    sep: str = ",",
    file_column: str | None = "source_file",
    glob: str | None = None,
    multi_line: bool = False,
    skip_malformed: bool = False,
) -> DataFrame:
    """Read every CSV file under ``prefix`` (a folder, or a list of paths), values bound to columns by each file's own header, in any case.

    Columns are text unless ``infer`` is set (one type per column that fits all files) or ``types`` casts them by name.
    Inferring looks at every value before the rows are read, so the files are parsed once into a working copy.
    Quotes inside quoted text are doubled.  A quoted empty field (``""``) is the empty text and an unquoted empty field
    is NULL.  ``multi_line`` allows line breaks inside quoted fields, at the price of reading each file in one task.
    ``types`` names columns without regard to case (``count`` also types ``Count``).  ``file_column`` receives
    each row's file name, exactly as stored.  Files with only a header add no rows, nor does a record that repeats the
    header; columns missing from some files are NULL there.

    A record whose number of fields isn't its header's stops the read, naming the file, unless ``skip_malformed`` leaves
    such records to :func:`malformed_csv_records`.
    """
    rows, names = _csv_records(spark, prefix, sep, glob, multi_line)
    out = _columns_by_name(rows, names, skip_malformed)
    if infer:
        out = _parsed_once(out)
        out = out.select("uri", *(F.col(f"`{c}`").try_cast(t).alias(c) for c, t in narrowest_types(out, names).items()))
    out = out.withColumn(file_column, _file_of(F.col("uri"))).select(file_column, *names) if file_column else out.drop("uri")
    for name, dtype in (types or {}).items():
        for actual in [c for c in names if c.lower() == name.lower()]:
            out = out.withColumn(actual, F.col(f"`{actual}`").try_cast(dtype))
    return out


def read_object(spark: SparkSession, bucket: str, key: str, csv_options: dict[str, str] | None = None) -> DataFrame:
    """Load one stored object ``bucket/key``, reading CSV or Parquet according to the key's extension.

    A CSV column gets the narrowest type from which its values can be written back as they stand; codes such as ``007`` and
    clock times stay text.  Quoted text may run over several lines.
    """
    uri = f"{bucket.rstrip('/')}/{key.lstrip('/')}"
    lowered = key.lower()
    if lowered.endswith(".parquet"):
        return spark.read.parquet(escape_glob(uri))
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        options = {"header": "true", "escape": '"', "mode": "FAILFAST", "multiLine": "true"} | (csv_options or {})
        text = spark.read.options(**options).csv(escape_glob(uri))
        coded = text.agg(*(F.bool_or(F.col(f"`{c}`").rlike(r"^\s*[+-]?0\d")).alias(f"_{i}") for i, c in enumerate(text.columns))).first()
        plain = [c for c, has_codes in zip(text.columns, coded) if not has_codes]
        types = narrowest_types(text, plain) if plain else {}
        return text.select(*(F.col(f"`{c}`").try_cast(types.get(c, "string")).alias(c) for c in text.columns))
    raise ValueError(f"cannot tell the format of object {key!r} from its extension")


def _row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for pdf in batches:
        groups = []
        for path in pdf["path"]:
            filesystem, inner = filesystem_for(path)
            with filesystem.open_input_file(inner) as file:
                groups.extend((path, i) for i in range(pq.ParquetFile(file).num_row_groups))
        yield pd.DataFrame(groups, columns=["path", "part"])


def _reconciled(target: StructType):
    """Read row groups and cast each column, found by name in any case, to its type in ``target``."""
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark.sql.pandas.types import to_arrow_type

    types = {f.name: to_arrow_type(f.dataType) for f in target.fields}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            for path, part in zip(*(c.to_pylist() for c in batch.columns)):
                filesystem, inner = filesystem_for(path)
                with filesystem.open_input_file(inner) as file:
                    parquet = pq.ParquetFile(file)
                    actual = {n.lower(): n for n in parquet.schema_arrow.names}
                    wanted = [actual[n.lower()] for n in types if n.lower() in actual]
                    for rows in parquet.iter_batches(row_groups=[part], columns=wanted):
                        columns = []
                        for name, kind in types.items():
                            if name.lower() not in actual:
                                columns.append(pa.nulls(rows.num_rows, kind))
                                continue
                            values = rows.column(actual[name.lower()])
                            if pa.types.is_floating(values.type) and pa.types.is_integer(kind):
                                values = pc.trunc(pc.if_else(pc.is_finite(values), values, None))
                            columns.append(values.cast(kind, safe=not pa.types.is_floating(kind)))
                        yield pa.RecordBatch.from_arrays([*columns, pa.array([path] * rows.num_rows, pa.string())], [*types, "__path"])
    return read


def read_parquet_reconciled(
    spark: SparkSession, prefix: str, target: StructType, file_column: str | None = "source_file"
) -> DataFrame:
    """Read Parquet files whose column types differ between files (say bigint in some, double in others) as ``target``.

    Columns are found by name in any case and are NULL where a file lacks them; fractions and NaN have no place in a
    whole-number column, which cuts off the first and makes the second NULL.  One Spark scan takes all files to have the
    same types, so tasks read these row group by row group.  Neither paths nor footers come to Spark's driver.
    """
    groups = list_files(spark, prefix, glob="*.parquet").select("path").mapInPandas(_row_groups, "path string, part int")
    # With a set number of tasks: Spark would merge these short rows into one task, which would then read every file.
    tasks = 4 * spark.sparkContext.defaultParallelism
    rows = groups.repartition(tasks, "path", "part").mapInArrow(_reconciled(target), StructType([*target.fields, StructField("__path", StringType())]))
    named = [F.substring_index("__path", "/", -1).alias(file_column)] if file_column else []
    return rows.select(*named, *target.fieldNames())
