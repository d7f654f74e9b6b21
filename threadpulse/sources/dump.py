"""Raw export lines: JSON parsing with statuses, key coverage, typed conversion, zstd archives.

Every line is parsed once, by Spark's JSON reader, into a map of key to value
text.  The map is null exactly when the line is not a JSON object, so the
status, the key coverage and the typed fields all come from that one parse.
NaN literals are accepted; their value text is the quoted word "NaN".
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.sources.schema import Field, text_to_type

NAN_TEXT = '"NaN"'
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def json_map(line: Column) -> Column:
    """Keys and value texts of a line that is exactly one JSON object, else null.

    The JSON reader stops after the first value, so the line is read as the only
    element of an array: text or another object behind it then fails.
    """
    read = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())), JSON_OPTIONS)
    return F.when((F.size(read) == 1) & line.rlike(r"\}\s*$"), F.get(read, 0))


def dump_kind(file_name: Column) -> Column:
    """The post kind between 'dump/' and the next '_' of a dump file name."""
    return F.regexp_extract(file_name, r"^dump/([^_/]*)_", 1)


def _value(m: Column, key: str) -> Column:
    v = F.try_element_at(m, F.lit(key))
    return F.when(v != F.lit(NAN_TEXT), v)


def _integer(v: Column) -> Column:
    return F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("bigint"))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line with status 'blank', 'ok' or 'malformed' and the main fields of ok lines; ``keep`` names columns to copy."""
    m = json_map(F.col("line"))
    staged = lines.select("line_no", "file_name", "line", m.alias("__m"))
    blank = F.col("line").isNull() | F.col("line").rlike(r"^\s*$")
    status = F.when(blank, "blank").when(F.col("__m").isNotNull(), "ok").otherwise("malformed")
    staged = staged.withColumn("status", status)
    ok = F.col("status") == "ok"

    def field(key: str, integer: bool = False) -> Column:
        v = _value(F.col("__m"), key)
        return F.when(ok, _integer(v) if integer else v)

    return staged.select(
        "line_no", "status", dump_kind(F.col("file_name")).alias("kind"),
        field("id").alias("id"), field("author").alias("author"), field("link_id").alias("link_id"),
        field("created_utc", True).alias("created_utc"), field("score", True).alias("score"),
        F.when(~ok, F.col("line")).alias("raw"), *keep,
    )


def status_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def quarantine(parsed: DataFrame, path: str) -> str:
    """Write blank and malformed lines (with their raw text) to a new quarantine table."""
    parsed.filter(F.col("status") != "ok").select("line_no", "kind", "status", "raw").write.parquet(path)
    return path


def field_coverage(lines: DataFrame) -> DataFrame:
    """Records, null records and share per kind and top-level key over lines that parse."""
    m = json_map(F.col("line"))
    ok = lines.select(dump_kind(F.col("file_name")).alias("kind"), m.alias("__m")).filter(F.col("__m").isNotNull())
    ok = ok.withColumn("__line", F.monotonically_increasing_id())
    per_kind = ok.groupBy("kind").agg(F.count(F.lit(1)).alias("__n"))
    # A key repeated inside one line counts once for that line.
    entries = ok.select("kind", "__line", F.explode("__m").alias("field", "v"))
    per_line = entries.groupBy("kind", "__line", "field").agg(F.max(F.col("v").isNull().cast("int")).alias("__null"))
    counts = per_line.groupBy("kind", "field").agg(F.count(F.lit(1)).alias("records"),
                                                  F.sum("__null").cast("bigint").alias("null_records"))
    out = counts.join(F.broadcast(per_kind), "kind")
    return out.select("kind", "field", "records", "null_records",
                      (F.col("records") / F.col("__n")).alias("share"))


def convert_lines(lines: DataFrame, fields: list[Field], post_type: str, held: Mapping[str, str] | None = None) -> DataFrame:
    """Typed rows of one post kind's JSON lines, in field order, with defaults.

    Absent, null or NaN values and values that cannot be read as the field's
    type take the default.  Lines that are not JSON objects give no row.  ``held``
    adds columns with the integers that lines themselves hold under a key, else null.
    """
    kind_lines = lines.filter(F.col("file_name").startswith(f"dump/{post_type}_"))
    m = json_map(F.col("line"))
    parsed = kind_lines.select("line_no", m.alias("__m")).filter(F.col("__m").isNotNull())
    cols = [F.col("line_no")]
    for f in fields:
        v = _value(F.col("__m"), f.name)
        cols.append(F.coalesce(text_to_type(v, f.spark_type), f.default_col()).alias(f.name))
    cols += [_integer(_value(F.col("__m"), key)).alias(name) for name, key in (held or {}).items()]
    return parsed.select(*cols)


def malformed_count(lines: DataFrame, post_type: str | None = None) -> int:
    """Number of non-blank lines that do not parse as a JSON object."""
    df = lines if post_type is None else lines.filter(F.col("file_name").startswith(f"dump/{post_type}_"))
    parsed = parse_lines(df)
    return parsed.filter(F.col("status") == "malformed").count()


CORRUPT_COLUMN = "_corrupt_record"


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Newline-delimited JSON read against a schema, permissively.

    Returns (rows, malformed): rows that parse, with the schema's columns, and
    the raw text of lines that do not.  Count the second to report how many
    lines were skipped.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    df = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).option("allowNonNumericNumbers", "true").json(path))
    # Spark refuses queries that touch only the corrupt column of an uncached scan, so split a cached frame.
    df = df.persist()
    good = df.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = df.filter(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return good, bad


ZSTD_MAX_WINDOW = 2 ** 31
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_zstd_lines(spark: SparkSession, paths: list[str], batch_lines: int = 65536,
                    output_partitions: int | None = None) -> DataFrame:
    """Lines of zstd-compressed text archives, long-window ones included.

    Spark's built-in codec refuses frames with windows above its limit, so each
    archive is streamed through ``zstandard`` with a 2^31 window inside one task
    (one task per file, Arrow batches out), and the lines are repartitioned
    afterwards.  ``line_no`` counts lines within the file from 0.
    """
    import pyarrow as pa

    def decode(batches):
        import io

        import pyarrow.fs as pafs
        import zstandard

        for batch in batches:
            for path in batch.column("path").to_pylist():
                dctx = zstandard.ZstdDecompressor(max_window_size=ZSTD_MAX_WINDOW)
                names, nos, texts = [], [], []
                local = path if path.startswith("/") else path.removeprefix("file:") if "://" not in path else None
                fs, inner = (pafs.LocalFileSystem(), local) if local else pafs.FileSystem.from_uri(path)
                with fs.open_input_stream(inner, compression=None) as fh, dctx.stream_reader(fh) as reader:
                    stream = io.TextIOWrapper(reader, encoding="utf-8", errors="replace", newline="\n")
                    for i, raw in enumerate(stream):
                        names.append(path)
                        nos.append(i)
                        texts.append(raw.rstrip("\n").rstrip("\r"))
                        if len(texts) >= batch_lines:
                            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(nos, pa.int64()),
                                                              pa.array(texts)], schema=pa.schema(
                                [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]))
                            names, nos, texts = [], [], []
                if texts:
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(nos, pa.int64()), pa.array(texts)],
                                                     schema=pa.schema([("file_name", pa.string()),
                                                                       ("line_no", pa.int64()),
                                                                       ("line", pa.string())]))

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    lines = files.mapInArrow(decode, LINE_SCHEMA)
    n = output_partitions or spark.sparkContext.defaultParallelism
    return lines.repartition(n)
