"""CSV sources and sinks.

Two dialects matter:

- **Part-file folders** written by the jobs: RFC 4180 quoting (quotes
  doubled), header in every part file, text kept byte for byte (no
  whitespace trimming), empty text written as ``""`` and null as nothing,
  so the two stay distinct on reload. Written in parallel, one file per task.
- **Raw exports**: the same quoting with newlines inside fields and
  missing-value words such as ``NA``. They are read as text by header name
  and cast by name, so column order does not matter and a value that
  cannot be cast becomes null instead of failing the job.

Multi-line records cannot be split inside a file, so each file is one read
task; a large raw export should arrive as many files (or be converted to
Parquet once).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words a raw export uses for a missing value.
MISSING_WORDS = ["NA", "N/A", "NULL", "null", "NaN"]

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A quoted empty field is empty text. An unquoted empty field is null:
    # the parser hands it over as this marker, which no real text equals.
    "emptyValue": "",
    "nullValue": "\u0000",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write ``df`` as a folder of CSV part files, each with a header.

    The default mode fails when ``path`` exists and leaves it untouched;
    ``overwrite`` replaces a previous export. ``partition_by`` makes a folder for
    each value of those columns; ``options`` replace those of the dialect.
    """
    df.write.mode(mode).options(**_WRITE_OPTIONS | options).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, quote: str = '"') -> DataFrame:
    """Read part-file folders written by ``write_csv`` with a known schema.

    The header is checked against the schema's names, so files with other
    columns fail instead of being read by position.
    """
    opts = dict(_READ_OPTIONS, quote=quote, escape=quote, enforceSchema="false")
    return spark.read.options(**opts).schema(schema).csv(list(paths) if not isinstance(paths, str) else paths)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV with a header, guessing column types from the data (one extra pass).

    Uses Spark's default dialect: backslash escapes and one record per line.
    Files with doubled quotes or newlines inside fields need ``read_raw_export``
    instead; with a known schema, ``read_csv`` skips the guessing pass.
    """
    return spark.read.options(header="true", inferSchema="true").csv(
        list(paths) if not isinstance(paths, str) else paths
    )


def read_csv_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV with every column as text, named by the header; quoted and multi-line records are whole."""
    opts = dict(_READ_OPTIONS, inferSchema="false")
    return spark.read.options(**opts).csv(list(paths) if not isinstance(paths, str) else paths)


def cast_by_name(
    text: DataFrame, schema: T.StructType, missing: Sequence[str] = MISSING_WORDS
) -> DataFrame:
    """Turn a text table into ``schema`` by column name.

    Missing-value words become null, every other value is cast with
    ``try_cast`` (failures become null), and columns the file lacks are null.
    Text columns other than the missing words are kept as they are.
    """
    present = set(text.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        c = F.when(~c.isin(*missing), c) if missing else c
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return text.select(*cols)


def read_raw_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    missing: Sequence[str] = MISSING_WORDS,
) -> DataFrame:
    """Read a raw CSV export with quoted multi-line text and missing-value words into ``schema``."""
    return cast_by_name(read_csv_text(spark, paths), schema, missing)


def column_of_header(header: str) -> str:
    """The column that a header of the store's export names: ``DLC count`` is ``dlc_count``."""
    return header.strip().lower().replace(" ", "_")


def read_export(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """Read the store's CSV export into ``schema``, with columns found by header in any order and case.

    An empty field is null, quoted or not; words such as NA are text. A value that
    can't be cast is null. Raises ValueError, naming them, if columns are missing
    that aren't ``optional``, or if two headers name one column.
    """
    text = read_csv_text(spark, paths)
    names = [column_of_header(h) for h in text.columns]
    twice = sorted({n for n in names if names.count(n) > 1 and n in schema.names})
    missing = [n for n in schema.names if n not in names and n not in optional]
    if twice or missing:
        problem = f"no column {', '.join(missing)}" if missing else f"several columns {', '.join(twice)}"
        raise ValueError(f"the export {paths} has {problem}")
    return cast_by_name(text.toDF(*names), schema, missing=[""])


# What a value can be: a whole number of 32 or 64 bits, another number, a truth value, or only text.
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _TEXT = 1, 2, 4, 8, 16
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def guess_types(text: DataFrame) -> DataFrame:
    """The narrowest type that fits all values of each text column: position, column_name, data_type and filled.

    Each value sets a bit for its own type, and a column's type follows from all
    its bits: one aggregate over all values, merged across tasks, so that a
    single differing value decides wherever it stands. ``filled`` counts values that
    are neither null nor empty; a column without any is text.
    """

    def kind(value: Column) -> Column:
        whole = value.rlike(r"^[+-]?[0-9]+$")
        return (
            F.when(whole & value.try_cast("int").isNotNull(), _INT)
            .when(whole & value.try_cast("bigint").isNotNull(), _BIGINT)
            .when(value.rlike(_NUMBER), _DOUBLE)
            .when(F.lower(value).isin("true", "false"), _BOOLEAN)
            .otherwise(_TEXT)
        )

    values = text.toDF(*[f"c{i}" for i in range(len(text.columns))])  # headers may hold any characters
    seen = []
    for c in values.columns:
        filled = F.when(F.col(c) != "", F.col(c))
        seen += [F.struct(F.bit_or(F.when(filled.isNotNull(), kind(filled))).alias("kinds"), F.count(filled).alias("filled"))]
    rows = F.array(*seen)
    listed = values.agg(rows.alias("columns")).select(F.posexplode("columns").alias("at", "found"))
    kinds, numbers = F.col("found.kinds"), _INT | _BIGINT | _DOUBLE
    data_type = (
        F.when(kinds == _INT, "int")
        .when(kinds.bitwiseAND(~(_INT | _BIGINT)) == 0, "bigint")
        .when(kinds.bitwiseAND(~numbers) == 0, "double")
        .when(kinds == _BOOLEAN, "boolean")
        .otherwise("string")
    )
    names = F.array(*map(F.lit, text.columns))
    return listed.select(
        (F.col("at") + 1).alias("position"), names[F.col("at")].alias("column_name"), data_type.alias("data_type"), F.col("found.filled").alias("filled")
    )


def read_manifest(spark: SparkSession, manifest_path: str) -> tuple[list[str], str]:
    """Path prefixes and quote character of a dashboard dataset manifest.

    The manifest is a small JSON configuration file; reading it through
    Spark lets it live on any filesystem the session can reach.
    """
    m = spark.read.option("multiLine", "true").json(manifest_path)
    row = m.select(
        F.flatten(F.transform("fileLocations", lambda x: x["URIPrefixes"])).alias("prefixes"),
        F.col("globalUploadSettings.textqualifier").alias("quote"),
    ).first()
    prefixes = list(row["prefixes"] or []) if row else []
    quote = (row["quote"] if row else None) or '"'
    return prefixes, quote


def read_manifest_table(
    spark: SparkSession,
    manifest_path: str,
    schema: T.StructType,
    resolve: Callable[[str], str] | None = None,
) -> DataFrame:
    """Read every CSV file under a manifest's prefixes as one table with header.

    ``resolve`` maps a listed prefix (for example an HTTPS object URL) to a
    path the session can read; by default prefixes are used as given.
    Files outside the prefixes are not read.
    """
    prefixes, quote = read_manifest(spark, manifest_path)
    if resolve is not None:
        prefixes = [resolve(p) for p in prefixes]
    if not prefixes:
        return spark.createDataFrame([], schema)
    return read_csv(spark, prefixes, schema, quote=quote)
