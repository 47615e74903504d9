"""Readers for the raw inputs: Parquet tables, line files and headed CSV files.

All readers are lazy; they only bind a file relation, so filters and column
selections applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs; the message names them."""


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a line file (or folder of them): one row per line in the string column ``value``."""
    return spark.read.text(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with column types inferred by an extra pass over the data.

    Meant for exploration: inference turns an all-digit postal code into a
    number and one odd value into a string column, so loaders read text and
    convert explicitly instead.
    """
    return spark.read.csv(path, header=True, inferSchema=True, enforceSchema=False)


def scan_csv_text(spark: SparkSession, path: str, required: Iterable[str] = ()) -> DataFrame:
    """Read a headed CSV file, or a folder of them, with every column as text, names taken from the headers.

    Each file's own header counts, so the files of a folder may order their
    columns differently; a column that some files lack is NULL in their rows.
    Raises ``MissingColumnsError`` naming every ``required`` column that a file
    lacks.  Only the first line of each file is read for this.  Files without
    any text hold no rows.  A quote inside a quoted field is doubled; a
    backslash is an ordinary character.
    """

    def read(files: str | list[str]) -> DataFrame:
        return spark.read.csv(files, header=True, inferSchema=False, enforceSchema=False, escape='"')

    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: tuple(read(file).columns), files))
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    lacking = []
    for file, header in sorted(zip(files, headers, strict=True)):
        if header:
            groups[header].append(file)
            lacking += [f"{file} lacks required column(s): {', '.join(m)}"] if (m := _missing(header, required)) else []
    if lacking:
        raise MissingColumnsError("; ".join(lacking))
    if not groups:
        return spark.createDataFrame([], ", ".join(f"`{name}` string" for name in required))
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), map(read, groups.values()))


def _missing(have: Iterable[str], names: Iterable[str]) -> list[str]:
    known = {c.lower() for c in have}
    return [n for n in names if n.lower() not in known]


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Fail with an error naming every column of ``names`` that ``df`` lacks (case-insensitive)."""
    if missing := _missing(df.columns, names):
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def scan_csv_declared(spark: SparkSession, path: str, schema: str | list[tuple[str, str]]) -> DataFrame:
    """Read a headed CSV and bind the declared columns by name, converting each to its type.

    ``schema`` is a DDL string (``"a DOUBLE, b STRING"``) or (name, type) pairs.
    Columns are found by each file's header, so reordered or extra columns load the
    same rows; a column that a file lacks raises ``MissingColumnsError``.  Values that
    do not convert become NULL (``try_cast``), in ANSI mode or not.
    """
    if isinstance(schema, str):
        from pyspark.sql.types import _parse_datatype_string

        struct = _parse_datatype_string(schema)
        fields = [(f.name, f.dataType.simpleString()) for f in struct.fields]
    else:
        fields = list(schema)
    return scan_csv_text(spark, path, [n for n, _ in fields]).select(
        *[
            (F.col(n) if t == "string" else F.trim(F.col(n)).try_cast(t)).alias(n)
            for n, t in fields
        ]
    )
