"""The raw zone: UTF-8 CSV with a header, written and read back without loss.

Writing quotes with ``"`` and doubles embedded quotes; padding is kept.
Nulls are written as empty unquoted fields and empty strings as ``""``.
Line breaks inside quoted text are kept: a file is then read by one task, so
files are written with a bounded number of rows and reading stays parallel.
Reading uses a NUL null marker, so only an unquoted empty field reads back
as null and ``""`` stays an empty string. Columns are matched by header
name and cast to the declared types, so a file whose columns come in
another order reads back to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_NULL_MARKER = "\u0000"
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files into the new folder ``path`` (an existing folder is an error)."""
    df.write.options(**_COMMON, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Every column as text, named by the header. Without ``multi_line`` one file is read by
    several tasks, which is right only if no text holds a line break."""
    return spark.read.options(**_COMMON, nullValue=_NULL_MARKER, multiLine=str(multi_line).lower()).csv(path)


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Columns picked by header name and cast to ``schema``; a missing column is an error."""
    text = read_csv_text(spark, path, multi_line)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Types inferred from the data, as a quick exploratory scan does.

    Inference reads the files once more before the query runs and can turn
    codes such as ``00100`` into numbers; the typed reader is the one for jobs.
    """
    return spark.read.options(**_COMMON, nullValue=_NULL_MARKER, inferSchema="true", multiLine="true").csv(path)
