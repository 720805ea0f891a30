"""Batch writers, and readers of what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.sources.filing import CSV_DIALECT

#: Marker read as null when reading back CSV this library wrote. Nulls are
#: written as empty unquoted fields and empty strings as ``""``; reading with
#: the default null marker would turn both into null.
READ_NULL_MARKER = "\u0000"


def write_report(df: DataFrame, path: str, merge: bool = False, header: bool = True) -> None:
    """Replace ``path`` with ``df`` as CSV.

    ``merge`` writes one part file (through a single task, so only for results
    of bounded size); the row order of a sorted ``df`` is kept either way.
    """
    if merge:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(**CSV_DIALECT).option("header", str(header).lower()).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True, in_order: bool = False) -> DataFrame:
    """Read back CSV written by this library, keeping empty strings apart from nulls.

    Spark reads large files first and may split them; ``in_order`` gives the rows in the
    order in which they were written.
    """
    written = (
        spark.read.schema(schema)
        .options(**CSV_DIALECT)
        .option("header", str(header).lower())
        .option("nullValue", READ_NULL_MARKER)
        .csv(path)
    )
    if not in_order:
        return written
    place = {"_file": F.col("_metadata.file_name"), "_block": F.col("_metadata.file_block_start"), "_row": F.monotonically_increasing_id()}
    return written.withColumns(place).orderBy(*place).drop(*place)


def write_text(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with the single string column of ``lines`` as text."""
    lines.write.mode("overwrite").text(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, where it is missing, so that a stream can start on it before its first file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
