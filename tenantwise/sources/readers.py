"""Readers for raw tables: Parquet or CSV, with declared schemas bound by name."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantwise.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base, f"{name}.{fmt}")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet columns are matched by name, so the scan reads only the columns a
    query uses and pushes its filters down.  CSV files are read as text with
    a header, columns picked by (lower-cased, trimmed) header name and cast
    leniently: an unparseable value becomes NULL instead of failing the load.
    """
    schema = schema or RAW_SCHEMAS[name]
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_by_name(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def file_header(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> list[str]:
    """The column names that a stored file really has, whatever its table declares."""
    return spark.read.option("header", True).format(fmt).load(table_path(base, name, fmt)).columns


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """CSV with a header -> the declared schema, columns bound by header name.

    ``multi_line`` allows line breaks inside quoted values; each file is then
    read by one task, where Spark otherwise splits large files.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("multiLine", multi_line).csv(path))
    by_name = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.simpleString() == "string":
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            # via decimal so that '3.0' still reads as an integer count
            text = F.trim(F.col(f"`{src}`"))
            if field.dataType.simpleString() in ("int", "bigint"):
                val = text.try_cast("decimal(38,6)").try_cast(field.dataType)
            else:
                val = text.try_cast(field.dataType)
            cols.append(val.alias(field.name))
    return raw.select(*cols)


def read_tables(spark: SparkSession, base: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several raw tables; a missing file is logged and skipped."""
    out: dict[str, DataFrame] = {}
    for name in names or RAW_SCHEMAS:
        try:
            out[name] = read_table(spark, base, name, fmt)
        except Exception as exc:  # an absent upload is not fatal to the batch
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                log.warning("raw table %s not found under %s; skipped", name, base)
                continue
            raise
    return out
