"""Scans of stored Parquet tables with a declared schema.

Spark fills a declared column that a file lacks with NULL and casts some widened types silently. Here
the schema in every file's footer must match the declaration in names and types first, so one
drifted file among many fails loudly instead of loading wrong values. Footers are read in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from strongroom.schemas import LANDING_SCHEMAS

FILES_PER_TASK = 200


class SchemaMismatch(ValueError):
    """Stored files disagree with the declared schema."""


def _problems(stored: dict[str, str], declared: dict[str, str]) -> list[str]:
    """What speaks against reading ``stored`` columns (name to type) as the declared ones."""
    return [f"missing column {name} ({kind})" if name not in stored else f"column {name} is {stored[name]}, declared {kind}"
            for name, kind in declared.items() if stored.get(name) != kind]


def _types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def _footer_types(path: str) -> dict[str, str]:
    """Columns of one file with the types that Spark reads them as."""
    system, name = pyarrow.fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        footer = pq.ParquetFile(file)
        legacy = {column.path for column in map(footer.schema.column, range(len(footer.schema))) if column.physical_type == "INT96"}
        return {field.name: "timestamp" if field.name in legacy else from_arrow_type(field.type, True).simpleString()
                for field in footer.schema_arrow}


def drifted_files(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """One row (path, problems) per file whose footer disagrees with ``schema``."""
    declared = _types(schema)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(path, "; ".join(_problems(_footer_types(path), declared))) for path in batch["path"].to_pylist()]
            bad = [row for row in found if row[1]]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in bad], pa.string()) for i in (0, 1)], ["path", "problems"])

    paths = spark.createDataFrame([(path,) for path in files], "path string")
    return paths.repartition(-(-len(files) // FILES_PER_TASK)).mapInArrow(check, "path string, problems string")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored row of ``path``, with exactly the declared column names, order and types.

    Raises ``SchemaMismatch`` when any of its files lacks a declared column or has it in another type.
    Tasks open files by Arrow, which knows local and HDFS paths, S3 and Google storage. On other
    storage Spark merges all footers, which finds other types but not a column that only some files lack.
    """
    stored = spark.read.parquet(path)
    files = stored.inputFiles()
    if len(files) > 1 and _opens(files[0]):
        bad = drifted_files(spark, files, schema).first()
        problems = [f"{bad['path']}: {bad['problems']}"] if bad else []
    else:
        merged = spark.read.option("mergeSchema", True).parquet(path) if len(files) > 1 else stored
        problems = _problems(_types(merged.schema), _types(schema))
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _opens(path: str) -> bool:
    try:
        pyarrow.fs.FileSystem.from_uri(path)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return False
    return True


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landing table ``<root>/<name>.parquet`` read with its declared schema."""
    return read_table(spark, f"{root.rstrip('/')}/{name}.parquet", LANDING_SCHEMAS[name])
