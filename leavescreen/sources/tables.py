"""Reading the screening inputs with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leavescreen import schemas


class SchemaMismatch(ValueError):
    """A stored input lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail when ``df`` misses a declared column or types it differently;
    return ``df`` reduced to the declared columns, in declared order."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[df[stored[f.name.lower()].name].alias(f.name) for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Checked table plans by (session, path, name, modification time, length):
# reading a footer to check the schema costs a small job, and jobs that
# share a session reuse the check while the file is unchanged.
_CHECKED: dict[tuple, DataFrame] = {}


def _file_version(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    if status.isDirectory():
        return ("dir", None)
    return (status.getModificationTime(), status.getLen())


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet input and check it against its declared schema.

    Only the footer is read here; the scan stays lazy, so filters and column
    pruning of later steps still reach the Parquet reader. Folders are checked
    on every call, single files once per version.
    """
    version = _file_version(spark, path)
    session = (spark.sparkContext.applicationId, spark._jsparkSession.sessionUUID())
    key = (*session, path, name, version)
    if version[0] != "dir" and key in _CHECKED:
        return _CHECKED[key]
    df = check_schema(spark.read.parquet(path), schemas.INPUTS[name], name)
    if version[0] != "dir":
        _CHECKED[key] = df
    return df


def load_tables(
    spark: SparkSession,
    tables_dir: str | None = None,
    names: Iterable[str] | None = None,
    locations: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Load the named inputs (all nine by default).

    Each table is found at ``locations[name]`` when given, else at
    ``<tables_dir>/<name>.parquet``.
    """
    wanted = list(names) if names is not None else list(schemas.INPUTS)
    out = {}
    for name in wanted:
        if locations and name in locations:
            path = locations[name]
        elif tables_dir is not None:
            path = table_path(tables_dir, name)
        else:
            raise ValueError(f"no location for table {name}")
        out[name] = read_table(spark, path, name)
    return out
