"""Explicit schemas and readers for the survey tables.

Every reader passes a declared schema: ids such as ``pubid`` are text with
leading zeros that type inference would turn into numbers, and a declared
schema lets Spark prune columns and push filters into the Parquet scan
without sampling the files first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUILDING_REPLICATES = 197
HOUSEHOLD_REPLICATES = 96


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}


def _fields(spec: str) -> list[T.StructField]:
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(T.StructField(name, _TYPES[typ], True))
    return out


BUILDING_UNITS = T.StructType(
    _fields(
        "pubid string, cendiv int, pba string, sqft double, zsqft int, wkhrs double, "
        "zwkhrs int, wkhrsc int, zwkhrsc int, finalwt double"
    )
    + [T.StructField(f"finalwt{r}", T.DoubleType(), True) for r in range(1, BUILDING_REPLICATES + 1)]
)

BUILDING_CODEBOOK = T.StructType(
    _fields(
        "file_order int, variable string, variable_type string, length int, format string, "
        "label string, values_codes string"
    )
)

HOUSEHOLD_UNITS = T.StructType(
    _fields(
        "id bigint, wave int, received_at timestamp, regionc int, division string, rurality string, "
        "heathome int, temphome double, tempgone double, tempnite double, tv_n double, "
        "tv_type string, nweight double"
    )
    + [T.StructField(f"brrwt{r}", T.DoubleType(), True) for r in range(1, HOUSEHOLD_REPLICATES + 1)]
)

HEALTH_DEMO = T.StructType(_fields("seqn bigint, riagendr int, ridageyr int, ridstatr int, dmdeduc2 int"))

HEALTH_DENTAL = T.StructType(_fields("seqn bigint, ohddests int"))

BATTING_STINTS = T.StructType(
    _fields(
        "playerid string, yearid int, stint int, teamid string, lgid string, ab int, h int, "
        "hr int, sb int, hbp int"
    )
)

TREE_GROWTH = T.StructType(_fields("tree string, age double, circumference double"))

SCHEMAS: dict[str, T.StructType] = {
    "building_units": BUILDING_UNITS,
    "building_codebook": BUILDING_CODEBOOK,
    "household_units": HOUSEHOLD_UNITS,
    "health_demo": HEALTH_DEMO,
    "health_dental": HEALTH_DENTAL,
    "screening_persons": HEALTH_DEMO,
    "screening_exams": HEALTH_DENTAL,
    "batting_stints": BATTING_STINTS,
    "tree_growth": TREE_GROWTH,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` files or folders."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Open one survey table with its declared schema (column pruning happens at the scan).

    A declared column that the file lacks is an error: with an imposed schema
    Spark would read it as nulls, and estimates would silently lose it.
    """
    path = table_path(base, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    stored = {column.lower() for column in spark.read.parquet(path).columns}
    missing = [column for column in schema.fieldNames() if column.lower() not in stored]
    if missing:
        raise ValueError(f"{path} lacks {len(missing)} declared columns: {', '.join(missing[:5])}")
    return spark.read.schema(schema).parquet(path)


def register_views(spark: SparkSession, base: str, names: list[str] | None = None) -> list[str]:
    """Expose survey tables to SQL as temporary views named after the tables."""
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return names


def numbered_columns(columns: list[str], prefix: str) -> list[str]:
    """Columns named ``<prefix><number>``, sorted by the number (not by text)."""
    pat = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = [(int(m.group(1)), c) for c in columns if (m := pat.match(c))]
    return [c for _, c in sorted(found)]


def require_replicates(df: DataFrame, prefix: str, count: int) -> list[str]:
    """The replicate columns ``prefix1 .. prefix<count>``; fail if any is absent."""
    have = set(df.columns)
    want = [f"{prefix}{r}" for r in range(1, count + 1)]
    missing = [c for c in want if c not in have]
    if missing:
        shown = ", ".join(missing[:5]) + (" ..." if len(missing) > 5 else "")
        raise ValueError(f"{len(missing)} replicate weight columns are missing: {shown}")
    return want
