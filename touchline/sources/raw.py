"""Readers for the raw landing zone and for raw records already stored as tables.

The landing zone holds one multi-line JSON array per file:
``matches/{competition_id}/{season_id}.json``, ``events/{match_id}.json`` and
``lineups/{match_id}.json``.  Reading it yields one row per array element with
the file path in ``source_file``; the ids encoded in the path are taken out
later by ``touchline.functions.columns``.  Teams that already landed the raw
rows in Parquet read them with :func:`read_raw_table`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import competition_id_from_path, file_stem_id
from touchline.sources import schemas

RAW_TABLES = ("raw_matches", "raw_events", "raw_lineups", "live_events", "team_leagues",
              "zone_files")


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if there is no such path.  Any other
    failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_json_documents(spark: SparkSession, glob: str, schema: T.StructType) -> DataFrame:
    """Read multi-line JSON array files, one row per top-level element.

    A file that does not parse yields one row with only ``source_file`` and
    its text in ``corrupt_record``; the job never fails on it.  Whole files
    are the unit of work, so the zone should be converted to Parquet once.
    """
    with_corrupt = schema
    if "corrupt_record" not in schema.fieldNames():
        with_corrupt = T.StructType(schema.fields + [T.StructField("corrupt_record", T.StringType())])
    body = T.StructType([f for f in with_corrupt.fields if f.name != "source_file"])
    df = (spark.read.schema(body)
          .option("multiLine", True)
          .option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "corrupt_record")
          .json(glob))
    df = df.select(F.col("_metadata.file_path").alias("source_file"), *body.fieldNames())
    return df.select(*with_corrupt.fieldNames())


def merged_schema(required: T.StructType, inferred: T.StructType) -> T.StructType:
    """``required`` plus every top-level field that only ``inferred`` has.

    Used to read event files with a fixed schema for the fields the jobs use
    while keeping unknown fields for the bronze ``raw_json`` column.
    """
    names = set(required.fieldNames())
    extra = [f for f in inferred.fields if f.name not in names and f.name != "_corrupt_record"]
    return T.StructType(required.fields + extra)


def read_event_documents(spark: SparkSession, glob: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read raw event files with the fixed event schema plus any unknown fields.
    A ``sampling_ratio`` below 1 is faster, but misses fields outside the sample."""
    inferred = (spark.read.option("multiLine", True).option("samplingRatio", sampling_ratio)
                .json(glob).schema)
    return read_json_documents(spark, glob, merged_schema(schemas.RAW_EVENT, inferred))


def with_path_keys(df: DataFrame, kind: str, path_col: str = "source_file") -> DataFrame:
    """Add the ids a landing path carries: ``competition_id`` and ``season_id``
    for ``matches/{competition}/{season}.json``, ``match_id`` for
    ``events/{match}.json`` and ``lineups/{match}.json``.  A part that is not
    all digits gives NULL, never an error."""
    if kind == "matches":
        return df.withColumn("competition_id", competition_id_from_path(path_col)) \
                 .withColumn("season_id", file_stem_id(path_col, "int"))
    if kind in ("events", "lineups"):
        return df.withColumn("match_id", file_stem_id(path_col))
    raise ValueError(f"unknown landing folder kind: {kind}")
