"""Parsing of headerless CSV chunk lines ``index,c1,...,cd`` into points.

Lines are parsed with built-in string functions (no Python per row): trim
spaces and a trailing carriage return, split on commas, trim each field,
check the decimal syntax with a regular expression and cast.  Within a set,
the last line of a point id (by file name, then line number) decides its
coordinates; the first line carrying those coordinates is the accepted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkclust.sources.points import ACCEPTED_COLUMNS

# Syntax of a decimal number field: sign, digits with optional point, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters of decimal numbers in a line.
PLAIN_PATTERN = r"^[0-9 .,+eE-]*$"
# Spellings of non-finite values, any letter case.
NON_FINITE_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"

PARSED_COLUMNS = ["set_id", "point_id", "chunk_name", "file_name", "line_no", "coords"]


def _parsed(chunk_files: DataFrame, chunk_lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    files = chunk_files.select("file_name", "set_id")
    sets = point_sets.select("set_id", "dims")
    t = F.btrim(F.col("line"), F.lit(" \r"))
    fields = F.transform(F.split(t, ",", -1), lambda f: F.btrim(f, F.lit(" ")))
    df = (chunk_lines.join(files, "file_name", "left").join(sets, "set_id", "left")
          .withColumn("t", t).withColumn("fields", fields))
    values = F.transform(F.col("fields"), lambda f: f.try_cast("double"))
    # As the only element of an exploded array, the numbers are read once and not again for every check below.
    df = df.select("*", F.explode(F.array(values)).alias("values"))
    id_value = F.col("values")[0]
    # Plain integers are read as such; a double would merge different ids above 2^53.
    df = df.withColumn("point_id", F.coalesce(F.col("fields")[0].try_cast("bigint"),
                                              F.when(F.abs(id_value) < F.lit(9.2e18), id_value.cast("bigint"))))
    # What reads as numbers and has no characters but these needs no look at every field.
    plain = F.col("t").rlike(PLAIN_PATTERN) & F.forall("values", lambda v: v.isNotNull())
    bad_field = ~plain & F.exists(F.col("fields"), lambda f: ~(f.rlike(DECIMAL_PATTERN) | f.rlike(NON_FINITE_PATTERN)))
    not_finite = F.exists(F.col("values"), lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    reason = (F.when(F.col("dims").isNull(), "unknown_set")
              .when(F.col("t") == "", "blank")
              .when(F.size("fields") != F.col("dims") + 1, "wrong_field_count")
              .when(bad_field, "bad_number")
              .when(not_finite, "not_finite")
              .when(F.col("point_id").isNull(), "bad_number"))
    return (df.withColumn("reason", reason)
            .withColumn("coords", F.slice(F.col("values"), 2, F.size("values")))
            .withColumn("chunk_name", F.substring_index("file_name", "/", -1)))


def _point_groups(valid: DataFrame) -> DataFrame:
    """One row per (set_id, point_id, coords): first and last line, and whether it wins.

    The aggregate collapses repeated lines of any number map-side; the
    window then only sees the few distinct coordinate versions of a point.
    """
    pos = F.struct("file_name", "line_no")
    g = valid.groupBy("set_id", "point_id", "coords").agg(
        F.min(pos).alias("first"), F.max(pos).alias("last"))
    w = Window.partitionBy("set_id", "point_id")
    return g.withColumn("winner", F.col("last") == F.max("last").over(w))


def parse_chunk_lines(chunk_files: DataFrame, chunk_lines: DataFrame,
                      point_sets: DataFrame) -> DataFrame:
    """Accepted points of text-format sets, one row per (set_id, point_id)."""
    valid = _parsed(chunk_files, chunk_lines, point_sets).where(F.col("reason").isNull())
    g = _point_groups(valid).where("winner")
    return (g.select("set_id", "point_id", "coords",
                     F.col("first.file_name").alias("file_name"),
                     F.col("first.line_no").alias("line_no"))
            .withColumn("chunk_name", F.substring_index("file_name", "/", -1))
            .select(*PARSED_COLUMNS))


def quarantine_lines(chunk_files: DataFrame, chunk_lines: DataFrame,
                     point_sets: DataFrame) -> DataFrame:
    """Every line that did not become a point, with the first reason that applies."""
    parsed = _parsed(chunk_files, chunk_lines, point_sets)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    valid = parsed.where(F.col("reason").isNull())
    g = _point_groups(valid).select("set_id", "point_id", "coords", "first", "winner")
    dup = (valid.join(g, ["set_id", "point_id", "coords"])
           .withColumn("reason", F.when(~F.col("winner"), "superseded_id")
                       .when(F.struct("file_name", "line_no") != F.col("first"), "repeat"))
           .where(F.col("reason").isNotNull())
           .select("file_name", "line_no", "reason"))
    return bad.unionByName(dup)


def accepted_text_points(chunk_files: DataFrame, chunk_lines: DataFrame,
                         point_sets: DataFrame) -> DataFrame:
    """Accepted text points in the column layout of accepted Parquet points."""
    p = parse_chunk_lines(chunk_files, chunk_lines, point_sets)
    return p.select("set_id", "point_id", "chunk_name",
                    F.lit(None).cast("timestamp").alias("arrived_at"), "coords",
                    F.lit(None).cast("int").alias("truth")).select(*ACCEPTED_COLUMNS)


_PARSE_CTE = r"""
WITH l AS (
  SELECT c.file_name, c.line_no, c.line, f.set_id, s.dims
  FROM chunk_lines c LEFT JOIN chunk_files f USING (file_name)
  LEFT JOIN point_sets s ON s.set_id = f.set_id
), t AS (
  SELECT *, trim(line, ' ' || chr(13)) AS t FROM l
), f AS (
  SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS fields FROM t
), v AS (
  SELECT *, list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS vals FROM f
), p AS (
  SELECT *,
    CASE WHEN abs(vals[1]) < 9.2e18 THEN trunc(vals[1])::BIGINT END AS point_id,
    CASE
      WHEN dims IS NULL THEN 'unknown_set'
      WHEN t = '' THEN 'blank'
      WHEN len(fields) <> dims + 1 THEN 'wrong_field_count'
      WHEN len(list_filter(fields, lambda x: NOT (regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 OR regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)')))) > 0 THEN 'bad_number'
      WHEN len(list_filter(vals, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
    END AS reason0,
    vals[2:] AS coords,
    string_split(file_name, '/')[-1] AS chunk_name
  FROM v
), q AS (
  SELECT *, CASE WHEN reason0 IS NULL AND point_id IS NULL THEN 'bad_number' ELSE reason0 END AS reason FROM p
), g AS (
  SELECT set_id, point_id, coords, min({'f': file_name, 'l': line_no}) AS first, max({'f': file_name, 'l': line_no}) AS last
  FROM q WHERE reason IS NULL GROUP BY ALL
), gw AS (
  SELECT *, last = max(last) OVER (PARTITION BY set_id, point_id) AS winner FROM g
)
"""

# Reference SQL (DuckDB) for the parsed text points.
PARSE_CHUNK_LINES_SQL = _PARSE_CTE + """
SELECT set_id, point_id, string_split(first.f, '/')[-1] AS chunk_name,
       first.f AS file_name, first.l AS line_no, coords
FROM gw WHERE winner
"""

# Reference SQL (DuckDB) for the quarantined lines.
QUARANTINE_LINES_SQL = _PARSE_CTE + """
SELECT file_name, line_no, reason FROM q WHERE reason IS NOT NULL
UNION ALL
SELECT q.file_name, q.line_no,
       CASE WHEN NOT gw.winner THEN 'superseded_id' ELSE 'repeat' END AS reason
FROM q JOIN gw USING (set_id, point_id, coords)
WHERE q.reason IS NULL AND (NOT gw.winner OR {'f': q.file_name, 'l': q.line_no} <> gw.first)
"""
