"""Parsers for the ``::``-separated users, movies and ratings files.

Lines arrive as a table ``(line_id, file_name, line)``.  Parsing is pure
column expressions: a malformed line becomes a flagged row instead of failing
the job, so one bad byte in a 100 TB drop does not stop the load.

Rules shared by all three files: drop one leading byte-order mark and one
trailing carriage return, then split on the two-character separator ``::``.
Numbers are accepted only as non-empty ASCII digit strings that fit the type;
nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, IntegerType, StringType, StructField, StructType

from cinelex.functions.genres import AGE_BANDS

USERS_FILE = "users.dat"
MOVIES_FILE = "movies.dat"
RATINGS_FILE = "ratings.dat"

FIELD_COUNT = {USERS_FILE: 5, MOVIES_FILE: 3, RATINGS_FILE: 4}

USERS_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("gender", StringType()),
    StructField("age", IntegerType()), StructField("occupation", IntegerType()),
    StructField("zip", StringType())])
MOVIES_SCHEMA = StructType([
    StructField("movie_id", LongType()), StructField("title", StringType()),
    StructField("genres", StringType())])
RATINGS_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("movie_id", LongType()),
    StructField("rating", IntegerType()), StructField("ts", LongType())])

SCHEMAS = {USERS_FILE: USERS_SCHEMA, MOVIES_FILE: MOVIES_SCHEMA, RATINGS_FILE: RATINGS_SCHEMA}

_DIGITS = r"^[0-9]+\z"
# White space at either end of a line (after the mark and carriage return go).
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x{1c}-\x{1f}]|[\s\p{Z}\x{1c}-\x{1f}]\z"


def strip_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    body = F.regexp_replace(line, r"\A\x{FEFF}", "")
    return F.regexp_replace(body, r"\r\z", "")


def fields(line: Column) -> Column:
    """The ``::``-separated fields of a stripped line."""
    return F.split(strip_line(line), "::", -1)


def parse_digits(value: Column, type_name: str) -> Column:
    """An ASCII digit string parsed as ``type_name``; NULL if not digits or too big."""
    return F.when(value.rlike(_DIGITS), value.try_cast(type_name))


def _field(arr: Column, i: int) -> Column:
    return F.get(arr, i)


def scan_ratings(lines: DataFrame) -> DataFrame:
    """Typed rating rows of the ``ratings.dat`` lines, malformed ones flagged."""
    parts = fields(F.col("line"))
    typed = lines.where(F.col("file_name") == RATINGS_FILE).select(
        "line_id",
        F.size(parts).alias("nf"),
        parse_digits(_field(parts, 0), "bigint").alias("user_id"),
        parse_digits(_field(parts, 1), "bigint").alias("movie_id"),
        parse_digits(_field(parts, 2), "int").alias("rating"),
        parse_digits(_field(parts, 3), "bigint").alias("ts"))
    bad = ((F.col("nf") != 4) | F.col("user_id").isNull() | F.col("movie_id").isNull()
           | F.col("rating").isNull() | F.col("ts").isNull())
    return typed.select("line_id", "user_id", "movie_id", "rating", "ts", bad.alias("malformed"))


def scan_movies(lines: DataFrame) -> DataFrame:
    """Typed film rows of the ``movies.dat`` lines; titles are kept as written."""
    parts = fields(F.col("line"))
    typed = lines.where(F.col("file_name") == MOVIES_FILE).select(
        "line_id", F.size(parts).alias("nf"),
        parse_digits(_field(parts, 0), "bigint").alias("movie_id"),
        _field(parts, 1).alias("title"), _field(parts, 2).alias("genres"))
    bad = ((F.col("nf") != 3) | F.col("movie_id").isNull()
           | F.coalesce(F.col("title") == "", F.lit(True)))
    return typed.select("line_id", "movie_id", "title", "genres", bad.alias("malformed"))


def scan_users(lines: DataFrame) -> DataFrame:
    """Typed user rows of the ``users.dat`` lines; zip stays text."""
    parts = fields(F.col("line"))
    typed = lines.where(F.col("file_name") == USERS_FILE).select(
        "line_id", F.size(parts).alias("nf"),
        parse_digits(_field(parts, 0), "bigint").alias("user_id"),
        _field(parts, 1).alias("gender"),
        parse_digits(_field(parts, 2), "int").alias("age"),
        parse_digits(_field(parts, 3), "int").alias("occupation"),
        _field(parts, 4).alias("zip"))
    bad = ((F.col("nf") != 5) | F.col("user_id").isNull() | F.col("age").isNull()
           | F.col("occupation").isNull())
    return typed.select("line_id", "user_id", "gender", "age", "occupation", "zip",
                        bad.alias("malformed"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and a ``valid`` flag under the strict rules.

    Output columns: line_id, file_name, line, valid, then the typed columns of
    all three files (NULL for the other files' columns).  Strict rules: exact
    field count, ids and numbers are ASCII digits fitting 64 bits, gender M or
    F, a known age band, occupation 0 to 20, rating 1 to 5, a non-empty title,
    and no white space at either end of the line.
    """
    f = fields(F.col("line"))
    nf = F.size(f)
    name = F.col("file_name")

    def big(i: int) -> Column:
        return parse_digits(_field(f, i), "bigint")

    is_users, is_movies, is_ratings = (name == USERS_FILE), (name == MOVIES_FILE), (name == RATINGS_FILE)
    u_ok = ((nf == 5) & big(0).isNotNull() & _field(f, 1).isin("M", "F")
            & big(2).isin(AGE_BANDS) & big(3).between(0, 20))
    m_ok = (nf == 3) & big(0).isNotNull() & (F.length(_field(f, 1)) > 0)
    r_ok = ((nf == 4) & big(0).isNotNull() & big(1).isNotNull() & big(2).between(1, 5)
            & big(3).isNotNull())
    shape_ok = ~strip_line(F.col("line")).rlike(_EDGE_SPACE)
    valid = (F.when(is_users, u_ok).when(is_movies, m_ok).when(is_ratings, r_ok)
             .otherwise(F.lit(False)) & shape_ok)
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        "line_id", "file_name", "line", valid.alias("valid"),
        F.when(is_users | is_ratings, big(0)).alias("user_id"),
        F.when(is_users, _field(f, 1)).alias("gender"),
        F.when(is_users, big(2).try_cast("int")).alias("age"),
        F.when(is_users, big(3).try_cast("int")).alias("occupation"),
        F.when(is_users, _field(f, 4)).alias("zip"),
        F.when(is_movies, big(0)).when(is_ratings, big(1)).alias("movie_id"),
        F.when(is_movies, _field(f, 1)).alias("title"),
        F.when(is_movies, _field(f, 2)).alias("genres"),
        F.when(is_ratings, big(2).try_cast("int")).alias("rating"),
        F.when(is_ratings, big(3)).alias("ts"))


def typed_rows(validated: DataFrame, file_name: str) -> DataFrame:
    """The valid lines of one file as rows of that file's explicit schema."""
    schema = SCHEMAS[file_name]
    return (validated.where((F.col("file_name") == file_name) & F.col("valid"))
            .select(*[F.col(fld.name).cast(fld.dataType).alias(fld.name) for fld in schema.fields]))


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Invalid lines exactly as they arrived."""
    return validated.where(~F.col("valid")).select("line_id", "file_name", "line")


def line_counts(validated: DataFrame) -> DataFrame:
    """Valid and invalid line counts per file."""
    return validated.groupBy("file_name").agg(
        F.count(F.when(F.col("valid"), 1)).cast("bigint").alias("valid_lines"),
        F.count(F.when(~F.col("valid"), 1)).cast("bigint").alias("invalid_lines"))
