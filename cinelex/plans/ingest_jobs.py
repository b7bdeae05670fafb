"""Raw ``.dat`` line jobs: per-file scans and the validating ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelex.operators import ratings as R
from cinelex.session import run_folder
from cinelex.sources import dat_files as D
from cinelex.sources import sinks, tables as T
from cinelex.sources.text_files import read_dat_files


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.scan_ratings(T.dat_lines(spark, data_dir))


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.scan_movies(T.dat_lines(spark, data_dir))


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.scan_users(T.dat_lines(spark, data_dir))


def write_ingest(validated: DataFrame, out_dir: str, suffix: str = "", mode: str = "overwrite") -> None:
    """Write typed tables, quarantine and the per-line verdicts of validated lines.

    ``suffix`` (for example ``/batch=7``) places one micro-batch's rows in its
    own folder, so replaying that batch rewrites the same folder.
    """
    sinks.write_table(D.typed_rows(validated, D.USERS_FILE), f"{out_dir}/users{suffix}", mode)
    sinks.write_table(D.typed_rows(validated, D.MOVIES_FILE), f"{out_dir}/movies{suffix}", mode)
    sinks.write_table(D.typed_rows(validated, D.RATINGS_FILE), f"{out_dir}/ratings{suffix}", mode)
    sinks.write_table(D.quarantine_rows(validated), f"{out_dir}/quarantine{suffix}", mode)
    sinks.write_table(validated.select("line_id", "file_name", "valid"), f"{out_dir}/verdicts{suffix}", mode)


def ingest_dat_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every line, write typed tables and the quarantine, report counts.

    Lines are validated once into a staging table; the typed tables, the
    quarantine and the report are cut from it, so the raw text is parsed a
    single time however many outputs follow.
    """
    out_dir = out_dir or run_folder(spark, "ingest_dat_files")
    staging = f"{out_dir}/_validated"
    sinks.write_table(D.validate_lines(T.dat_lines(spark, data_dir)), staging)
    validated = sinks.read_table(spark, staging)
    write_ingest(validated, out_dir)
    sinks.write_table(D.line_counts(validated), f"{out_dir}/report")
    return sinks.read_table(spark, f"{out_dir}/verdicts")


def profiles_from_dat_files(spark: SparkSession, folder: str, out_dir: str | None = None,
                            encoding: str = "UTF-8") -> DataFrame:
    """Write user profiles built from the raw users, movies and ratings files of ``folder``.

    Invalid lines go to a quarantine table unchanged.  Nothing is deduplicated:
    a repeated rating counts again, a repeated film id repeats its ratings and
    a repeated user id gives a further profile row.
    """
    out_dir = out_dir or run_folder(spark, "profiles_from_dat_files")
    sinks.write_table(D.validate_lines(read_dat_files(spark, folder, encoding)), f"{out_dir}/_validated")
    validated = sinks.read_table(spark, f"{out_dir}/_validated")
    sinks.write_table(D.quarantine_rows(validated), f"{out_dir}/quarantine")
    users, films, ratings = (D.typed_rows(validated, name)
                             for name in (D.USERS_FILE, D.MOVIES_FILE, D.RATINGS_FILE))
    bags = R.ratings_by_user(R.rated_titles(films, ratings))
    profiles = users.join(bags, "user_id").select(
        "user_id", "gender", "age", "occupation", "ratings", "n_ratings")
    sinks.write_table(profiles, f"{out_dir}/profiles")
    return sinks.read_table(spark, f"{out_dir}/profiles")
