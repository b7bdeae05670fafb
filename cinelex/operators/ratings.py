"""Ratings analytics: matched ratings, profiles, top lists and per-group stats.

The working table is the flat join of valid ratings with their film and their
viewer ("matched ratings").  Everything downstream is an aggregate or a
ranking window over it; nothing is nested except the profile output itself.

Scale notes:
* ``films`` is a dimension table; the join lets Spark broadcast it when its
  measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
  back to a shuffle join otherwise, which hashes films and viewers rather than
  sort all ratings.  With adaptive execution on, the one film
  that holds a large share of all ratings is split across tasks.
* grouped counts of distinct values are written as two aggregations (first by
  the value, then by the group) so that each stage combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinelex.functions.genres import STANDARD_GENRES, genre_bits, has_genre, standard_genres
from cinelex.functions.numbering import numbered
from cinelex.session import prefer_hash_joins

# Occupation codes excluded from the employed-adult cohort: other, homemaker,
# K-12 student, retired, unemployed.
NOT_EMPLOYED_OCCUPATIONS = [0, 9, 10, 13, 19]
UNDER_18 = 1

PROFILE_STRUCT = "struct<title:string,rating:int,genres:string>"


def valid_ratings(film_ratings: DataFrame) -> DataFrame:
    """Rating rows with a whole-star rating from 1 to 5 (pushed to the scan)."""
    return film_ratings.where(F.col("rating").between(1, 5))


def one_row_per_viewer(viewers: DataFrame) -> DataFrame:
    """Viewers reduced to one row per user id (repeated rows are copies)."""
    return viewers.dropDuplicates(["user_id"])


def movie_ratings(films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Each rating row with its film's title and genres; unknown films vanish."""
    prefer_hash_joins(film_ratings.sparkSession)
    return (film_ratings.select("user_id", "movie_id", "rating", "ts")
            .join(films.select("movie_id", "title", "genres"), "movie_id", "inner")
            .select("user_id", "movie_id", "rating", "ts", "title", "genres"))


def rated_titles(films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Valid ratings joined to their film: user_id, movie_id, rating, ts, title, genres."""
    return movie_ratings(films, valid_ratings(film_ratings))


def matched_ratings(viewers: DataFrame, films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Valid ratings joined to their film and to one row of their viewer.

    ``genre_bits`` holds the film's genres as ``genre_bits`` reads them: once per
    film, and only in jobs that use them.
    """
    prefer_hash_joins(film_ratings.sparkSession)
    users = one_row_per_viewer(viewers).select("user_id", "gender", "age", "occupation")
    catalogue = films.select("movie_id", "title", "genres", genre_bits(F.col("genres")).alias("genre_bits"))
    return (valid_ratings(film_ratings).select("user_id", "movie_id", "rating", "ts")
            .join(catalogue, "movie_id").join(users, "user_id"))


def employed_adult(age: Column, occupation: Column) -> Column:
    """Predicate of the employed-adult cohort (odd codes qualify)."""
    return ((age != UNDER_18) & occupation.isNotNull()
            & ~occupation.isin(NOT_EMPLOYED_OCCUPATIONS))


def employed_adult_views(matched: DataFrame) -> DataFrame:
    """Rating rows and distinct users of employed adults; zeros when none qualify."""
    per_user = (matched.where(employed_adult(F.col("age"), F.col("occupation")))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_user.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("views"),
        F.count(F.lit(1)).cast("bigint").alias("users"))


def ratings_by_user(rated: DataFrame) -> DataFrame:
    """One bag of (title, rating, genres) per user, sorted by title, rating, genres."""
    bag = F.sort_array(F.collect_list(F.struct("title", "rating", "genres")))
    return (rated.groupBy("user_id").agg(bag.alias("ratings"))
            .withColumn("n_ratings", F.size("ratings").cast("bigint")))


def user_profiles(viewers: DataFrame, films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """One profile per user with matched ratings: user columns plus the sorted bag."""
    matched = matched_ratings(viewers, films, film_ratings)
    bag = F.sort_array(F.collect_list(F.struct("title", "rating", "genres")))
    return (matched.groupBy("user_id", "gender", "age", "occupation")
            .agg(bag.alias("ratings"))
            .withColumn("n_ratings", F.size("ratings").cast("bigint"))
            .select("user_id", "gender", "age", "occupation", "ratings", "n_ratings"))


def employed_adults(matched: DataFrame) -> DataFrame:
    """Employed adults with their number of matched ratings."""
    return (matched.where(employed_adult(F.col("age"), F.col("occupation")))
            .groupBy("user_id", "age", "occupation")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings")))


def unnest_ratings(matched: DataFrame) -> DataFrame:
    """One row per matched rating with the user's columns, as flattened profiles have."""
    return matched.select("user_id", "gender", "age", "occupation", "title", "rating", "genres")


def avg_rating_by_group(matched: DataFrame, group: str | Column, name: str | None = None) -> DataFrame:
    """Mean rating and row count per (group, title); titles pool their film ids."""
    gcol = F.col(group) if isinstance(group, str) else group
    gname = name or (group if isinstance(group, str) else "grp")
    return (matched.groupBy(gcol.alias(gname), "title")
            .agg(F.avg("rating").alias("avg_rating"),
                 F.count(F.lit(1)).cast("bigint").alias("n_ratings")))


def top_titles(averages: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The k best titles per group by mean, then count, then title; ranks 1..k.

    The ranking window is filtered on ``rank <= k``, which Spark executes as a
    per-partition group limit before the shuffle, so a huge group ships at most
    k rows from each task.
    """
    order = Window.partitionBy(group).orderBy(
        F.desc("avg_rating"), F.desc("n_ratings"), F.asc("title"))
    return (averages.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), "title",
                    "avg_rating", "n_ratings")
            .orderBy(group, "rank"))


def signature_titles(matched: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The k titles whose viewing correlates most with belonging to each group.

    Over all users with a group, the phi coefficient of "is in the group" with
    "rated the title"; only positive ones are ranked, compared to 9 decimals.
    Users count once however often they rated a title.
    """
    viewed = matched.where(F.col(group).isNotNull()).select("user_id", group, "title").distinct()
    groups = (viewed.select("user_id", group).distinct()
              .groupBy(group).agg(F.count(F.lit(1)).alias("n_group")))
    population = groups.agg(F.sum("n_group")).scalar().cast("double")
    both = (viewed.groupBy(group, "title").agg(F.count(F.lit(1)).alias("n_both"))
            .withColumn("n_viewers", F.sum("n_both").over(Window.partitionBy("title"))))
    counts = both.join(groups, group).withColumn("n", population)
    g, v, n = F.col("n_group"), F.col("n_viewers"), F.col("n")
    corr = F.try_divide(n * F.col("n_both") - g.cast("double") * v,
                        F.sqrt(g * (n - g) * v * (n - v)))
    order = Window.partitionBy(group).orderBy(
        F.desc(F.round("corr", 9)), F.desc("n_viewers"), F.asc("title"))
    return (counts.withColumn("corr", corr).where("corr > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), "title",
                    "n_group", "n_viewers", "n_both", "corr"))


def rating_cube(matched: DataFrame) -> DataFrame:
    """Ratings, users and mean rating by gender, age and occupation, with all subtotals.

    ``all_...`` is true where a row sums over that column, which is then null.
    Every user is one row before the eight groupings multiply the rows.
    """
    per_user = (matched.groupBy("user_id", F.upper(F.trim("gender")).alias("gender"), "age", "occupation")
                .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c")))
    return per_user.cube("gender", "age", "occupation").agg(
        *((F.grouping(name) == 1).alias(f"all_{name}s") for name in ("gender", "age", "occupation")),
        F.sum("c").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"), (F.sum("s") / F.sum("c")).alias("avg_rating")
    ).where("n_ratings > 0")


def rating_sessions(film_ratings: DataFrame, gap: int = 3600) -> DataFrame:
    """Each user's ratings in sittings: at most ``gap`` seconds lie between one rating and the next."""
    # Session windows end before the gap is over; half a second more takes in ratings exactly ``gap`` apart.
    sitting = F.session_window(F.timestamp_seconds("ts"), f"{gap} seconds 500 milliseconds")
    return (valid_ratings(film_ratings).where(F.col("ts").isNotNull()).groupBy("user_id", sitting)
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_ratings"),
                 F.size(F.collect_set("movie_id")).cast("long").alias("n_films"), F.avg("rating").alias("avg_rating"))
            .drop("session_window"))


def week_of(ts: Column) -> Column:
    """The Monday (UTC) of the week that holds epoch seconds."""
    day = F.floor(ts / 86400)
    # Day 0 was a Thursday.
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def rising_titles(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The k titles of each week whose ``n_ratings`` rose most over the week before.

    ``weekly`` holds (week, title, n_ratings); a title missing in a week has none.
    """
    before = weekly.select(F.date_add("week", 7).alias("week"), "title", F.col("n_ratings").alias("before"))
    rise = F.col("n_ratings") - F.coalesce("before", F.lit(0))
    order = Window.partitionBy("week").orderBy(F.desc("rise"), F.desc("n_ratings"), "title")
    return (weekly.join(before, ["week", "title"], "left").withColumn("rise", rise).where("rise > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("week", "rank", "title", "n_ratings", "rise"))


def watched_together(matched: DataFrame, least_share: float) -> DataFrame:
    """Ordered pairs of titles that at least ``least_share`` of all users have both watched.

    Only titles that enough users watched can be part of such a pair, so each
    user's other titles are dropped before any pair is made.
    """
    watched = matched.select("user_id", "title").distinct()
    users = watched.agg(F.count_distinct("user_id")).scalar()
    least = F.ceil(users * least_share - 1e-9)  # a share such as 0.05 is not exact
    popular = numbered(watched.groupBy("title").agg(F.count(F.lit(1)).alias("n_title")).where(F.col("n_title") >= least))
    bags = (watched.join(popular, "title").groupBy("user_id")
            .agg(F.sort_array(F.collect_list("number")).alias("numbers")))
    pairs = (bags.select(F.posexplode("numbers").alias("at", "one"), "numbers")
             .select("one", F.explode(F.expr("slice(numbers, at + 2, size(numbers))")).alias("other"))
             .groupBy("one", "other").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= least))
    both = pairs.union(pairs.select("other", "one", "n_both"))
    title, also = (popular.select(F.col("number").alias(key), F.col("title").alias(name), F.col("n_title").alias(count))
                   for key, name, count in (("one", "title", "n_title"), ("other", "also_watched", "n_also")))
    confidence = F.col("n_both") / F.col("n_title")
    return both.join(title, "one").join(also, "other").select(
        "title", "also_watched", "n_title", "n_both", confidence.alias("confidence"),
        (confidence / (F.col("n_also") / users)).alias("lift"))


def movie_genres(films: DataFrame) -> DataFrame:
    """One row per (movie_id, standard genre)."""
    return films.select("movie_id", F.explode(standard_genres(F.col("genres"))).alias("genre"))


def per_genre(rated: DataFrame, *keys: str) -> DataFrame:
    """Sum and count of the ratings per ``keys`` and standard genre of the film.

    Ratings are first summed by the film's genre text, so only those few rows
    are multiplied by their genres, and the films are not joined again.
    """
    by_text = rated.groupBy(*keys, "genres").agg(F.sum("rating").alias("s"),
                                                 F.count(F.lit(1)).alias("c"))
    split = by_text.select(*keys, F.explode(standard_genres(F.col("genres"))).alias("genre"), "s", "c")
    return split.groupBy(*keys, "genre").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))


def top_titles_by_genre(films: DataFrame, film_ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated titles within each standard genre."""
    sums = per_genre(rated_titles(films, film_ratings), "title")
    averages = sums.select("genre", "title", (F.col("s") / F.col("c")).alias("avg_rating"),
                           F.col("c").cast("bigint").alias("n_ratings"))
    return top_titles(averages, "genre", k)


def genre_counts(matched: DataFrame, *keys: str) -> DataFrame:
    """``counts`` per ``keys``: matched rating rows of each standard genre, in list order.

    All genres are counted side by side, so a rating stays one row and a user one group.
    """
    counts = [F.count_if(has_genre(F.col("genre_bits"), name)) for name in STANDARD_GENRES]
    return matched.groupBy(*keys).agg(F.array(*counts).alias("counts"))


def favourite_genre(matched: DataFrame, *keep: str) -> DataFrame:
    """Each user's most watched genre; ties go to the lowest name (the list is in byte order)."""
    most = F.array_max("counts")
    names = F.array(*map(F.lit, STANDARD_GENRES))
    return (genre_counts(matched, "user_id", *keep).where(most > 0)
            .select("user_id", *keep, F.element_at(names, F.array_position("counts", most).cast("int")).alias("genre"),
                    most.alias("n")))


def genre_avg_rating_by_age(matched: DataFrame) -> DataFrame:
    """Mean rating, rows and distinct users per (age, standard genre)."""
    per_user = matched.groupBy("age", "user_id").agg(*(
        F.sum(F.when(has_genre(F.col("genre_bits"), name), F.lit(1) if part == "c" else F.col("rating"))).alias(f"{part}{at}")
        for at, name in enumerate(STANDARD_GENRES) for part in ("s", "c")))
    per_age = per_user.groupBy("age").agg(F.array(*(
        F.struct(F.lit(name).alias("genre"), F.sum(f"s{at}").alias("s"), F.sum(f"c{at}").alias("c"), F.count(f"c{at}").alias("n_users"))
        for at, name in enumerate(STANDARD_GENRES))).alias("genres"))
    return per_age.select("age", F.inline("genres")).where("c > 0").select(
        "age", "genre", (F.col("s") / F.col("c")).alias("avg_rating"), F.col("c").alias("n_ratings"), "n_users")


def favourite_genre_share_by_occupation(favourites: DataFrame) -> DataFrame:
    """Share of each occupation's users whose favourite is each genre."""
    counts = (favourites.where(F.col("occupation").isNotNull())
              .groupBy("occupation", "genre").agg(F.count(F.lit(1)).cast("bigint").alias("users")))
    total = F.sum("users").over(Window.partitionBy("occupation"))
    return counts.withColumn("share", F.col("users") / total)


def rating_stats(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Count, distinct ``other`` ids, mean and first/last time per ``key``."""
    per_pair = ratings.groupBy(key, other).agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"),
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return per_pair.groupBy(key).agg(
        F.sum("c").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def movie_rating_stats(films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Per film of ``films``: valid ratings, raters, mean, first and last time."""
    stats = rating_stats(valid_ratings(film_ratings), "movie_id", "user_id")
    return (films.select("movie_id", "title").join(stats, "movie_id", "left")
            .select("movie_id", "title",
                    F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_users"),
                    "avg_rating", "first_ts", "last_ts"))


def user_rating_stats(film_ratings: DataFrame) -> DataFrame:
    """Per rater: valid ratings, distinct films, mean, first and last time."""
    stats = rating_stats(valid_ratings(film_ratings), "user_id", "movie_id")
    return stats.select("user_id", "n_ratings", F.col("n_distinct").alias("n_films"),
                        "avg_rating", "first_ts", "last_ts")


def duplicate_titles(films: DataFrame) -> DataFrame:
    """Titles held by two or more film rows, with their sorted ids."""
    return (films.groupBy("title")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_set("movie_id")).alias("movie_ids"))
            .where(F.col("rows") >= 2)
            .select("title", F.size("movie_ids").cast("bigint").alias("n_ids"), "movie_ids"))


QUALITY_REASONS = ["null_rating", "bad_rating", "unknown_film", "unknown_user",
                   "null_ts", "repeated", "total"]


def rating_quality_report(viewers: DataFrame, films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Rows the ratings jobs lose, by reason; every reason appears.

    Only the repeat count needs every distinct row; unknown films and users
    are counted from per-id row counts (combined map-side into one row per id)
    joined with the id lists, and the rest is one global aggregate.  The parts
    meet as scalar subqueries of that aggregate.
    """
    def zero_if_null(col: Column) -> Column:
        return F.coalesce(col, F.lit(0)).cast("bigint")

    def unknown(key: str, known: DataFrame) -> Column:
        per_id = film_ratings.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        lost = per_id.join(known.select(key).distinct(), key, "left_anti")
        return lost.agg(zero_if_null(F.sum("c"))).scalar()

    repeats = (film_ratings.groupBy("user_id", "movie_id", "rating", "ts")
               .agg(F.count(F.lit(1)).alias("c"))
               .agg(zero_if_null(F.sum(F.col("c") - 1))).scalar())
    counts = film_ratings.agg(
        zero_if_null(F.count(F.when(F.col("rating").isNull(), 1))).alias("null_rating"),
        zero_if_null(F.count(F.when(~F.col("rating").between(1, 5), 1))).alias("bad_rating"),
        zero_if_null(F.count(F.when(F.col("ts").isNull(), 1))).alias("null_ts"),
        F.count(F.lit(1)).cast("bigint").alias("total"))
    counts = counts.select("*", unknown("movie_id", films).alias("unknown_film"),
                           unknown("user_id", viewers).alias("unknown_user"),
                           repeats.alias("repeated"))
    pairs = ", ".join(f"'{r}', {r}" for r in QUALITY_REASONS)
    return counts.selectExpr(f"stack({len(QUALITY_REASONS)}, {pairs}) as (reason, n_rows)")


def rating_distribution_by_age(matched: DataFrame) -> DataFrame:
    """Histogram of stars 1..5 per stored age value, zeros included."""
    per_age = matched.groupBy("age").agg(
        F.array(*[F.count(F.when(F.col("rating") == r, 1)) for r in range(1, 6)]).alias("counts"),
        F.count(F.lit(1)).alias("total"))
    return per_age.select(
        "age", F.posexplode("counts").alias("i", "n"), "total").select(
        "age", (F.col("i") + 1).cast("int").alias("rating"),
        F.col("n").cast("bigint").alias("n_ratings"),
        (F.col("n") / F.col("total")).alias("share"))


def utc_year(ts: Column) -> Column:
    """Calendar year (UTC) of epoch seconds, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(ts / 86400).cast("int")))


def rating_activity_by_year(film_ratings: DataFrame) -> DataFrame:
    """Valid ratings, raters, films and mean rating per UTC calendar year (NULL year: no time)."""
    rated = valid_ratings(film_ratings).select(
        utc_year(F.col("ts")).alias("year"), "user_id", "movie_id", "rating")
    per_user = rated.groupBy("year", "user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    per_film = rated.groupBy("year", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    users = per_user.groupBy("year").agg(
        F.sum("c").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"))
    films = per_film.groupBy(F.col("year").alias("f_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_films"))
    # Both sides hold the same years, the NULL year (no time) included.
    joined = users.join(films, users["year"].eqNullSafe(films["f_year"]), "inner")
    return joined.select(F.col("year").cast("int").alias("year"), "n_ratings", "n_users", "n_films",
                         "avg_rating")
