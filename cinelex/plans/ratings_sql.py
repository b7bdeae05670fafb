"""Reference SQL (DuckDB dialect) stating what the ratings jobs return.

Each constant is an independent formulation of one job over views named
``viewers``, ``films`` and ``film_ratings``; the tests run it in DuckDB and
compare the rows with the Spark job.
"""

_MATCHED = """
WITH v AS (SELECT DISTINCT ON (user_id) user_id, gender, age, occupation FROM viewers),
m AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, f.title, f.genres, v.gender, v.age, v.occupation
  FROM film_ratings r JOIN films f ON f.movie_id = r.movie_id JOIN v ON v.user_id = r.user_id
  WHERE r.rating BETWEEN 1 AND 5)
"""

_GENRE_NAMES = """
std(name) AS (VALUES ('Action'), ('Adventure'), ('Animation'), ('Children''s'), ('Comedy'),
  ('Crime'), ('Documentary'), ('Drama'), ('Fantasy'), ('Film-Noir'), ('Horror'), ('Musical'),
  ('Mystery'), ('Romance'), ('Sci-Fi'), ('Thriller'), ('War'), ('Western')),
mg AS (
  SELECT DISTINCT f.movie_id, s.name AS genre
  FROM films f, unnest(string_split(coalesce(f.genres, ''), '|')) AS t(piece), std s
  WHERE lower(trim(t.piece)) = lower(s.name))
"""

_FAVOURITE = _MATCHED + "," + _GENRE_NAMES + """,
ug AS (SELECT m.user_id, m.occupation, mg.genre, count(*) AS n FROM m JOIN mg ON mg.movie_id = m.movie_id
       GROUP BY ALL),
fav AS (SELECT user_id, occupation, genre, n FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rk FROM ug) WHERE rk = 1)
"""


def _top(group_expr: str, group_name: str, where: str = "TRUE", min_ratings: int = 1) -> str:
    return _MATCHED + f"""
, a AS (SELECT {group_expr} AS {group_name}, title, avg(rating) AS avg_rating, count(*)::BIGINT AS n_ratings
        FROM m WHERE {where} GROUP BY ALL HAVING count(*) >= {min_ratings})
SELECT {group_name}, rk::INTEGER AS rank, title, avg_rating, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY {group_name} ORDER BY avg_rating DESC, n_ratings DESC, title) AS rk
  FROM a) WHERE rk <= 10
"""


AVG_RATING_BY_AGE_AND_TITLE = _MATCHED + """
SELECT age, title, avg(rating) AS avg_rating, count(*)::BIGINT AS n_ratings FROM m GROUP BY age, title
"""

TOP_TITLES_BY_AGE = _top("age", "age")
TOP_TITLES_BY_AGE_RATED_20_TIMES = _top("age", "age", min_ratings=20)
TOP_TITLES_BY_OCCUPATION = _top("occupation", "occupation", "occupation IS NOT NULL")
TOP_TITLES_BY_GENDER = _top("upper(trim(gender))", "gender", "upper(trim(gender)) IN ('M', 'F')")

TOP_TITLES_BY_GENRE = "WITH " + _GENRE_NAMES.strip() + """,
r AS (SELECT r.rating, f.title, mg.genre FROM film_ratings r JOIN films f ON f.movie_id = r.movie_id
      JOIN mg ON mg.movie_id = r.movie_id WHERE r.rating BETWEEN 1 AND 5),
a AS (SELECT genre, title, avg(rating) AS avg_rating, count(*)::BIGINT AS n_ratings FROM r GROUP BY ALL)
SELECT genre, rk::INTEGER AS rank, title, avg_rating, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, title) AS rk
  FROM a) WHERE rk <= 10
"""

EMPLOYED_ADULT_VIEW_COUNT = _MATCHED + """
SELECT count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS users FROM m
WHERE age <> 1 AND occupation IS NOT NULL AND occupation NOT IN (0, 9, 10, 13, 19)
"""

EMPLOYED_ADULT_PROFILES = _MATCHED + """
SELECT user_id, age, occupation, count(*)::BIGINT AS n_ratings FROM m
WHERE age <> 1 AND occupation IS NOT NULL AND occupation NOT IN (0, 9, 10, 13, 19)
GROUP BY user_id, age, occupation
"""

RATINGS_WITH_FILMS = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, f.title, f.genres
FROM film_ratings r JOIN films f ON f.movie_id = r.movie_id
"""

MATCHED_RATING_ROWS = _MATCHED + """
SELECT user_id, gender, age, occupation, title, rating, genres FROM m
"""

STANDARD_GENRES_PER_FILM = "WITH " + _GENRE_NAMES.strip() + "\nSELECT movie_id, genre FROM mg"

FAVOURITE_GENRE_PER_USER = _FAVOURITE + "SELECT user_id, genre, n::BIGINT AS n FROM fav"

GENRE_AVG_RATING_BY_AGE = _MATCHED + "," + _GENRE_NAMES + """
SELECT m.age, mg.genre, avg(m.rating) AS avg_rating, count(*)::BIGINT AS n_ratings,
       count(DISTINCT m.user_id)::BIGINT AS n_users
FROM m JOIN mg ON mg.movie_id = m.movie_id GROUP BY ALL
"""

FAVOURITE_GENRE_SHARE_BY_OCCUPATION = _FAVOURITE + """
, c AS (SELECT occupation, genre, count(*)::BIGINT AS users FROM fav WHERE occupation IS NOT NULL GROUP BY ALL)
SELECT occupation, genre, users, users / sum(users) OVER (PARTITION BY occupation) AS share FROM c
"""

INDICATOR_PAIRS_PROGRAMMER_FANTASY = _FAVOURITE + """
SELECT user_id, occupation = 12 AS x, genre = 'Fantasy' AS y FROM fav WHERE occupation IS NOT NULL
"""

_COUNTS_PROGRAMMER_FANTASY = _FAVOURITE + """
, p AS (SELECT (occupation = 12)::INT AS x, (genre = 'Fantasy')::INT AS y FROM fav WHERE occupation IS NOT NULL),
k AS (SELECT count(*)::DOUBLE AS n, coalesce(sum(x), 0)::DOUBLE AS a, coalesce(sum(y), 0)::DOUBLE AS b,
             coalesce(sum(x * y), 0)::DOUBLE AS c FROM p)
"""

PEARSON_PROGRAMMER_FANTASY = _COUNTS_PROGRAMMER_FANTASY + """
SELECT n::BIGINT AS n, a::BIGINT AS a, b::BIGINT AS b, c::BIGINT AS c,
  CASE WHEN a * (n - a) * b * (n - b) = 0 THEN NULL
       ELSE (n * c - a * b) / sqrt(a * (n - a) * b * (n - b)) END AS corr FROM k
"""

PEARSON_LEGACY_PROGRAMMER_FANTASY = _COUNTS_PROGRAMMER_FANTASY + """
SELECT n::BIGINT AS n, a::BIGINT AS a, b::BIGINT AS b, c::BIGINT AS c,
  CASE WHEN (a + (n - 2) * a * a) * (b + (n - 2) * b * b) = 0 THEN NULL
       ELSE (c + (n - 2) * a * b) / sqrt((a + (n - 2) * a * a) * (b + (n - 2) * b * b)) END AS value FROM k
"""


def _grid(occupations: str, genres: str, columns: str) -> str:
    return _FAVOURITE + f"""
, pop AS (SELECT occupation, genre FROM fav WHERE occupation IS NOT NULL),
o(occupation) AS (SELECT unnest({occupations})),
g(genre) AS (SELECT unnest({genres})),
cells AS (SELECT o.occupation, g.genre,
  (SELECT count(*) FROM pop)::DOUBLE AS n,
  (SELECT count(*) FROM pop WHERE pop.occupation = o.occupation)::DOUBLE AS a,
  (SELECT count(*) FROM pop WHERE pop.genre = g.genre)::DOUBLE AS b,
  (SELECT count(*) FROM pop WHERE pop.occupation = o.occupation AND pop.genre = g.genre)::DOUBLE AS c
  FROM o, g)
SELECT {columns},
  CASE WHEN a * (n - a) * b * (n - b) = 0 THEN NULL
       ELSE (n * c - a * b) / sqrt(a * (n - a) * b * (n - b)) END AS corr FROM cells
"""


_ALL_GENRES = ("['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', "
               "'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', "
               "'Thriller', 'War', 'Western']")
_FULL_COLUMNS = ("occupation::INTEGER AS occupation, genre, n::BIGINT AS n, a::BIGINT AS a, "
                 "b::BIGINT AS b, c::BIGINT AS c")

OCCUPATION_GENRE_CORRELATION_PROGRAMMER_FANTASY = _grid("[12]", "['Fantasy']", _FULL_COLUMNS)
OCCUPATION_GENRE_CORRELATION_GRID = _grid(
    "[2, 9, 10, 12, 15]", "['Children''s', 'Documentary', 'Film-Noir', 'Horror', 'Sci-Fi']",
    "occupation::INTEGER AS occupation, genre, n::BIGINT AS n")
OCCUPATION_GENRE_CORRELATION_FULL_GRID = _grid("range(0, 21)", _ALL_GENRES, _FULL_COLUMNS)

FILM_RATING_STATS = """
WITH r AS (SELECT * FROM film_ratings WHERE rating BETWEEN 1 AND 5),
s AS (SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
             min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY movie_id)
SELECT f.movie_id, f.title, coalesce(s.n_ratings, 0)::BIGINT AS n_ratings,
       coalesce(s.n_users, 0)::BIGINT AS n_users, s.avg_rating, s.first_ts, s.last_ts
FROM films f LEFT JOIN s ON s.movie_id = f.movie_id
"""

RATER_STATS = """
SELECT user_id, count(*)::BIGINT AS n_ratings, count(DISTINCT movie_id)::BIGINT AS n_films,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
"""

TITLES_UNDER_SEVERAL_IDS = """
SELECT title, count(DISTINCT movie_id)::BIGINT AS n_ids, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM films GROUP BY title HAVING count(*) >= 2
"""

LOST_RATING_ROWS_BY_REASON = """
WITH fl AS (
  SELECT r.*, f.movie_id IS NULL AS unknown_film, v.user_id IS NULL AS unknown_user
  FROM film_ratings r
  LEFT JOIN (SELECT DISTINCT movie_id FROM films) f ON f.movie_id = r.movie_id
  LEFT JOIN (SELECT DISTINCT user_id FROM viewers) v ON v.user_id = r.user_id),
rep AS (SELECT sum(c - 1) AS repeated FROM (
  SELECT count(*) AS c FROM film_ratings GROUP BY user_id, movie_id, rating, ts))
SELECT * FROM (VALUES
  ('null_rating', (SELECT count(*) FROM fl WHERE rating IS NULL)),
  ('bad_rating', (SELECT count(*) FROM fl WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5)),
  ('unknown_film', (SELECT count(*) FROM fl WHERE unknown_film)),
  ('unknown_user', (SELECT count(*) FROM fl WHERE unknown_user)),
  ('null_ts', (SELECT count(*) FROM fl WHERE ts IS NULL)),
  ('repeated', (SELECT coalesce(repeated, 0) FROM rep)),
  ('total', (SELECT count(*) FROM fl))) AS t(reason, n_rows)
"""

RATING_HISTOGRAM_BY_AGE = _MATCHED + """
, ages AS (SELECT DISTINCT age FROM m),
stars AS (SELECT unnest(range(1, 6))::INTEGER AS rating),
c AS (SELECT age, rating, count(*) AS n FROM m GROUP BY ALL),
t AS (SELECT age, count(*) AS total FROM m GROUP BY age)
SELECT ages.age, stars.rating, coalesce(c.n, 0)::BIGINT AS n_ratings, coalesce(c.n, 0) / t.total AS share
FROM ages CROSS JOIN stars LEFT JOIN c ON c.age = ages.age AND c.rating = stars.rating
JOIN t ON t.age = ages.age
"""

TOP_TITLES_BY_AGE_AS_TEXT = """
SELECT concat_ws(chr(9), age::VARCHAR, rank::VARCHAR, title, printf('%.4f', round(avg_rating, 4))) AS line
FROM (""" + TOP_TITLES_BY_AGE + ")"

RATING_ACTIVITY_BY_YEAR = """
SELECT year(to_timestamp(ts) AT TIME ZONE 'UTC')::INTEGER AS year, count(*)::BIGINT AS n_ratings,
       count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT movie_id)::BIGINT AS n_films,
       avg(rating) AS avg_rating
FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1
"""

USER_PROFILES = _MATCHED + """
SELECT user_id, gender, age, occupation,
       list(struct_pack(title := title, rating := rating, genres := genres)
            ORDER BY title, rating, genres NULLS FIRST) AS ratings,
       count(*)::BIGINT AS n_ratings
FROM m GROUP BY user_id, gender, age, occupation
"""

RATED_TITLES_BY_USER = """
SELECT r.user_id,
       list(struct_pack(title := f.title, rating := r.rating, genres := f.genres)
            ORDER BY f.title, r.rating, f.genres NULLS FIRST) AS ratings,
       count(*)::BIGINT AS n_ratings
FROM film_ratings r JOIN films f ON f.movie_id = r.movie_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY r.user_id
"""

SIGNATURE_TITLES_BY_OCCUPATION = _MATCHED + """
, p AS (SELECT DISTINCT user_id, occupation, title FROM m WHERE occupation IS NOT NULL),
n AS (SELECT count(DISTINCT user_id)::DOUBLE AS n FROM p),
g AS (SELECT occupation, count(DISTINCT user_id) AS n_group FROM p GROUP BY occupation),
t AS (SELECT title, count(*) AS n_viewers FROM p GROUP BY title),
b AS (SELECT occupation, title, count(*) AS n_both FROM p GROUP BY ALL),
c AS (SELECT *, (n * n_both - n_group::DOUBLE * n_viewers)
          / sqrt(nullif(n_group * (n - n_group) * n_viewers * (n - n_viewers), 0)) AS corr
      FROM b JOIN g USING (occupation) JOIN t USING (title), n)
SELECT occupation, rk::INTEGER AS rank, title, n_group, n_viewers, n_both, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY round(corr, 9) DESC, n_viewers DESC, title) AS rk
  FROM c WHERE corr > 0) WHERE rk <= 10
"""

MEAN_RATING_CUBE = _MATCHED + """
SELECT upper(trim(gender)) AS gender, age, occupation, grouping(upper(trim(gender))) = 1 AS all_genders,
       grouping(age) = 1 AS all_ages, grouping(occupation) = 1 AS all_occupations,
       count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users, avg(rating) AS avg_rating
FROM m GROUP BY CUBE (upper(trim(gender)), age, occupation)
"""

SITTINGS_PER_USER = """
WITH r AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM film_ratings
           WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL),
s AS (SELECT *, sum((coalesce(pause, 3601) > 3600)::INT) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM r)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS n_ratings,
       count(DISTINCT movie_id)::BIGINT AS n_films, avg(rating) AS avg_rating
FROM s GROUP BY user_id, sitting
"""

TITLES_WATCHED_BY_THE_SAME_USERS = _MATCHED + """,
w AS (SELECT DISTINCT user_id, title FROM m), t AS (SELECT title, count(*) AS n FROM w GROUP BY title),
n AS (SELECT count(DISTINCT user_id) AS users FROM w),
p AS (SELECT a.title, b.title AS also_watched, count(*)::BIGINT AS n_both
      FROM w a JOIN w b ON a.user_id = b.user_id AND a.title <> b.title
      GROUP BY ALL HAVING 20 * count(*) >= (SELECT users FROM n))
SELECT p.title, also_watched, t.n::BIGINT AS n_title, n_both, n_both / t.n AS confidence,
       n_both / t.n / (o.n / users) AS lift
FROM p JOIN t ON t.title = p.title JOIN t o ON o.title = also_watched, n
"""

TITLES_RISING_IN_EACH_WEEK = """
WITH r AS (SELECT date_trunc('week', make_timestamp(r.ts * 1000000))::DATE AS week, f.title, count(*)::BIGINT AS n
           FROM film_ratings r JOIN films f ON f.movie_id = r.movie_id
           WHERE r.rating BETWEEN 1 AND 5 AND r.ts IS NOT NULL GROUP BY ALL),
d AS (SELECT r.week, r.title, r.n, r.n - coalesce(b.n, 0) AS rise
      FROM r LEFT JOIN r b ON b.title = r.title AND b.week = r.week - 7)
SELECT week, rk::INTEGER AS rank, title, n AS n_ratings, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY rise DESC, n DESC, title) AS rk FROM d WHERE rise > 0)
WHERE rk <= 10
"""
