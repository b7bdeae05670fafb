"""cinelex: ratings and page-text analytics as Spark DataFrame jobs.

Two families of jobs live here:

* ratings analytics over users, films and star ratings (profiles, cohort
  counts, top lists per group, favourite genres, occupation/genre
  correlation), and
* page-text analytics over fetched HTML pages and word lists (paragraph and
  word extraction, small-word ratios, letter substitution, word distances and
  string k-means).

Every operator takes and returns DataFrames so that Catalyst plans the whole
job; Python runs only where Spark has no built-in for the work (character
reference decoding and the nearest-centre kernel of k-means).
"""

__all__ = ["session"]
