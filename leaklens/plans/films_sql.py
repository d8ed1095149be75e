"""Reference SQL for the exact film jobs (DuckDB dialect, raw tables as views under their names)."""

PREPARED = """d AS (SELECT DISTINCT * FROM films),
complete AS (SELECT * FROM d WHERE year IS NOT NULL AND duration_min IS NOT NULL AND rating IS NOT NULL),
fence AS (SELECT quantile_cont(year, 0.25) AS y1, quantile_cont(year, 0.75) AS y3,
                 quantile_cont(duration_min, 0.25) AS d1, quantile_cont(duration_min, 0.75) AS d3 FROM complete),
kept AS (SELECT c.* FROM complete c, fence f
         WHERE c.year BETWEEN f.y1 - 1.5 * (f.y3 - f.y1) AND f.y3 + 1.5 * (f.y3 - f.y1)
           AND c.duration_min BETWEEN f.d1 - 1.5 * (f.d3 - f.d1) AND f.d3 + 1.5 * (f.d3 - f.d1)),
st AS (SELECT avg(year) AS my, stddev_samp(year) AS sy, avg(duration_min) AS md, stddev_samp(duration_min) AS sd FROM kept),
prepared AS (SELECT film_id, title, CAST(year AS DOUBLE) AS year, CAST(duration_min AS DOUBLE) AS duration_min,
  CAST(rating AS DOUBLE) AS rating, CASE WHEN sy > 0 THEN (year - my) / sy END AS z_year,
  CASE WHEN sd > 0 THEN (duration_min - md) / sd END AS z_duration FROM kept, st)"""

IQR_TRIM = f"WITH {PREPARED} SELECT * FROM prepared"


def _long(stages: dict[str, str], columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{s}' AS stage, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {t}"
                              for s, t in stages.items() for c in columns)


NUMERIC_SUMMARY = f"""WITH {PREPARED},
long AS ({_long({'raw': 'films', 'complete': 'complete', 'prepared': 'prepared'}, ['year', 'duration_min', 'rating'])})
SELECT stage, column_name, min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS p75, avg(value) AS mean, max(value) AS max,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS missing
FROM long GROUP BY stage, column_name"""

BOX_STATS = f"""WITH {PREPARED},
long AS ({_long({'complete': 'complete', 'prepared': 'prepared'}, ['year', 'duration_min'])}),
v AS (SELECT stage, column_name, value, row_number() OVER (PARTITION BY stage, column_name ORDER BY value) AS pos,
        count(*) OVER (PARTITION BY stage, column_name) AS n FROM long WHERE value IS NOT NULL),
h AS (SELECT *, CAST(ceil(n / 2.0) AS BIGINT) AS half FROM v),
s AS (SELECT stage, column_name, any_value(n) AS n,
  avg(value) FILTER (WHERE pos IN (floor((n + 1) / 2.0), ceil((n + 1) / 2.0))) AS median,
  avg(value) FILTER (WHERE pos IN (floor((half + 1) / 2.0), ceil((half + 1) / 2.0))) AS lower_hinge,
  avg(value) FILTER (WHERE pos IN (n - half + floor((half + 1) / 2.0), n - half + ceil((half + 1) / 2.0))) AS upper_hinge
  FROM h GROUP BY stage, column_name),
f AS (SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lf, upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS uf FROM s)
SELECT f.stage, f.column_name, CAST(f.n AS BIGINT) AS n, f.lower_hinge, f.median, f.upper_hinge,
  min(v.value) FILTER (WHERE v.value BETWEEN f.lf AND f.uf) AS whisker_lo,
  max(v.value) FILTER (WHERE v.value BETWEEN f.lf AND f.uf) AS whisker_hi,
  CAST(count(*) FILTER (WHERE NOT (v.value BETWEEN f.lf AND f.uf)) AS BIGINT) AS n_outliers
FROM f JOIN v USING (stage, column_name)
GROUP BY f.stage, f.column_name, f.n, f.lower_hinge, f.median, f.upper_hinge"""

PAIRWISE_DISTANCES = f"""WITH {PREPARED}
SELECT a.film_id AS film_id_a, b.film_id AS film_id_b,
  sqrt((a.z_year - b.z_year) ^ 2 + (a.z_duration - b.z_duration) ^ 2) AS distance
FROM prepared a JOIN prepared b ON a.film_id < b.film_id
WHERE sqrt((a.z_year - b.z_year) ^ 2 + (a.z_duration - b.z_duration) ^ 2) <= 0.1"""

COLD_START_FILM_PICKS = """WITH known AS (
  SELECT DISTINCT film_id, title, rating, votes, genre FROM films
  WHERE rating IS NOT NULL AND votes IS NOT NULL AND genre IS NOT NULL),
centre AS (SELECT avg(rating) AS c, median(votes) AS m FROM known),
rated AS (SELECT known.*, (votes * rating + m * c) / (votes + m) AS weighted_rating FROM known, centre),
listed AS (SELECT DISTINCT r.* EXCLUDE (genre), trim(g, ' ') AS genre
           FROM rated r, unnest(string_split(genre, ',')) t(g) WHERE trim(g, ' ') <> '')
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY weighted_rating DESC, film_id) AS INTEGER) AS pick,
  film_id, title, rating, votes, weighted_rating
FROM listed QUALIFY pick <= 10"""
