-- Every ordered pair of different list positions within a record, counted per genre pair.
WITH r AS (SELECT DISTINCT snapshot, seq, list_filter(genres, lambda v: v IS NOT NULL) AS items FROM movie_records),
pos AS (SELECT snapshot, seq, unnest(items) AS genre, generate_subscripts(items, 1) AS i FROM r),
cells AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, count(*)::BIGINT AS n
  FROM pos a JOIN pos b ON a.snapshot = b.snapshot AND a.seq = b.seq AND a.i <> b.i
  GROUP BY 1, 2
)
SELECT genre_a, genre_b, n FROM cells
