-- Records listing each genre (once per record), ranked by n then genre.
WITH r AS (SELECT DISTINCT snapshot, seq, genres FROM movie_records),
per_record AS (SELECT DISTINCT snapshot, seq, unnest(genres) AS genre FROM r),
counts AS (SELECT genre, count(*)::BIGINT AS n FROM per_record WHERE genre IS NOT NULL GROUP BY genre)
SELECT genre, n, row_number() OVER (ORDER BY n DESC, genre)::INTEGER AS rank FROM counts
