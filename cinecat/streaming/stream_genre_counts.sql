-- Final state of the streamed genre counts: records per genre, a repeat once per record.
WITH r AS (SELECT DISTINCT snapshot, seq, genres FROM movie_records),
per_record AS (SELECT DISTINCT snapshot, seq, unnest(genres) AS genre FROM r)
SELECT genre, count(*)::BIGINT AS n FROM per_record WHERE genre IS NOT NULL GROUP BY genre
