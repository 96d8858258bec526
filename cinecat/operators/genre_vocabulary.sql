-- Distinct genre items of all records.
SELECT DISTINCT genre
FROM (SELECT unnest(genres) AS genre FROM (SELECT DISTINCT snapshot, seq, genres FROM movie_records) r) g
WHERE genre IS NOT NULL
