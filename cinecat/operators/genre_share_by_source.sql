-- Genre occurrences per source and their share of the source's records.
WITH r AS (SELECT DISTINCT snapshot, seq, coalesce(source, 'unknown') AS source, genres FROM movie_records),
per_source AS (SELECT source, count(*)::BIGINT AS records FROM r GROUP BY source),
occ AS (SELECT source, unnest(genres) AS genre FROM r),
counts AS (SELECT source, genre, count(*)::BIGINT AS n FROM occ WHERE genre IS NOT NULL GROUP BY 1, 2)
SELECT c.source, c.genre, c.n, p.records, (c.n / p.records) * 100 AS pct
FROM counts c JOIN per_source p USING (source)
