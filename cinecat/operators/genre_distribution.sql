-- Genre occurrences, share of records, and rank by occurrences then first occurrence.
WITH r AS (SELECT DISTINCT snapshot, seq, genres FROM movie_records),
occ AS (
  SELECT snapshot, seq, unnest(genres) AS genre, generate_subscripts(genres, 1) AS pos FROM r
),
counts AS (
  SELECT genre, count(*)::BIGINT AS n, min(struct_pack(s := snapshot, q := seq, p := pos)) AS first_seen
  FROM occ WHERE genre IS NOT NULL GROUP BY genre
)
SELECT genre, n, (n / (SELECT count(*) FROM r)) * 100 AS pct,
       row_number() OVER (ORDER BY n DESC, first_seen)::INTEGER AS rank
FROM counts
