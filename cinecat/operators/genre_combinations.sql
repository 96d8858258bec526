-- Whole sorted genre lists of two or more items, counted and ranked.
WITH r AS (SELECT DISTINCT snapshot, seq, list_filter(genres, lambda v: v IS NOT NULL) AS items FROM movie_records),
combos AS (
  SELECT array_to_string(list_sort(items), '+') AS combo, count(*)::BIGINT AS n,
         min(struct_pack(s := snapshot, q := seq)) AS first_seen
  FROM r WHERE len(items) >= 2 GROUP BY 1
)
SELECT combo, n, row_number() OVER (ORDER BY n DESC, first_seen)::INTEGER AS rank FROM combos
