-- Title and rating of the first five records by (snapshot, seq), NULL shown as N/A.
SELECT rank, coalesce(title, 'N/A') AS title, coalesce(rating, 'N/A') AS rating FROM (
  SELECT *, row_number() OVER (ORDER BY snapshot, seq)::INTEGER AS rank
  FROM (SELECT DISTINCT snapshot, seq, title, rating FROM movie_records) r
) t WHERE rank <= 5
