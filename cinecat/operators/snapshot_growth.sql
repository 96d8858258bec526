-- Per snapshot: distinct URLs, URLs in no earlier snapshot, running total of distinct URLs.
WITH s AS (
  SELECT DISTINCT snapshot, url,
         nullif(regexp_extract(snapshot, '_items_([0-9]{8}_[0-9]{6})\.json$', 1), '') AS t
  FROM movie_records
),
per AS (SELECT snapshot, t, count(*)::BIGINT AS distinct_urls FROM s GROUP BY snapshot, t),
first AS (
  SELECT url, min(struct_pack(t := t, s := snapshot)) AS k FROM s GROUP BY url
),
news AS (SELECT k.s AS snapshot, count(*)::BIGINT AS new_urls FROM first GROUP BY 1),
joined AS (
  SELECT p.snapshot, p.t AS snapshot_time, p.distinct_urls, coalesce(n.new_urls, 0)::BIGINT AS new_urls
  FROM per p LEFT JOIN news n USING (snapshot)
)
SELECT *, (sum(new_urls) OVER (ORDER BY snapshot_time ASC NULLS FIRST, snapshot
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total_urls
FROM joined
