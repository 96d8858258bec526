-- URLs only in the newest or only in the second-newest snapshot (by the time in the name).
WITH snaps AS (
  SELECT snapshot, row_number() OVER (
           ORDER BY nullif(regexp_extract(snapshot, '_items_([0-9]{8}_[0-9]{6})\.json$', 1), '') DESC NULLS LAST,
                    snapshot DESC) AS k
  FROM (SELECT DISTINCT snapshot FROM movie_records) s
),
two AS (SELECT * FROM snaps WHERE k <= 2),
urls AS (SELECT DISTINCT m.url, t.k FROM movie_records m JOIN two t USING (snapshot)),
per_url AS (SELECT url, bool_or(k = 1) AS in_new, bool_or(k = 2) AS in_old FROM urls GROUP BY url)
SELECT url, CASE WHEN in_new THEN 'added' ELSE 'removed' END AS change
FROM per_url
WHERE in_new <> in_old AND (SELECT count(*) FROM two) = 2
