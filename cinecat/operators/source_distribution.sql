-- Records per stored source, NULL counted as 'unknown'.
SELECT coalesce(source, 'unknown') AS source, count(*)::BIGINT AS n
FROM (SELECT DISTINCT snapshot, seq, source FROM movie_records) r
GROUP BY 1
