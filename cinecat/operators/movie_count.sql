-- Number of distinct (snapshot, seq) records.
SELECT count(*)::BIGINT AS movies_count
FROM (SELECT DISTINCT snapshot, seq FROM movie_records) r
