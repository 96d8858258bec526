-- Per snapshot: records, distinct URLs, admitted and rated records, crawl-time range.
SELECT snapshot,
       count(*)::BIGINT AS records,
       count(DISTINCT url)::BIGINT AS distinct_urls,
       count(*) FILTER (WHERE coalesce(trim(title, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) NOT IN ('', '未知电影'), false))::BIGINT AS admitted,
       count(*) FILTER (WHERE regexp_full_match(trim(rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[0-9]+(\.[0-9]+)?'))::BIGINT AS rated,
       min(crawl_time) AS first_crawl,
       max(crawl_time) AS last_crawl
FROM (SELECT DISTINCT snapshot, seq, url, title, rating, crawl_time FROM movie_records) r
GROUP BY snapshot
