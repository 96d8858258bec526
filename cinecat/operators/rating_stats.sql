-- Count, mean, max and min of numeric ratings; no row when none. The mean divides the
-- exact decimal total, converted to a double once, by the count.
WITH v AS (SELECT CASE WHEN regexp_full_match(trim(rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS DOUBLE) END AS x, CASE WHEN regexp_full_match(trim(rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS DECIMAL(38,18)) END AS d
           FROM (SELECT DISTINCT snapshot, seq, rating FROM movie_records) r)
SELECT count(x)::BIGINT AS n, CASE WHEN count(d) = count(x) THEN CAST(CAST(sum(d) AS VARCHAR) AS DOUBLE) / count(x) ELSE avg(x) END AS mean, max(x) AS max, min(x) AS min FROM v HAVING count(x) > 0
