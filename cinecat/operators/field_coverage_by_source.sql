-- Per source and content field: records, records with the field present, and filled.
WITH r AS (SELECT DISTINCT snapshot, seq, coalesce(source, 'unknown') AS source, title, english_title, genres, release_date, year, rating, actors, directors, countries, duration, summary FROM movie_records),
f(field) AS (VALUES ('title'), ('english_title'), ('genres'), ('release_date'), ('year'), ('rating'), ('actors'), ('directors'), ('countries'), ('duration'), ('summary'))
SELECT r.source, f.field,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE CASE f.field
                  WHEN 'title' THEN r.title IS NOT NULL
                  WHEN 'english_title' THEN r.english_title IS NOT NULL
                  WHEN 'genres' THEN r.genres IS NOT NULL
                  WHEN 'release_date' THEN r.release_date IS NOT NULL
                  WHEN 'year' THEN r.year IS NOT NULL
                  WHEN 'rating' THEN r.rating IS NOT NULL
                  WHEN 'actors' THEN r.actors IS NOT NULL
                  WHEN 'directors' THEN r.directors IS NOT NULL
                  WHEN 'countries' THEN r.countries IS NOT NULL
                  WHEN 'duration' THEN r.duration IS NOT NULL
                  WHEN 'summary' THEN r.summary IS NOT NULL
             END)::BIGINT AS present,
       count(*) FILTER (WHERE CASE f.field
                  WHEN 'title' THEN coalesce(trim(r.title, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '', false)
                  WHEN 'english_title' THEN coalesce(trim(r.english_title, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '', false)
                  WHEN 'genres' THEN coalesce(len(list_filter(r.genres, lambda v: trim(v, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '')) > 0, false)
                  WHEN 'release_date' THEN coalesce(trim(r.release_date, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '', false)
                  WHEN 'year' THEN coalesce(trim(r.year, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '', false)
                  WHEN 'rating' THEN coalesce(trim(r.rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '', false)
                  WHEN 'actors' THEN coalesce(len(list_filter(r.actors, lambda v: trim(v, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '')) > 0, false)
                  WHEN 'directors' THEN coalesce(len(list_filter(r.directors, lambda v: trim(v, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '')) > 0, false)
                  WHEN 'countries' THEN coalesce(len(list_filter(r.countries, lambda v: trim(v, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '')) > 0, false)
                  WHEN 'duration' THEN coalesce(trim(r.duration, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '', false)
                  WHEN 'summary' THEN coalesce(trim(r.summary, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) <> '', false)
             END)::BIGINT AS filled
FROM r, f
GROUP BY r.source, f.field
