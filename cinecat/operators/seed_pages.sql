-- One row per feed and page number with its list URL.
SELECT feed, source, i::INTEGER AS page,
       replace(url_template, '{n}', CAST(first_value + (i - 1) * step AS VARCHAR)) AS url
FROM (SELECT *, unnest(range(1, pages + 1)) AS i FROM list_feeds) f
