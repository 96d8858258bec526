-- Final page table of the streamed fetch log: one row per page_id, replays dropped.
SELECT DISTINCT page_id, url, fetched_at, status, html FROM fetched_pages
