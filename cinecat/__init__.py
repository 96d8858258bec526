"""Spark jobs for building and analysing movie catalogs from crawled film-site pages.

Subpackages:
    sources    readers and writers for tables, snapshot files and versioned outputs
    functions  column expressions and small per-row helpers (HTML selectors)
    operators  DataFrame -> DataFrame building blocks (cleaning, genres, ratings, links, ...)
    plans      runnable jobs that read a tables folder and return or write results
    streaming  Structured Streaming versions of the crawl and catalog jobs
"""
