"""hirelens: job-posting search and indexing as Spark DataFrame jobs.

The package turns relational posting rows into search documents, indexes
Chinese and Latin company names into positional postings, answers single or
batched searches (filters, phrase match, BM25, date order, paging, exact
totals), serves autocomplete suggestions, and keeps the published tables
current from a change feed in batch or with Structured Streaming.
"""

__all__ = ["session"]
