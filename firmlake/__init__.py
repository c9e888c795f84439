"""firmlake: a Spark-native warehouse builder for company registry data.

The library turns raw company documents, job postings, patents, court documents
and other crawled records into keyed warehouse tables: it shreds nested registry
JSON, links outside records to companies by name, merges duplicates, derives
ownership graphs and per-company statistics, cleans free text, and publishes
results by replace, insert-ignore, upsert or partition replacement.

Every operator is a DataFrame -> DataFrame function; jobs in ``firmlake.plans``
compose them over tables read from a folder of Parquet files.
"""

__all__ = ["session"]
