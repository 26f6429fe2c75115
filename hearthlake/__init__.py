"""hearthlake: a Spark-native lake and warehouse for collected property listings.

The package turns stored index pages and listing payloads into analysis-ready
tables: it extracts listing links, flattens JSON payloads, loads daily NDJSON
batches into a raw table whose schema grows, splits new listings into six
silver tables, builds the warehouse models (property base, price history,
room sizes, agent and location dimensions) and the average-price-per-postcode
mart, merges keyed change batches, checks data quality and runs reports.

Everything is expressed as DataFrame operations so that Catalyst plans and
Spark distributes the work.

Layout:
    functions/  Column -> Column expressions (text cleaning, parsing, keys)
    sources/    readers and writers: tables, NDJSON, HTML pages, lake folders
    operators/  general DataFrame -> DataFrame operators (reshape, latest row,
                history, merge, connected components, similarity, JSON)
    plans/      the listing jobs and reports built from the operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
