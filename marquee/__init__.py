"""marquee: batch and streaming analytics for a film catalog, film records, a voyage
manifest and rating events, written as composable Spark DataFrame jobs.

Layout:

- ``sources``   readers for the CSV, JSON and Parquet inputs, with declared schemas
- ``sinks``     CSV, text-report and append-only table writers
- ``functions`` column expressions: lenient number parsing, keyed draws, text length
- ``operators`` DataFrame -> DataFrame building blocks: filters, profiles, joins,
                correlation, top-k, sampling, the random-forest model
- ``plans``     the named queries and end-to-end jobs built from the operators
- ``streaming`` Structured Streaming jobs over rating deliveries
"""

__version__ = "0.1.0"
