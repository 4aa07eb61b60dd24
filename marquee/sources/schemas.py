"""Schemas of the inputs as the jobs receive them."""

from __future__ import annotations

from pyspark.sql import types as T

# The film catalog CSV, in file order; every column is text as it sits in the file.
CATALOG_COLUMNS = [
    "movie_id",
    "title",
    "original_title",
    "original_language",
    "release_date",
    "budget",
    "revenue",
    "popularity",
    "runtime",
    "vote_average",
    "vote_count",
    "genres",
    "overview",
    "status",
    "adult",
]
CATALOG_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS]
)

# Catalog columns holding numbers as text, and the type each converts to.
CATALOG_NUMERIC = {
    "budget": "double",
    "revenue": "double",
    "popularity": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "int",
}

# Film records from multiline JSON.
DOCS_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("genre", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("cast", T.ArrayType(T.StringType())),
        T.StructField("extract", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("thumbnail", T.StringType()),
        T.StructField("thumbnail_width", T.LongType()),
        T.StructField("thumbnail_height", T.LongType()),
    ]
)

# The voyage manifest, in file order.
MANIFEST_COLUMNS = [
    "passenger_id",
    "survived",
    "pclass",
    "name",
    "sex",
    "age",
    "sib_sp",
    "parch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
]

# Rating events as delivered.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
