"""Small tables of documents with odd rows, made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, id string, key string, size string"

EN = "the cat sat on the mat and looked at the old dog that was in the garden with a red ball"
DE = "der hund lag auf der wiese und sah die alte katze an die in dem garten mit einem ball war"
#: ids out of order, nulls in every column, empty and blank texts, copies that differ in white space, a repeated row, a long text
ROWS = [
    (7, EN, "en", "b"), (3, EN.replace(" ", "\t \n"), "en", "a"), (9, EN, "en", None), (9, EN, "en", None),
    (12, DE, "de", "a"), (1, DE.upper(), None, "a"), (5, "", "en", "b"), (6, None, None, None), (8, " \n ", "de", "c"),
    (20, "Ünïcode  ſtraße 中文\x85x", "de", "c"), (None, "no id here", "en", "a"), (None, None, None, "b"), (30, "word " * 30_000, "en", "c"),
]


def documents(spark: SparkSession, rows: list[tuple] = ROWS) -> DataFrame:
    """The rows with further columns named like some that the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
