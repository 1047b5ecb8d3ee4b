"""Keys and column names for the rows of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(doc_id: str, text: str) -> Column:
    """One hash for all rows that are equal in id and text; either may be null."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `docs` has it. Column names ignore case."""
    used = {column.lower() for column in docs.columns}
    while name.lower() in used:
        name += "_"
    return name
