"""Choose whole rows of a documents table by decisions made on narrow ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A document's identity: its id together with its text.  Both columns are never
# null, so a join on them keeps documents without an id or a text.
ROW_ID, ROW_HASH = "_row_id", "_row_hash"
KEYS = [ROW_ID, ROW_HASH]


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add the identity columns; rows equal in id and text share theirs."""
    return docs.withColumns({ROW_ID: F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                             ROW_HASH: F.xxhash64("doc_id", "text")})


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose keys are in ``kept``, each once, with their own columns."""
    return (with_row_keys(docs).join(kept.select(*KEYS), KEYS, "left_semi")
            .dropDuplicates(KEYS).select(*docs.columns))


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose keys are not in ``dropped``; repeated rows all stay."""
    return (with_row_keys(docs).join(dropped.select(*KEYS).distinct(), KEYS, "left_anti")
            .select(*docs.columns))
