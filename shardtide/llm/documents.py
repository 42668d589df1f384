"""Helpers for tokenising text, keying documents and joining results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The text fingerprint distinguishes documents with null or duplicate ids.
DOC_KEY_COLUMNS = ["id", "fingerprint"]
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def key_columns(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions, which are never null and sort documents by id."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("fingerprint"),
    ]


def restore_original_id(key_id: Column) -> Column:
    """Convert a key's `id` back to the input id, mapping the sentinel to null."""
    return F.when(key_id != _NULL_ID_SENTINEL, key_id)


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the input columns in a `row` struct to avoid name clashes."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def unpack_rows(keyed: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `pack_keyed_rows`, replacing or appending those in `results`."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in keyed.schema["row"].dataType.names
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return keyed.select(*columns.values())


def join_results(texts: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join text rows to narrow result rows on `DOC_KEY_COLUMNS`.

    Results grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return texts.join(results.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each document key in `keys`.

    Duplicate rows are combined before the shuffle, so a hot key does not overload one task.
    """
    return unpack_rows(
        join_results(
            pack_keyed_rows(docs).dropDuplicates(DOC_KEY_COLUMNS), keys, "left_semi"
        )
    )


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` texts. The sample may guide partitioning but must not affect results."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    return docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)


def shuffle_partitions(docs: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
