"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.operators.joins import sized_broadcast
from ridegrid.sources.tables import read_table

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Ids (8 bytes each) that may be broadcast: 16 MB at most.
MAX_BROADCAST_IDS = 2_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def ascii_lower(column):
    """Lower-case A-Z only; every other letter stays as written."""
    # In pure ASCII texts the much faster lower() does the same.
    return (F.when(F.octet_length(column) == F.char_length(column), F.lower(column))
            .otherwise(F.translate(column, ASCII_UPPER, ASCII_UPPER.lower())))


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return), in UTF-8,
    with A-Z lower-cased on request. No words for null.

    ``bytes`` methods treat exactly these characters as space and letters.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows without an id stay.

    The ids are broadcast while they are few, so texts are not shuffled.
    """
    gone = ids.select("doc_id").checkpoint()
    return docs.join(sized_broadcast(gone, MAX_BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def match_rows(docs: DataFrame, keys: DataFrame, digest: Column, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the rows in ``keys``, two columns: an
    id, where null equals null, and a 64-bit ``digest`` of the text.

    Unlike an id alone, this tells rows apart whose ids repeat or are null.
    """
    keys = sized_broadcast(keys.toDF("key_id", "key_digest").checkpoint(), MAX_BROADCAST_IDS // 4)
    return docs.join(keys, F.col("doc_id").eqNullSafe(keys["key_id"]) & (digest == keys["key_digest"]), how)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` above the lowest ``n`` that at most ``most`` of them reach.

    ``n`` is compared in bands, each an eighth of a doubling wide, so no row is ranked or sorted.
    """
    band = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(band.alias("band")).count().toPandas().sort_values("band", ascending=False)
    held = sizes["band"][sizes["count"].cumsum() <= most]
    return counts.filter(band >= int(held.min())) if len(held) else counts.limit(0)
