"""Word and fold conventions that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homemart.session import new_work_dir

# ASCII white space: words are the runs between these characters.
BLANKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII values take the faster built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def ascii_words(text: str | None) -> list[str]:
    """The words between ASCII blanks; other Unicode blanks belong to words."""
    if not text:
        return []
    if text.isascii() and not _has_separators(text):
        return text.split()
    return [word.decode("utf-8", "surrogatepass") for word in text.encode("utf-8", "surrogatepass").split()]


def _has_separators(text: str) -> bool:
    """Whether str.split would cut at control characters 0x1C-0x1F, which are not blanks here."""
    return any(mark in text for mark in "\x1c\x1d\x1e\x1f")


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``parts`` (a null id is fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, so later steps never recompute it."""
    path = new_work_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
