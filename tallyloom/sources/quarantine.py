"""Quarantine invalid records with a reject reason instead of dropping them silently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.storage.scratch import checkpoint
from tallyloom.storage.tables import write_table

QUARANTINE_TABLE = "quarantine"
REJECTS_SCHEMA = "record_id bigint, reason string, raw_content binary"

_REJECT_COLUMNS = ("record_id", "reason", "raw_content")


@dataclass(frozen=True)
class Parsed:
    """Input records with their parsed columns and the reject columns from ``build_reject_columns``."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.records.filter(F.col("reason").isNull()).drop(*_REJECT_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return self.records.filter(F.col("reason").isNotNull()).select(*_REJECT_COLUMNS)

    def quarantine_in(self, folder: str) -> DataFrame:
        """Write the rejects to ``folder`` and return the accepted rows. This triggers a scan of the input."""
        write_quarantine(self.rejected, folder)
        return self.accepted

    def sifted(
        self, columns: Sequence[Column | str], where: Column | None = None
    ) -> "Parsed":
        """Checkpoint all rejects together with the accepted rows, filtered by ``where`` and projected to ``columns``.

        The input is then scanned only once, however often the accepted or rejected rows are used.
        """
        filtered = (
            self.records
            if where is None
            else self.records.filter(F.col("reason").isNotNull() | where)
        )
        return Parsed(checkpoint(filtered.select(*columns, *_REJECT_COLUMNS)))


def build_reject_columns(
    record_id: str, reason: Column | str, raw_content: Column
) -> list[Column]:
    """Build the columns that mark a record as rejected when ``reason`` is not null."""
    reason = F.lit(reason)
    values = (
        F.col(record_id),
        reason,
        F.when(reason.isNotNull(), raw_content.cast("binary")),
    )
    return [value.alias(name) for name, value in zip(_REJECT_COLUMNS, values)]


def rejects(
    records: DataFrame, record_id: str, reason: Column | str, raw_content: Column
) -> DataFrame:
    """Return the records with a non-null ``reason``, in the quarantine table schema."""
    return Parsed(
        records.select(build_reject_columns(record_id, reason, raw_content))
    ).rejected


def write_quarantine(rejected: DataFrame, folder: str) -> DataFrame:
    return write_table(rejected, folder, QUARANTINE_TABLE)
