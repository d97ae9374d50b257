"""Staging model definition and execution."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from marketmill.functions.documents import to_json_text
from marketmill.functions.times import stamp
from marketmill.providers import Provider
from marketmill.sources.tables import StoredTable
from marketmill.staging.parsing import Fault, Source


@dataclass(frozen=True)
class Model:
    """A staging model, defined once for use as a DataFrame, a view or a table.

    ``steps`` is pipe-syntax SQL applied to ``parent``, or to the parsed ``source`` if there is no
    parent. ``json_columns`` pass from parent to child as VARIANT and are serialized only in a
    model's own output, so chained models avoid reparsing. ``faults`` lists the validation failures
    for which the model rejects input. ``not_null`` and ``unique`` declare its data tests.
    """

    name: str
    source: Source
    steps: str
    faults: tuple[Fault, ...]
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ("uid",)
    json_columns: tuple[str, ...] = ()
    parent: Model | None = None

    @property
    def provider(self) -> Provider:
        return self.source.provider

    def build(
        self,
        raw_df: DataFrame,
        run_time: datetime | None = None,
        quarantine: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Build the model from a raw table.

        Invalid input is filtered out and written to the table at ``quarantine``, if given.
        With ``strict``, invalid input fails the job instead.
        """
        source = self.source.only(self.faults)
        if quarantine and not strict:
            StoredTable(raw_df.sparkSession, quarantine).replace(
                source.faulty_rows(raw_df)
            )
        return self.select(source.parse(raw_df, strict), run_time)

    def select(
        self, parsed_df: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Apply the model to already parsed documents."""
        escaped_sql = self.sql(run_time).replace("{", "{{").replace("}", "}}")
        return parsed_df.sparkSession.sql(
            "FROM {documents} " + escaped_sql, documents=parsed_df
        )

    def sql(self, run_time: datetime | None = None) -> str:
        """Return pipe SQL over parsed documents. ``_loaded_at`` is ``run_time`` or query time."""
        loaded_at = (
            f"TIMESTAMP '{stamp(run_time)}Z'" if run_time else "current_timestamp()"
        )
        assignments = ", ".join(
            f"{col} = {to_json_text(col)}" for col in self.json_columns
        )
        set_clause = f"|> SET {assignments}" if assignments else ""
        return f"{self._chain()} {set_clause} |> EXTEND {loaded_at} AS _loaded_at"

    def _chain(self) -> str:
        return (self.parent._chain() if self.parent else "") + self.steps
