"""Parse and validate raw rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from marketmill.functions.documents import (
    exceeds_parser_limits,
    evaluate_once,
    parse_json,
)
from marketmill.functions.keys import content_key, raw_text_key
from marketmill.providers import Provider
from marketmill.session import configure


@dataclass(frozen=True)
class Fault:
    """A validation failure, defined as a SQL predicate over ``raw_value`` and ``document``.

    ``positions`` gives the indices of invalid array elements if the rest of the document is usable.
    """

    reason: str
    condition: str
    positions: str = "CAST(NULL AS array<int>)"


NULL_VALUE = Fault("null_value", "raw_value IS NULL")
INVALID_JSON = Fault("invalid_json", "raw_value IS NOT NULL AND document IS NULL")
PARSER_LIMIT = "parser_limit"

PARSED_ROWS = "|> WHERE is_parsed"
FAULTY_ROWS = "|> WHERE fault IS NOT NULL |> SELECT fault.*, faulty_row.*"

HAS_CANONICAL_TEXT = "_canonical IS NOT NULL"

_IS_PARSED = f"({HAS_CANONICAL_TEXT} OR NOT ({INVALID_JSON.condition}))"


def wrong_shape(condition: str) -> Fault:
    """Build a fault for valid JSON with another type where an array or object is expected."""
    return Fault("wrong_shape", f"document IS NOT NULL AND {condition}")


def unreadable_field(condition: str) -> Fault:
    """Build a fault for a field that cannot be parsed as its expected type."""
    return Fault("unreadable_field", condition)


def unreadable_elements(array: str, condition: str) -> Fault:
    """Build a fault for unparseable ``array`` elements; ``condition`` tests one ``element``."""
    indices = (
        f"transform({array}, (element, position) -> IF({condition}, position, NULL))"
    )
    return Fault(
        "unreadable_field",
        f"exists({array}, element -> {condition})",
        f"array_compact({indices})",
    )


def with_document(raw_df: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into a new ``document`` column, which is null unless it is valid JSON."""
    configure(raw_df.sparkSession)
    return raw_df.selectExpr(
        "*", f"{evaluate_once(parse_json('raw_value'))} AS document"
    )


@dataclass(frozen=True)
class Source:
    """Parsing and validation rules for a provider's raw table.

    ``faults`` lists the failures that would break a model or blank its output, most basic first.
    ``suspect`` is a cheap prefilter on the raw text: rows that don't match it have no fault.
    ``content`` is the select expression that the models are built from. ``canonical`` is an
    optional fast path that derives canonical JSON directly from the text of valid, standard-format
    rows; these rows match ``HAS_CANONICAL_TEXT`` and have a null ``document``.
    """

    provider: Provider
    faults: tuple[Fault, ...]
    suspect: str = "true"
    content: str = "document"
    canonical: str = "CAST(NULL AS string)"

    def only(self, faults: Collection[Fault]) -> Source:
        """Return a copy of this source that checks only the given subset of its faults."""
        return replace(
            self, faults=tuple(fault for fault in self.faults if fault in faults)
        )

    def parse(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Parse raw rows, keeping nulls and valid JSON. With ``strict``, any fault fails the job.

        ``uid`` hashes a row's content and ``raw_uid`` hashes its exact text.
        """
        return (
            self._documents(raw_df, strict)
            .filter(_IS_PARSED)
            .selectExpr(*self._parsed_columns())
        )

    def examine(
        self, raw_df: DataFrame, fatal_faults: Collection[Fault] = ()
    ) -> DataFrame:
        """Compute ``parse`` and ``faulty_rows`` in one pass, failing the job on ``fatal_faults``.

        Use the ``PARSED_ROWS`` and ``FAULTY_ROWS`` steps to split the result.
        """
        first_fault = self._by_first_fault(
            lambda fault: f"struct({_reason(fault)} AS reason, {fault.positions} AS positions)"
        )
        raw_columns = ", ".join(raw_df.columns)
        return (
            self.only(fatal_faults)
            ._documents(raw_df, strict=bool(fatal_faults))
            .selectExpr(
                "*",
                f"{evaluate_once(f'IF({self._suspect()}, {first_fault}, NULL)')} AS fault",
            )
            .selectExpr(
                *self._parsed_columns(),
                f"{_IS_PARSED} AS is_parsed",
                "fault",
                f"IF(fault IS NULL, NULL, struct({raw_columns})) AS faulty_row",
            )
        )

    def faulty_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return invalid raw rows unchanged, with the reason and positions of their first fault."""
        positions = self._by_first_fault(lambda fault: fault.positions)
        return (
            with_document(raw_df.filter(self.suspect))
            .selectExpr(
                "*", f"{evaluate_once(self._by_first_fault(_reason))} AS reason"
            )
            .filter("reason IS NOT NULL")
            .selectExpr("reason", f"{positions} AS positions", *raw_df.columns)
        )

    def _documents(self, raw_df: DataFrame, strict: bool) -> DataFrame:
        configure(raw_df.sparkSession)
        document = evaluate_once(
            f"IF({HAS_CANONICAL_TEXT}, NULL, {parse_json('raw_value')})"
        )
        df = raw_df.selectExpr("*", f"{evaluate_once(self.canonical)} AS _canonical")
        df = df.selectExpr("*", f"{document} AS document")
        if not strict:
            return df
        validated = self._by_first_fault(self._error, otherwise="document")
        validated = evaluate_once(f"IF({self._suspect()}, {validated}, document)")
        return df.selectExpr(*raw_df.columns, "_canonical", f"{validated} AS document")

    def _suspect(self) -> str:
        return f"(NOT ({HAS_CANONICAL_TEXT}) AND {self.suspect})"

    def _parsed_columns(self) -> list[str]:
        return [
            f"{content_key(self.provider, 'document', known_text='_canonical')} AS uid",
            f"{raw_text_key(self.provider)} AS raw_uid",
            *self.provider.key_columns,
            self.content,
        ]

    def _error(self, fault: Fault) -> str:
        location = (
            f"' in {self.provider.raw_table}, raw_uid ', {raw_text_key(self.provider)}"
        )
        return f"raise_error(concat({_reason(fault)}, {location}))"

    def _by_first_fault(
        self, build_expr: Callable[[Fault], str], otherwise: str = "NULL"
    ) -> str:
        cases = (
            f"WHEN {fault.condition} THEN {build_expr(fault)}" for fault in self.faults
        )
        return f"CASE {' '.join(cases)} ELSE {otherwise} END"


def _reason(fault: Fault) -> str:
    """Return SQL for the reason code. Parser limits get their own, as the JSON may be valid."""
    if fault != INVALID_JSON:
        return f"'{fault.reason}'"
    return (
        f"IF({exceeds_parser_limits('raw_value')}, '{PARSER_LIMIT}', '{fault.reason}')"
    )
