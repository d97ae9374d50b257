"""Inventory the JSON paths and types in a raw table to detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.entities.loads import parse_load_time
from marketmill.functions import documents as doc
from marketmill.staging.parsing import PARSER_LIMIT, with_document

_PARSED_NODES = (
    f"transform(walk.level, node -> struct(node.path AS path, node.value AS value, "
    f"{doc.member('node.value', kind='map<string, variant>')} AS members, "
    f"{doc.extract_array('node.value')} AS items))"
)
_CHILDREN = """coalesce(
    transform(map_entries(node.members),
              member -> struct(concat(node.path, '.', member.key) AS path, member.value AS value)),
    transform(node.items, item -> struct(concat(node.path, '[]') AS path, item AS value)))"""
_TYPE = """CASE
    WHEN node.members IS NOT NULL THEN 'object'
    WHEN node.items IS NOT NULL THEN 'array'
    ELSE coalesce(try_element_at(map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null'),
                                 schema_of_variant(node.value)), 'number') END"""
_NEXT_LEVEL = doc.bind_value(
    "nodes",
    _PARSED_NODES,
    f"struct(flatten(array_compact(transform(nodes, node -> {_CHILDREN}))) AS level, "
    f"concat(walk.seen, transform(nodes, node -> concat({_TYPE}, ':', node.path))) AS seen)",
)
# Collect TYPE:PATH for every value, breadth-first. The opening bracket count bounds the depth.
_PATH_VALUES = rf"""aggregate(
    sequence(0, regexp_count(raw_value, r'[\[{{]')),
    struct(array(struct('$' AS path, document AS value)) AS level, array()::array<string> AS seen),
    (walk, depth) -> IF(size(walk.level) = 0, walk, {_NEXT_LEVEL}),
    walk -> walk.seen)"""
_OBSERVED_PATHS = f"""CASE
    WHEN document IS NOT NULL THEN {_PATH_VALUES}
    WHEN {doc.exceeds_parser_limits("raw_value")} THEN array('{PARSER_LIMIT}:$') END"""

# A shape is the raw text with string values normalized to "0" and numbers to 0. Replacement stops
# at the first malformed value, so a shape is valid JSON if and only if the raw text is. Text that
# may exceed the parser's size limit is left unchanged.
_VALUE_PREFIX_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"\s*+:)*+)'
_STRING_VALUE_PATTERN = r'(")(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_VALUE_PATTERN = (
    r"-?+(?:0|[1-9]\d{0,99}+)(?:\.\d{1,99}+)?+(?:[eE][+-]?\d\d?)?+(?![\d.eE+-])"
)
_SHAPE = rf"""IF(octet_length(raw_value) > {doc.MAX_VARIANT_BYTES // 32}, raw_value, regexp_replace(
    raw_value, r'{_VALUE_PREFIX_PATTERN}(?:{_STRING_VALUE_PATTERN}|{_NUMBER_VALUE_PATTERN})', r'$1$2\0$2'))"""


def build_path_inventory(raw: DataFrame) -> DataFrame:
    """Return the occurrence count, valid document count and load time range per path and JSON type.

    An added field has a late ``first_loaded``, a removed field has an early ``last_loaded``, and
    a field whose type changed has two rows. Documents that exceed the parser's size or depth
    limits are counted at the path ``$`` with the type 'parser_limit'.

    Documents that differ only in string and number values share a shape, which is traversed once.
    """
    shapes = (
        raw.select(
            F.expr(_SHAPE).alias("raw_value"), parse_load_time().alias("loaded_at")
        )
        .groupBy("raw_value")
        .agg(
            F.count("*").alias("rows"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        # Shapes compress so well that Spark would otherwise run the traversal in only a few tasks.
        .repartition(raw.sparkSession.sparkContext.defaultParallelism)
    )
    load_columns = ["rows", "first_loaded", "last_loaded"]
    return (
        with_document(shapes)
        .select(*load_columns, F.expr(doc.evaluate_once(_OBSERVED_PATHS)).alias("seen"))
        .selectExpr(
            "*", "stack(2, false, seen, true, array_distinct(seen)) AS (once, counted)"
        )
        .select(*load_columns, "once", F.explode("counted").alias("value"))
        .groupBy("value")
        .agg(
            F.sum(F.when(~F.col("once"), F.col("rows"))).alias("occurrences"),
            F.sum(F.when(F.col("once"), F.col("rows"))).alias("documents"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .selectExpr(
            "substr(value, instr(value, ':') + 1) AS path",
            "substring_index(value, ':', 1) AS json_type",
            "* EXCEPT (value)",
        )
    )
