"""Column-level helpers: header clean-up, strict integer parsing, schema conformance."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

# Characters deleted from a header after white space runs become "_" and
# letters are lower-cased: comma, semicolon, braces, parentheses, equals.
HEADER_DROP_CHARS = ",;{}()="
_HEADER_DROP_RE = re.compile("[" + re.escape(HEADER_DROP_CHARS) + "]")
_WHITESPACE_RE = re.compile(r"\s+")


def normalize_name(name: str) -> str:
    """``Other names [note 1]`` -> ``other_names_[note_1]``; ``Endonym(s)`` -> ``endonyms``."""
    return _HEADER_DROP_RE.sub("", _WHITESPACE_RE.sub("_", name).lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name` in one projection.

    Two headers that normalise to the same name would make later lookups by
    name ambiguous, so that is refused.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


# White space of every kind: ASCII white space, the information separators U+001C-U+001F,
# U+0085 and every space, line and paragraph separator, U+00A0 included.
ANY_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# A plain whole number: optional minus sign and decimal digits, nothing else.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"


def strict_int(c: Column | str) -> Column:
    """Read text as an int only when it is a plain whole number.

    Spark's own cast trims spaces and would accept `` 1``; here any other text
    (spaces, ``19??``, ``Drama``) or an out-of-range number gives NULL. Numeric
    input is cast directly.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


#: Types that text columns can turn out to have, the narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def inferred_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """For each text column, the first of :data:`INFERRED_TYPES` that fits all its values.

    Whole numbers within 32 or 64 bits fit the first two, the same with further digits after a point fit a double. A
    column without values is text. Every value is judged where it lies and only the widest type found travels on,
    so one aggregate settles all columns of a table of any size.
    """
    def widest(c: Column) -> Column:
        whole = F.when(c.rlike(WHOLE_NUMBER_PATTERN), c)
        before_point = F.when(c.rlike(r"^-?[0-9]+\.[0-9]+\z"), F.substring_index(c, ".", 1))
        fits = (F.when(c.isNull(), None).when(whole.try_cast("int").isNotNull(), 0).when(whole.try_cast("bigint").isNotNull(), 1)
                .when(before_point.try_cast("bigint").isNotNull(), 2).otherwise(3))
        return F.coalesce(F.max(fits), F.lit(3))

    found = df.agg(*[widest(F.col(f"`{c}`")).alias(f"c{k}") for k, c in enumerate(columns)]).first()
    return {c: INFERRED_TYPES[rank] for c, rank in zip(columns, found)}


def parse_ddl(ddl: str) -> StructType:
    schema = _parse_datatype_string(ddl)
    if not isinstance(schema, StructType):
        raise ValueError(f"not a row schema: {ddl!r}")
    return schema


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types.

    Columns the frame lacks become typed NULLs; extra columns are dropped.
    """
    if isinstance(schema, str):
        schema = parse_ddl(schema)
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        src = F.col(field.name) if field.name in have else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)
