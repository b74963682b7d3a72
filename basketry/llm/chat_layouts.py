"""Normalise chat records with different schemas into a canonical list of turns.

Field names vary across datasets, and often within one file. The nested field paths of a JSON
record are hashed into a schema *fingerprint*. The few distinct fingerprints are each matched once
to a declared ``Layout``, which is then used to parse every record with that fingerprint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    nullif,
    nvl,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from basketry.llm.columns import unique_column_name
from basketry.session import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Maximum nesting depth included in a fingerprint; an array counts as one level.
PATH_DEPTH = 4

_MAX_BROADCAST_FINGERPRINTS = 100_000


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    return struct(nvl(role, lit("")).alias("role"), nvl(text, lit("")).alias("text"))


def _extract_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


@dataclass(frozen=True)
class Field:
    """Map the text at ``path`` to a ``role`` turn, appending that at ``addition`` as a paragraph.

    An ``optional`` turn may be missing from the record and is omitted if empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have to match the layout."""
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        """Extract this field from the record as an array of at most one turn."""
        paragraphs = [
            _extract_string(record, path) for path in (self.path, self.addition) if path
        ]
        text = concat_ws(
            "\n\n", *[nullif(paragraph, lit("")) for paragraph in paragraphs]
        )
        turns = array(make_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Map each element of the array at ``path`` to a turn; ``roles`` renames the source roles."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have to match the layout."""
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        """Extract the record's messages as an array of turns."""

        def parse_turn(message: Column) -> Column:
            raw_role = _extract_string(message, self.role)
            renamed = [
                when(raw_role == source, target)
                for source, target in self.roles.items()
            ]
            return make_turn(
                coalesce(*renamed, raw_role), _extract_string(message, self.text)
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


Layout = Sequence[Field | Messages]

_SYSTEM_PROMPT = Field(SYSTEM, "system", optional=True)

# If a record matches several layouts, the first takes precedence.
LAYOUTS: Mapping[str, Layout] = {
    "messages": [_SYSTEM_PROMPT, Messages("messages", "role", "content")],
    "speakers": [
        _SYSTEM_PROMPT,
        Messages("conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}),
    ],
    "instruction": [
        _SYSTEM_PROMPT,
        Field(USER, "instruction", addition="input"),
        Field(ASSISTANT, "output"),
    ],
    "completion": [
        _SYSTEM_PROMPT,
        Field(USER, "prompt"),
        Field(ASSISTANT, "completion"),
    ],
    "response": [_SYSTEM_PROMPT, Field(USER, "prompt"), Field(ASSISTANT, "response")],
    "question": [_SYSTEM_PROMPT, Field(USER, "question"), Field(ASSISTANT, "answer")],
}


def extract_field_paths(record: Column) -> Column:
    """Return the sorted, distinct leaf paths of a variant, such as '$.messages[].role'."""

    def walk(value: Column, path: Column, depth: int) -> Column:
        if not depth:
            return array(path)
        field_paths = transform(
            map_entries(try_variant_get(value, "$", "map<string, variant>")),
            lambda entry: walk(
                entry["value"], concat_ws(".", path, entry["key"]), depth - 1
            ),
        )
        element_paths = transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda element: walk(element, concat(path, lit("[]")), depth - 1),
        )
        return coalesce(flatten(field_paths), flatten(element_paths), array(path))

    return sort_array(array_distinct(walk(record, lit("$"), PATH_DEPTH)))


def profile_schemas(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Summarise the JSON in ``record`` by schema ``fingerprint``.

    Each row has the field ``paths``, a count of ``records`` and the matching ``layout``, if any.
    """

    def matches_layout(layout: Layout) -> Column:
        required = [f"$.{path}" for part in layout for path in part.required_paths()]
        return array_size(array_except(lit(required), "paths")) == 0

    matches = [when(matches_layout(layout), name) for name, layout in layouts.items()]
    return (
        records.groupBy(extract_field_paths(try_parse_json("record")).alias("paths"))
        .agg(count("*").alias("records"))
        .select(
            xxhash64("paths").alias("fingerprint"),
            "paths",
            "records",
            coalesce(*matches).alias("layout"),
        )
    )


def with_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add the ``layout`` of the JSON in ``record``, and its canonical ``turns`` of role and text.

    Fields not in the layout are ignored. Both columns are null if the record is null, is invalid
    JSON or matches no layout; use ``profile_schemas`` to inspect those cases. All rows are kept,
    including duplicates.
    """
    schemas = profile_schemas(records, layouts).filter(col("layout").isNotNull())
    json_col = unique_column_name(records, "parsed")
    match_col = unique_column_name(records, "chosen")
    schemas = materialize(
        schemas.select(struct("fingerprint", "layout").alias(match_col))
    )
    if schemas.count() <= _MAX_BROADCAST_FINGERPRINTS:
        schemas = broadcast(schemas)

    record = col(json_col)
    matched_layout = col(f"{match_col}.layout")
    turn_exprs = [
        when(matched_layout == name, concat(*[part.turns(record) for part in layout]))
        for name, layout in layouts.items()
    ]
    return (
        records.withColumn(json_col, try_parse_json("record"))
        .join(
            schemas,
            xxhash64(extract_field_paths(record)) == col(f"{match_col}.fingerprint"),
            "left",
        )
        .withColumns({"layout": matched_layout, "turns": coalesce(*turn_exprs)})
        .drop(json_col, match_col)
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Collect rows of ``turn``, ``role`` and ``text`` into ordered ``turns`` per ``conv_id``.

    Null turn numbers sort last, ties are broken by role and then text, and duplicates are kept. A
    conversation becomes one training record, so like any document it must fit in a single row.
    """
    number = col("turn")
    entry = struct(
        number.isNull(), number, make_turn(col("role"), col("text")).alias("said")
    )
    return df.groupBy("conv_id").agg(
        sort_array(collect_list(entry))["said"].alias("turns")
    )
