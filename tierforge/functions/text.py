"""Column expressions for tokenizing, normalizing and formatting text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierforge.functions.arrays import let

WHITE_SPACE = " \t\r\n"
ASCII_WHITE_SPACE = WHITE_SPACE + "\f\v"

_TERM = r"[\p{L}\p{N}]+"


def words(text: Column | str, separators: str = ASCII_WHITE_SPACE) -> Column:
    """Split text into words on the separator characters, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def cased_terms(text: Column | str) -> Column:
    """Extract Unicode alphanumeric tokens, preserving case, order and duplicates."""
    return F.regexp_extract_all(text, F.lit(_TERM), 0)


def terms(text: Column | str) -> Column:
    """Return ``cased_terms`` in lowercase. Lowercasing the text first could change token boundaries."""
    return F.transform(cased_terms(text), lambda term: F.lower(term))


def term_counts(text: Column | str) -> Column:
    """Return term frequencies as ``array<struct<term, occurrences>>``, computed per row without a shuffle."""

    def run_length_encode(tokens: Column) -> Column:
        ends = F.array_compact(
            F.transform(
                tokens,
                lambda term, i: F.when(~term.eqNullSafe(F.get(tokens, i + 1)), i),
            )
        )

        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, i - 1), F.lit(-1))
            return F.struct(
                F.get(tokens, end).alias("term"),
                (end - previous_end).alias("occurrences"),
            )

        return let(
            ends,
            lambda run_ends: F.transform(
                run_ends, lambda end, i: encode_run(run_ends, end, i)
            ),
        )

    return let(F.sort_array(terms(text)), run_length_encode)


def canonicalize(text: Column | str) -> Column:
    """Trim and uppercase text so that variants of a value, such as a state or condition, group together."""
    return F.upper(F.trim(text))


def without(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return F.translate(text, characters, "")


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def as_text(value: Column, type_name: str) -> Column:
    """Cast a value to string for audit output, truncating timestamps to whole seconds."""
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1) if type_name.startswith("timestamp") else text
    )


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Render a ``str.format`` template from columns. Null fields render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [F.lit(literal)] if name is None else [F.lit(literal), fields[name]]
    return F.concat_ws("", *parts)


def fill_chosen_template(
    selector: Column, templates: Mapping[str, str], fields: Mapping[str, Column]
) -> Column:
    """Apply ``fill_template`` to the template keyed by ``selector``. Each field appears only once in the plan."""

    def render(values: Column) -> Column:
        columns = {name: values[name] for name in fields}
        return F.coalesce(
            *(
                F.when(selector == key, fill_template(text, columns))
                for key, text in templates.items()
            )
        )

    return let(F.struct(*(value.alias(name) for name, value in fields.items())), render)


def listed(
    values: Column | str, formatter: Callable[[Column], Column], separator: str
) -> Column:
    return F.array_join(F.transform(values, formatter), separator)


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
