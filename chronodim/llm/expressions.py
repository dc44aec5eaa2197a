"""Text and array column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    transform,
    trim,
)

from chronodim.functions.columns import quote

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace. Null yields an empty array."""
    normalized = regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(
        regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def aliased_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns by position to avoid collisions with an operator's temporary columns."""
    return [
        col(quote(name)).alias(f"_carried_{i}") for i, name in enumerate(docs.columns)
    ]


def aliased_column(docs: DataFrame, name: str) -> Column:
    """Look up one of the :func:`aliased_columns` by its original name."""
    return col(f"_carried_{[c.lower() for c in docs.columns].index(name.lower())}")


def restore_columns(docs: DataFrame, **added: Column) -> list[Column]:
    """Restore the original names of :func:`aliased_columns`. ``added`` adds or replaces columns."""
    columns = [(name, aliased_column(docs, name)) for name in docs.columns] + list(
        added.items()
    )
    return list({name.lower(): column.alias(name) for name, column in columns}.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression inside a higher-order function for every element, and may
    inline a named column there. Binding the value to a lambda variable avoids both.
    """
    return transform(array(value), body)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an integer array with an associative ``combine``, from 0.

    Appending to an array copies it, so a single fold would take quadratic time. Instead, this scans
    blocks of about sqrt(n) elements, starting each from the total of the preceding blocks.
    """

    def reduce_array(items: Column) -> Column:
        return aggregate(items, lit(0), combine)

    def split_into_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 1
        starts = sequence(lit(1), greatest(size(items), lit(1)), block_size)
        return transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_block(block: Column, initial: Column) -> Column:
        def append_total(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(aggregate(block, array(initial), append_total), 2, size(block))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            transform(blocks, reduce_array),
            lambda totals: transform(
                blocks, lambda b, i: scan_block(b, reduce_array(F.slice(totals, 1, i)))
            ),
        )

    return flatten(let(let(values, split_into_blocks), scan_blocks))
