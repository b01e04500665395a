"""SQL fragments for word work inside a row, without leaving Spark's own functions."""

from __future__ import annotations

BLANKS = r"[\\x20\\x09-\\x0D]+"


def let(name: str, value: str, body: str) -> str:
    """`body` with `name` bound to `value`, which is computed once.

    A column used inside a lambda may be inlined there and computed again for each
    element; a lambda's own argument is not.
    """
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def words(text: str, separators: str = BLANKS) -> str:
    """Array of the words of `text`, which `separators` (a regular expression) divides; empty for null."""
    return f"array_remove(split(coalesce({text}, ''), '{separators}'), '')"


def windows(array: str, size: str) -> str:
    """First positions, from 1, of all runs of `size` elements of `array`; empty if it is shorter."""
    return f"if(size({array}) >= {size}, sequence(1, size({array}) - {size} + 1), array())"
