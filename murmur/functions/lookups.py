"""Small, fixed lookup tables turned into expression literals.

Emoji names and stop words are reference vocabularies whose
size does not grow with the posts (a full emoji list has a few thousand
entries).  Inlining them as literals
keeps cleaning and scoring narrow: no join and no shuffle per post.  The size
is checked before anything is fetched, so a table that is not a vocabulary
fails loudly instead of flooding the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest vocabulary that is inlined into an expression.
MAX_LOOKUP_ROWS = 20_000


class LookupTooLarge(ValueError):
    pass


def _bounded_rows(df: DataFrame, columns: list[str], limit: int) -> list:
    rows = df.select(*columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(
            f"lookup table with columns {columns} has more than {limit} rows; "
            "it is not a fixed vocabulary"
        )
    return rows


def emoji_pairs(emoji_names: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list[tuple[str, str]]:
    """(emoji, name) pairs, skipping empty emoji and keeping one name per emoji."""
    seen: dict[str, str] = {}
    for r in _bounded_rows(emoji_names, ["emoji", "name"], limit):
        if r["emoji"] and r["emoji"] not in seen:
            seen[r["emoji"]] = r["name"] if r["name"] is not None else ""
    return sorted(seen.items())


def word_list(words: DataFrame, column: str = "word", limit: int = MAX_LOOKUP_ROWS) -> list[str]:
    return sorted({r[column] for r in _bounded_rows(words, [column], limit) if r[column] is not None})

