"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Split right after every character that is neither a letter nor a digit,
# so each piece holds at most one word start, at its first character.
_WORD_BREAK = r"(?<=[^\p{L}\p{N}])"


def title_case(col: Column | str) -> Column:
    """Upper-case each word's first letter and lower-case every other letter.

    A word starts at the beginning of the text or after any character that
    is not a letter or digit (space, hyphen, slash, parenthesis, apostrophe
    and the like): 'mogi-guacu' gives 'Mogi-Guacu' and 'sao paulo/sp' gives
    'Sao Paulo/Sp'. Spark's own ``initcap`` breaks words at spaces only, so
    the text is split after each break character and every piece is
    capitalised; spaces are kept and NULL stays NULL. The whole expression
    runs in the JVM.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), _WORD_BREAK)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
