"""Text normalisation as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a label: ASCII white space, the
# Unicode separators and the information separators Python also strips.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"
# Split points in front of every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def strip_edges(col: Column | str) -> Column:
    """Remove surrounding white space, tabs and Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(col: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    Unlike ``initcap`` (which only starts words after a space) this treats
    apostrophes, hyphens and digits as word breaks: ``kid's e-bike 4x4``
    becomes ``Kid'S E-Bike 4X4``.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), _WORD_START)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "")


def normalize_label(col: Column | str) -> Column:
    """Strip, then title-case: the cleaning rule for category labels."""
    return title_case(strip_edges(col))
