"""String expressions with the semantics the analyses need.

Spark's ``trim`` only removes ASCII spaces, and ``initcap`` starts a word only
after white space. These helpers strip every Unicode white-space character and
start a word after any non-letter, so 'ready-to-eat' becomes 'Ready-To-Eat'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A letter that follows a non-letter other than a space: the start of a run.
_RUN_START = r"(?<=[^\p{L} ])(?=\p{L})"
# Marker put before such a letter: a control character and a space.
_MARK = "\u0001 "
# A run of letters or a run of anything else.
_LETTER_RUNS = r"\p{L}+|\P{L}+"
# Inner runs of Unicode white space.
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def title_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    ``initcap`` starts a word only after a space, so a marker and a space are
    put before every letter that follows another non-letter, ``initcap`` runs,
    and the markers are taken out again. All three steps are plain string
    expressions, so they stay inside generated code.
    """
    text = _col(c)
    marked = F.regexp_replace(text, _RUN_START, _MARK)
    fast = F.regexp_replace(F.initcap(marked), _MARK, "")
    # Text that already holds the marker takes the exact, slower path.
    pieces = F.regexp_extract_all(text, F.lit(_LETTER_RUNS), 0)
    exact = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.when(text.contains(_MARK[0]), exact).otherwise(fast)


def clean_label(c: Column | str, title: bool = True) -> Column:
    """Stripped and, by default, title-cased label text."""
    stripped = strip_space(c)
    return title_runs(stripped) if title else stripped


def fold_text(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and fold case as Unicode does.

    Folding goes through capitals, so ß, small or capital, equals ss. The dotless i has the capital
    of another letter and is kept apart; sigma has one small form.
    """
    text = F.translate(F.regexp_replace(strip_space(c), _INNER_SPACE, " "), "\u0131\u1e9e", "\ue000\u00df")
    capitals = F.translate(F.upper(text), "\u03a3", "\u03c3")
    return F.translate(F.lower(capitals), "\ue000", "\u0131")


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator (``split`` takes a pattern)."""
    return F.split(_col(c), "\\Q" + sep + "\\E")


def yes_no_flag(c: Column | str) -> Column:
    """'yes' gives true and 'no' false, ignoring case and edge spaces; else null."""
    v = F.lower(strip_space(c))
    return F.when(v == "yes", F.lit(True)).when(v == "no", F.lit(False))
