"""Unicode-aware string cleaning and number formatting for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_OR_SEPARATOR = rf"[{_CASED_CHARS}]++|[^{_CASED_CHARS}]++"


def strip_whitespace(text: Column | str) -> Column:
    """Strip surrounding whitespace, including the tabs and non-breaking spaces `trim` ignores."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters, so that `do-it-YOURSELF` becomes `Do-It-Yourself`.

    On its own, `initcap` starts a word only after a space.
    """
    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def format_percent(percent: Column) -> Column:
    """Format 41.3 as `41.30%` and null as `n/a`."""
    return F.when(percent.isNull(), "n/a").otherwise(F.format_string("%.2f%%", percent))
