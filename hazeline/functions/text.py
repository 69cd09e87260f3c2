"""String expressions. Those used in published views are generated as Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower

# Characters that delimit words for title-casing, in addition to whitespace.
WORD_DELIMITERS = r"""[](){}/|\<>!?@"^#$&~_,.:;*%+-"""


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_sql_identifier(name: str) -> str:
    """Escape and quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def title_case_sql(sql_expr: str) -> str:
    """Return Spark SQL that title-cases ``sql_expr``: "o'ny-VEL 3RD" becomes "O'ny-Vel 3rd".

    ``initcap`` splits words only on spaces, so a ". " sentinel is inserted after all other delimiters and
    removed afterwards. Dots in the input also get a sentinel, so original text is never mistaken for one.
    """
    delimiter_pattern = (
        "["
        + "".join("\\" + char for char in WORD_DELIMITERS)
        + r"[\p{IsWhite_Space}&&[^ ]]]"
    )
    return f"replace(initcap(regexp_replace({sql_expr}, {quote_sql_string(delimiter_pattern)}, '$0. ')), '. ', '')"


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``terms``, ignoring case. Null is treated as an empty string."""
    lower_text = lower(coalesce(text, lit("")))
    return reduce(
        or_, (lower_text.contains(term.lower()) for term in terms), lit(False)
    )
