"""String expressions with Python's semantics where the source system used Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, which str.strip() removes:
# tab to carriage return, the file/group/record/unit separators, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Spark's trim() with this set removes exactly these.
PY_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                 "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                 "\u2028\u2029\u202f\u205f\u3000")
_WORD_SPLIT = r'"[^"]*"|\S+'


def py_strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as ``str.strip()`` does."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(PY_WHITESPACE))


def search_terms(text: str) -> list[str]:
    """Split search text into terms on white space; a double-quoted phrase is one term."""
    import re

    terms = []
    for token in re.findall(_WORD_SPLIT, text or ""):
        if token.startswith('"') and token.endswith('"') and len(token) >= 2:
            token = token[1:-1]
        if token:
            terms.append(token)
    return terms
