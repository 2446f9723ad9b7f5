"""Text cleaning rules for raw clinic exports, as JVM-side Column expressions.

Every helper takes and returns a ``Column`` so the rules stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of IDs and labels: the ASCII space and the
# Unicode space separators U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F and
# U+3000. Tabs and line breaks are deliberately not in the set.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Spellings accepted for each standard gender, compared after trimming and
# lower-casing; anything else becomes "unknown".
GENDER_SYNONYMS = {"male": ("m", "male"), "female": ("f", "female")}
GENDER_DEFAULT = "unknown"

# Spellings accepted for each standard appointment status, compared after
# lower-casing and turning spaces into underscores (no trimming); anything
# else becomes NULL.
STATUS_SYNONYMS = {
    "completed": ("completed",),
    "cancelled": ("cancelled", "canceled"),
    "no_show": ("no_show",),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_trim(c: Column | str) -> Column:
    """Strip ASCII and Unicode spaces (never tabs) from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def capitalize_first(c: Column | str) -> Column:
    """Trim, upper-case the first character and lower-case all the others.

    Unlike ``initcap`` only the very first character is capitalised, so
    ``'de la rosa'`` becomes ``'De la rosa'`` and ``'mary-JO'`` ``'Mary-jo'``.
    """
    t = clean_trim(c)
    return F.concat(F.upper(F.left(t, F.lit(1))), F.lower(F.substr(t, F.lit(2))))


def map_synonyms(
    key: Column,
    synonyms: Mapping[str, Iterable[str]],
    default: Column | str | None = None,
) -> Column:
    """Map ``key`` to the first standard value whose synonym list contains it."""
    out = None
    for standard, spellings in synonyms.items():
        cond = key.isin(list(spellings))
        out = F.when(cond, F.lit(standard)) if out is None else out.when(cond, F.lit(standard))
    if out is None:
        return F.lit(default) if not isinstance(default, Column) else default
    if default is None:
        return out
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def standardize_gender(c: Column | str) -> Column:
    """Trimmed, lower-cased spelling mapped to male, female or unknown (NULL too)."""
    return map_synonyms(F.lower(clean_trim(c)), GENDER_SYNONYMS, GENDER_DEFAULT)


def standardize_status(c: Column | str) -> Column:
    """Lower-cased (not trimmed) status mapped to completed, cancelled or no_show, else NULL."""
    key = F.lower(F.replace(_col(c), F.lit(" "), F.lit("_")))
    return map_synonyms(key, STATUS_SYNONYMS)


def normalize_state(c: Column | str) -> Column:
    """Trimmed and upper-cased state code, not validated."""
    return F.upper(clean_trim(c))


def normalize_email(c: Column | str) -> Column:
    """Trimmed and lower-cased email; blank becomes NULL. Not validated."""
    return F.nullif(F.lower(clean_trim(c)), F.lit(""))
