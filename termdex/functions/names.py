"""File-name expressions: base name, safe name, document name and picture name.

A client sends a file path that may carry folders separated by '/' or '\\'.
The safe name keeps only ASCII letters, digits, '_', '.' and '-': the name is
decomposed compatibly (NFKD) and stripped of non-ASCII characters, white space
runs become '_', other characters are dropped and '.' and '_' are trimmed from
both ends.  The document name is the safe name up to its first '.'.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest upload the service accepts, in bytes (64 MiB).
MAX_UPLOAD_BYTES = 64 * 1024 * 1024
# Extension of admitted files, compared ignoring case.
TEXT_EXTENSION = "txt"
# Extension of cloud pictures.
PICTURE_EXTENSION = ".png"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Part of the path after its last '/' or '\\'."""
    return F.substring_index(F.translate(_col(path), "\\", "/"), "/", -1)


def _fold(names: pd.Series) -> pd.Series:
    """NFKD-decompose and drop every character outside ASCII."""
    return names.map(
        lambda s: None if s is None else
        unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    )


def _ascii_fold(name: Column) -> Column:
    # Spark has no Unicode normalisation function; this small Arrow-batched
    # helper runs only on file names, one per request.
    return F.pandas_udf(_fold, "string")(name)


def clean_name(name: Column | str) -> Column:
    """Safe form of a base name; may be empty."""
    folded = _ascii_fold(_col(name))
    # ASCII white space as Python's str.split sees it: \t \n \v \f \r, space and \x1c-\x1f.
    spaced = F.regexp_replace(folded, r"[\t\n\x0b\f\r \x1c-\x1f]+", "_")
    kept = F.regexp_replace(spaced, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(kept, r"^[._]+|[._]+$", "")


def stem_first_dot(name: Column | str) -> Column:
    """Name up to its first '.', or all of it when it has none."""
    return F.substring_index(_col(name), ".", 1)


def stem_last_dot(name: Column | str) -> Column:
    """Name up to its last '.', or all of it when it has none (leading dots kept)."""
    return F.regexp_replace(_col(name), r"(?<=[^.])(\.*)\.[^.]*$", "$1")


def picture_name(name: Column | str) -> Column:
    return F.concat(_col(name), F.lit(PICTURE_EXTENSION))


def has_text_extension(base: Column | str) -> Column:
    """True when the name has a '.' and the text after its last '.' is 'txt' in any case."""
    b = _col(base)
    return F.coalesce(
        F.instr(b, ".") > 0, F.lit(False)
    ) & F.coalesce(F.lower(F.substring_index(b, ".", -1)) == TEXT_EXTENSION, F.lit(False))
