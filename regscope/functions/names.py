"""String rules for module names, source URLs, code element kinds and labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_slash_to_dash(c: Column | str) -> Column:
    """``owner/name`` -> ``owner-name``; only the first slash changes."""
    return F.regexp_replace(_c(c), "^([^/]*)/", "$1-")


def all_slashes_to_dash(c: Column | str) -> Column:
    """Every ``/`` becomes ``-`` (names declared in dependency files)."""
    return F.translate(_c(c), "/", "-")


def canonical_source_url(c: Column | str, code_host: str) -> Column:
    """Canonical form of a module's source repository URL.

    A leading ``git@<host>:`` becomes ``<host>/``; then a leading ``git://``,
    ``http://`` or ``https://`` is removed, then a trailing ``.git``. Case and
    trailing slashes are kept.
    """
    host = re.escape(code_host)
    out = F.regexp_replace(_c(c), f"^git@{host}:", code_host.replace("\\", "\\\\").replace("$", "\\$") + "/")
    out = F.regexp_replace(out, "^(git|https?)://", "")
    return F.regexp_replace(out, "\\.git$", "")


def singular_kind(c: Column | str) -> Column:
    """Plural element kind to singular: ``classes`` -> ``class``, ``types`` -> ``type``."""
    col = _c(c)
    return F.when(col.endswith("ses"), F.regexp_replace(col, "es$", "")).otherwise(
        F.regexp_replace(col, "s$", "")
    )


def element_namespace(element: Column | str, short_name: Column | str) -> Column:
    """Namespace an element most likely comes from.

    The element itself when it equals the module's short name; otherwise the
    text before ``::``; otherwise the text before ``_`` (``mysql_password`` ->
    ``mysql``).
    """
    e, n = _c(element), _c(short_name)
    return (
        F.when(e == n, e)
        .when(F.instr(e, "::") > 0, F.substring_index(e, "::", 1))
        .otherwise(F.substring_index(e, "_", 1))
    )


def author_label(display_name: Column | str, username: Column | str) -> Column:
    """``Display Name (username)`` as the reports print an author."""
    return F.format_string("%s (%s)", _c(display_name), _c(username))


def report_date(c: Column | str) -> Column:
    """Dates as the reports print them, e.g. `` 5-MAR-2019``."""
    return F.lpad(F.upper(F.date_format(_c(c), "d-MMM-yyyy")), 11, " ")
