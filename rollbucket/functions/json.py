"""Reading members of JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(key: str) -> str:
    """JSONPath for one top-level member, quoting keys that are not plain names."""
    if key.replace("_", "a").isalnum():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def json_text(doc: Column | str, key: str) -> Column:
    """Member ``key`` as text; NULL if the document is NULL, the key absent or JSON null.

    String values are unquoted with their escapes decoded; other values come back
    as their JSON text.
    """
    return F.get_json_object(_col(doc), json_path(key))


def json_bigint(doc: Column | str, key: str) -> Column:
    """Member ``key`` as BIGINT.

    A JSON integer, or text holding one, gives its value; a missing member or JSON
    null gives NULL.  Any other value (``1.5``, ``"x"``, ``true``) fails the job
    rather than being rounded or nulled, whatever the session's ANSI setting.
    """
    text = json_text(doc, key)
    as_long = text.try_cast("bigint")
    return F.when(text.isNotNull() & as_long.isNull(),
                  F.raise_error(F.concat(F.lit(f"member {key} is not a 64-bit integer: "), text))
                  ).otherwise(as_long)


def json_member(doc: Column | str, key: str) -> Column:
    """Member ``key`` re-encoded as JSON text.

    SQL NULL when the key is absent, the text ``null`` when it is JSON null.
    ``doc`` must be a VARIANT column (see :func:`pyspark.sql.functions.try_parse_json`).
    """
    return F.to_json(F.try_variant_get(_col(doc), json_path(key), "variant"))
