"""The module metadata document: parsed on demand from its JSON text.

Only the keys the tables use are declared; the document itself is kept as
text so no key is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .names import first_slash_to_dash
from .versions import with_platform_flags

METADATA_SCHEMA = (
    "struct<name:variant,license:string,source:string,project_page:string,"
    "issues_url:string,dependencies:array<string>,"
    "operatingsystem_support:array<string>,requirements:array<string>>"
)


def parse_metadata(text: Column) -> Column:
    """Struct of the used metadata keys; NULL when the text is not JSON."""
    return F.from_json(text, METADATA_SCHEMA)


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, with nothing after it.

    The text is read as the first of two list entries: anything but an object, or
    text after it, leaves the list without its second entry. Keys may repeat.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":1}]')), "array<struct<end:int>>", strict)
    whole = (F.size(pair) == 2) & pair[0].isNotNull() & (pair[1]["end"] == 1)
    return F.coalesce(whole, F.lit(False))


def text_value(value: Column) -> Column:
    """A parsed JSON value if it is text, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def stated_name(text: Column) -> Column:
    """The ``name`` in a metadata document's text; of repeated names the last."""
    return F.when(is_json_object(text), text_value(F.from_json(text, "struct<name:variant>")["name"]))


def entry_texts(entries: Column, *keys: str) -> Column:
    """``keys`` of every list entry, given as JSON text, as an array of structs.

    Each entry is judged by itself: what is not an object, and values that are
    not text, give NULL and leave the other entries as they are.
    """
    fields = ",".join(f"{k}:variant" for k in keys)
    parsed = F.transform(entries, lambda e: F.from_json(e, f"struct<{fields}>"))
    return F.transform(parsed, lambda v: F.struct(*[text_value(v[k]).alias(k) for k in keys]))


def operating_systems(meta: Column) -> Column:
    """Names of the supported operating systems; [] when absent, NULL for a nameless entry."""
    return F.coalesce(
        F.transform(entry_texts(meta["operatingsystem_support"], "operatingsystem"), lambda o: o["operatingsystem"]),
        F.array().cast("array<string>"),
    )


def declared_dependencies(meta: Column) -> Column:
    """Dependency entries as declared: name and version_requirement."""
    return entry_texts(meta["dependencies"], "name", "version_requirement")


def dependency_names(deps: Column) -> Column:
    """Normalised dependency names, or [] when the list is absent or any entry lacks a name."""
    return (
        F.when(deps.isNull(), F.array().cast("array<string>"))
        .when(F.exists(deps, lambda d: d["name"].isNull()), F.array().cast("array<string>"))
        .otherwise(F.transform(deps, lambda d: first_slash_to_dash(d["name"])))
    )


def platform_range(meta: Column) -> Column:
    """version_requirement of the first requirement named exactly ``platform``."""
    entries = entry_texts(meta["requirements"], "name", "version_requirement")
    reqs = F.filter(entries, lambda r: r["name"] == F.lit("platform"))
    return F.try_element_at(reqs, F.lit(1))["version_requirement"]


def with_metadata_columns(df: DataFrame, text: str, wanted) -> DataFrame:
    """Add the metadata-derived columns in ``wanted`` computed from ``text``.

    The document is parsed once per row into a struct, the fields are taken
    from it, and the platform range is parsed once for all six flags.
    """
    wanted = list(wanted)
    keep = [c for c in df.columns]
    parsed = df.withColumn("_meta", parse_metadata(F.col(text)))
    meta = F.col("_meta")
    parsed = parsed.withColumn("_deps", declared_dependencies(meta))
    fields = {
        "license": meta["license"],
        "source": meta["source"],
        "project_page": meta["project_page"],
        "issues_url": meta["issues_url"],
        "operatingsystem": operating_systems(meta),
        "dependencies": dependency_names(F.col("_deps")),
        "declared_name": text_value(meta["name"]),
        "declared_dependencies": F.col("_deps"),
        "platform_range": platform_range(meta),
    }
    flat = parsed.select(*keep, *[v.alias(k) for k, v in fields.items()])
    if any(w.startswith("platform_") and w != "platform_range" for w in wanted):
        flat = with_platform_flags(flat)
    return flat


def names_list(c: Column) -> Column:
    """array<struct<name>> as array<string>, [] when missing."""
    return F.coalesce(F.transform(c, lambda t: t["name"]), F.array().cast("array<string>"))
