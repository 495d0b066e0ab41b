"""Raw registry records -> the typed authors, modules, releases and
validations tables.

Each table keeps one row per key. Repeated records (page overlaps, later
re-fetches) are collapsed with a ``max`` over a struct whose leading fields
are the preference order. That is an ordinary aggregate, so Spark combines
copies inside every map task before the shuffle: a key repeated across a
third of the input still reaches the reducer as one row per task.

Records failing a required-column or timestamp check are kept out of the
tables and listed, with the reason, by the ``*_rejects`` functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.metadata import is_json_object, names_list, with_metadata_columns
from ..functions.timestamps import api_timestamp

AUTHOR_COLUMNS = [
    "module_count", "release_count", "created_at", "display_name", "username",
    "updated_at", "gravatar_id", "slug", "uri",
]

MODULE_COLUMNS = [
    "name", "owner", "version", "slug", "uri", "created_at", "updated_at", "tasks",
    "plans", "homepage_url", "project_page", "issues_url", "source", "supported",
    "endorsement", "module_group", "premium", "pdk", "operatingsystem",
    "release_count", "downloads", "feedback_score", "validation_score", "releases",
    "platform_range", "platform_2x", "platform_3x", "platform_4x", "platform_5x",
    "platform_6x", "platform_99x", "superseded_by", "deprecated_for",
    "deprecated_at", "deleted_at", "dependencies", "license", "metadata",
]

RELEASE_COLUMNS = [
    "name", "owner", "version", "slug", "uri", "created_at", "updated_at",
    "deleted_at", "deleted_for", "tasks", "plans", "project_page", "issues_url",
    "source", "supported", "pdk", "tags", "operatingsystem", "downloads",
    "feedback_score", "validation_score", "platform_range", "platform_2x",
    "platform_3x", "platform_4x", "platform_5x", "platform_6x", "platform_99x",
    "dependencies", "file_uri", "file_md5", "file_sha256", "file_size", "license",
    "metadata",
]

VALIDATION_COLUMNS = ["total", "parser", "metadata", "lint", "name"]

# Columns computed from the metadata document rather than carried through.
METADATA_DERIVED = {
    "license", "source", "project_page", "issues_url", "operatingsystem",
    "dependencies", "platform_range", "platform_2x", "platform_3x", "platform_4x",
    "platform_5x", "platform_6x", "platform_99x", "declared_name", "declared_dependencies",
}
# What the metadata itself declares, for the dependency graph; not part of the published tables.
DECLARED_COLUMNS = ["declared_name", "declared_dependencies"]
DECLARED_SCHEMA = (
    "declared_name string, declared_dependencies array<struct<name: string, version_requirement: string>>"
)

AUTHORS_SCHEMA = (
    "module_count bigint, release_count bigint, created_at timestamp_ntz, "
    "display_name string, username string, updated_at timestamp_ntz, "
    "gravatar_id string, slug string, uri string"
)

_PLATFORM = (
    "platform_range string, platform_2x boolean, platform_3x boolean, "
    "platform_4x boolean, platform_5x boolean, platform_6x boolean, platform_99x boolean"
)

MODULES_SCHEMA = (
    "name string, owner string, version string, slug string, uri string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, tasks array<string>, "
    "plans array<string>, homepage_url string, project_page string, issues_url string, "
    "source string, supported boolean, endorsement string, module_group string, "
    "premium boolean, pdk boolean, operatingsystem array<string>, release_count bigint, "
    "downloads bigint, feedback_score bigint, validation_score bigint, "
    f"releases array<string>, {_PLATFORM}, superseded_by string, deprecated_for string, "
    "deprecated_at timestamp_ntz, deleted_at timestamp_ntz, dependencies array<string>, "
    "license string, metadata string"
)

RELEASES_SCHEMA = (
    "name string, owner string, version string, slug string, uri string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz, "
    "deleted_for string, tasks array<string>, plans array<string>, project_page string, "
    "issues_url string, source string, supported boolean, pdk boolean, tags array<string>, "
    "operatingsystem array<string>, downloads bigint, feedback_score bigint, "
    f"validation_score bigint, {_PLATFORM}, dependencies array<string>, file_uri string, "
    "file_md5 string, file_sha256 string, file_size bigint, license string, metadata string"
)

VALIDATIONS_SCHEMA = "total bigint, parser bigint, metadata bigint, lint bigint, name string"


# Preference order for repeated records. The leading keys are the rule
# (latest, then largest); the remaining fields only break full ties, and are
# the same whichever columns a query reads, so every query keeps the same
# record for a key.
AUTHOR_ORDER = [
    "updated_at", "module_count", "release_count", "display_name", "created_at", "gravatar_id", "slug", "uri",
]


def _module_tiebreak() -> list[Column]:
    cr = F.col("current_release")
    return [
        api_timestamp("created_at"), F.col("name"), F.col("owner.username"), F.col("uri"),
        api_timestamp("deprecated_at"), api_timestamp("deleted_at"), F.col("deprecated_for"),
        F.col("superseded_by.slug"), F.col("endorsement"), F.col("module_group"), F.col("premium"),
        F.col("homepage_url"), F.col("feedback_score"),
        F.coalesce(F.transform(F.col("releases"), lambda r: r["version"]), F.array().cast("array<string>")),
        cr["version"], cr["pdk"], cr["supported"], cr["validation_score"],
        names_list(cr["tasks"]), names_list(cr["plans"]), F.md5(cr["metadata"]),
    ]


def _release_tiebreak() -> list[Column]:
    return [
        api_timestamp("created_at"), F.col("validation_score"), F.col("feedback_score"), F.col("version"),
        F.col("module.name"), F.col("module.owner.username"), F.col("uri"), api_timestamp("deleted_at"),
        F.col("deleted_for"), F.col("supported"), F.col("pdk"), F.col("file_uri"), F.col("file_md5"),
        F.col("file_sha256"), F.col("file_size"), F.col("tags"), names_list(F.col("tasks")),
        names_list(F.col("plans")), F.md5(F.col("metadata")),
    ]


def _tiebreak_columns(exprs: list[Column]) -> list[Column]:
    return [e.alias(f"_tie{i}") for i, e in enumerate(exprs)]


def first_failure(checks: Iterable[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(reason)) for failed, reason in checks])


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (then by payload).

    Uses ``max(struct(order..., payload...))`` so the choice is deterministic
    even on full ties and is combined map-side before the shuffle.
    """
    ordered = F.struct(
        *[o.alias(f"_order{i}") for i, o in enumerate(order)],
        *[F.col(p) for p in payload if p != key],
    )
    picked = df.groupBy(key).agg(F.max(ordered).alias("_row"))
    return picked.select(
        *[F.col(key) if p == key else F.col("_row")[p].alias(p) for p in payload]
    )


def _check_timestamps(cols: Sequence[str], optional: Sequence[str] = ()) -> list[tuple[Column, str]]:
    checks = [(api_timestamp(c).isNull(), f"bad timestamp {c}") for c in cols]
    checks += [
        (F.col(c).isNotNull() & api_timestamp(c).isNull(), f"bad timestamp {c}") for c in optional
    ]
    return checks


# ---------------------------------------------------------------- authors

def _author_checks() -> Column:
    missing = [(F.col(c).isNull(), f"missing {c}") for c in AUTHOR_COLUMNS]
    return first_failure(missing + _check_timestamps(["created_at", "updated_at"]))


def author_rejects(raw_users: DataFrame) -> DataFrame:
    """Raw user records that cannot enter the authors table, with the reason."""
    return raw_users.select("username", _author_checks().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def authors_table(raw_users: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The authors table: one row per username, latest record first.

    A username's row is its record with the latest ``updated_at``, then the
    greatest ``module_count``, ``release_count`` and ``display_name``.
    """
    columns = list(columns or AUTHOR_COLUMNS)
    valid = raw_users.where(_author_checks().isNull()).select(
        *[
            api_timestamp(c).alias(c) if c in ("created_at", "updated_at") else F.col(c)
            for c in AUTHOR_COLUMNS
        ]
    )
    payload = list(dict.fromkeys(["username", *columns]))
    order = [F.col(c) for c in AUTHOR_ORDER]
    return latest_per_key(valid, "username", order, payload).select(*columns)


# ---------------------------------------------------------------- modules

def _module_required():
    return [
        ("name", F.col("name")),
        ("owner", F.col("owner.username")),
        ("slug", F.col("slug")),
        ("uri", F.col("uri")),
        ("created_at", F.col("created_at")),
        ("updated_at", F.col("updated_at")),
        ("downloads", F.col("downloads")),
    ]


def _module_checks() -> Column:
    missing = [(c.isNull(), f"missing {n}") for n, c in _module_required()]
    stamps = _check_timestamps(["created_at", "updated_at"], ["deprecated_at", "deleted_at"])
    return first_failure(missing + stamps)


def module_rejects(raw_modules: DataFrame) -> DataFrame:
    """Raw module records that cannot enter the modules table, with the reason."""
    return raw_modules.select("slug", "fetched_at", _module_checks().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _module_base() -> dict[str, Column]:
    cr = F.col("current_release")
    return {
        "name": F.col("name"),
        "owner": F.col("owner.username"),
        "version": cr["version"],
        "slug": F.col("slug"),
        "uri": F.col("uri"),
        "created_at": api_timestamp("created_at"),
        "updated_at": api_timestamp("updated_at"),
        "tasks": names_list(cr["tasks"]),
        "plans": names_list(cr["plans"]),
        "homepage_url": F.col("homepage_url"),
        "supported": cr["supported"],
        "endorsement": F.col("endorsement"),
        "module_group": F.col("module_group"),
        "premium": F.col("premium"),
        "pdk": cr["pdk"],
        "release_count": F.when(F.col("releases").isNull(), 0).otherwise(F.size("releases")).cast("bigint"),
        "downloads": F.col("downloads"),
        "feedback_score": F.col("feedback_score"),
        "validation_score": cr["validation_score"],
        "releases": F.coalesce(
            F.transform(F.col("releases"), lambda r: r["version"]), F.array().cast("array<string>")
        ),
        "superseded_by": F.col("superseded_by.slug"),
        "deprecated_for": F.col("deprecated_for"),
        "deprecated_at": api_timestamp("deprecated_at"),
        "deleted_at": api_timestamp("deleted_at"),
        "metadata": cr["metadata"],
    }


def _with_metadata(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not any(c in METADATA_DERIVED for c in columns):
        return df.select(*columns)
    return with_metadata_columns(df, "metadata", columns).select(*columns)


def _payload(columns: Sequence[str]) -> list[str]:
    needed = [c for c in columns if c not in METADATA_DERIVED]
    if any(c in METADATA_DERIVED for c in columns) and "metadata" not in needed:
        needed.append("metadata")
    return list(dict.fromkeys(["slug", *needed]))


def record_order(df: DataFrame) -> list[Column]:
    """Preference order of the records in ``valid_modules`` or ``valid_releases`` output."""
    ties = sorted((c for c in df.columns if c.startswith("_tie")), key=lambda c: int(c[4:]))
    return [F.col("_fetched"), F.col("_updated"), F.col("_downloads"), *[F.col(c) for c in ties]]


def valid_modules(raw_modules: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Passing module records, flattened but not yet de-duplicated."""
    columns = list(columns or MODULE_COLUMNS)
    base = _module_base()
    return raw_modules.where(_module_checks().isNull()).select(
        F.col("fetched_at").alias("_fetched"),
        api_timestamp("updated_at").alias("_updated"),
        F.col("downloads").alias("_downloads"),
        *_tiebreak_columns(_module_tiebreak()),
        *[base[c].alias(c) for c in _payload(columns)],
    )


def modules_table(raw_modules: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The modules table: nested module records flattened, one row per slug.

    A slug's row comes from its record with the latest ``fetched_at``, then the
    latest ``updated_at``, then the most downloads. Metadata-derived columns
    are computed once per slug, after the duplicates are gone. Pass
    ``columns`` to carry only what a query needs through the shuffle.
    """
    columns = list(columns or MODULE_COLUMNS)
    valid = valid_modules(raw_modules, columns)
    payload = [c for c in valid.columns if not c.startswith("_")]
    return _with_metadata(latest_per_key(valid, "slug", record_order(valid), payload), columns)


# ---------------------------------------------------------------- releases

def _release_required():
    return [
        ("name", F.col("module.name")),
        ("owner", F.col("module.owner.username")),
        ("version", F.col("version")),
        ("slug", F.col("slug")),
        ("uri", F.col("uri")),
        ("created_at", F.col("created_at")),
        ("updated_at", F.col("updated_at")),
        ("downloads", F.col("downloads")),
        ("file_uri", F.col("file_uri")),
        ("file_size", F.col("file_size")),
        ("metadata", F.col("metadata")),
    ]


def release_checks() -> Column:
    """Reason a raw release record cannot enter the releases table, or NULL."""
    missing = [(c.isNull(), f"missing {n}") for n, c in _release_required()]
    stamps = _check_timestamps(["created_at", "updated_at"], ["deleted_at"])
    meta = [(~is_json_object(F.col("metadata")), "bad metadata")]
    return first_failure(missing + stamps + meta)


def release_rejects(raw_releases: DataFrame) -> DataFrame:
    """Raw release records that fail a check, one row per record, with the reason."""
    return raw_releases.select(
        "slug", "fetched_at", release_checks().alias("reason")
    ).where(F.col("reason").isNotNull())


def _release_base() -> dict[str, Column]:
    return {
        "name": F.col("module.name"),
        "owner": F.col("module.owner.username"),
        "version": F.col("version"),
        "slug": F.col("slug"),
        "uri": F.col("uri"),
        "created_at": api_timestamp("created_at"),
        "updated_at": api_timestamp("updated_at"),
        "deleted_at": api_timestamp("deleted_at"),
        "deleted_for": F.col("deleted_for"),
        "tasks": names_list(F.col("tasks")),
        "plans": names_list(F.col("plans")),
        "supported": F.col("supported"),
        "pdk": F.col("pdk"),
        "tags": F.col("tags"),
        "downloads": F.col("downloads"),
        "feedback_score": F.col("feedback_score"),
        "validation_score": F.col("validation_score"),
        "file_uri": F.col("file_uri"),
        "file_md5": F.col("file_md5"),
        "file_sha256": F.col("file_sha256"),
        "file_size": F.col("file_size"),
        "metadata": F.col("metadata"),
    }


def valid_releases(raw_releases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Passing release records, flattened but not yet de-duplicated.

    Carries the ordering keys ``_fetched``, ``_updated``, ``_downloads`` used
    to pick each slug's row.
    """
    columns = list(columns or RELEASE_COLUMNS)
    base = _release_base()
    payload = _payload(columns)
    return raw_releases.where(release_checks().isNull()).select(
        F.col("fetched_at").alias("_fetched"),
        api_timestamp("updated_at").alias("_updated"),
        F.col("downloads").alias("_downloads"),
        *_tiebreak_columns(_release_tiebreak()),
        *[base[c].alias(c) for c in payload],
    )


def latest_releases(valid: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per slug from ``valid_releases`` output, metadata columns added."""
    payload = [c for c in valid.columns if not c.startswith("_")]
    deduped = latest_per_key(valid, "slug", record_order(valid), payload)
    return _with_metadata(deduped, columns)


def releases_table(raw_releases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The releases table: one row per release slug.

    A slug's row comes from its passing record with the latest ``fetched_at``,
    then the latest ``updated_at``, then the most downloads. Pass ``columns``
    to carry only what a query needs through the shuffle.
    """
    columns = list(columns or RELEASE_COLUMNS)
    return latest_releases(valid_releases(raw_releases, columns), columns)


# ------------------------------------------------------------- validations

SCORE_NAMES = ("total", "parser", "metadata", "lint")


def validations_table(raw_scores: DataFrame) -> DataFrame:
    """One row per slug text: the last score of each named check.

    A null or empty list gives four NULLs; other check names are ignored.
    """
    def last_score(name: str) -> Column:
        hits = F.filter(F.col("scores"), lambda e: e["name"] == F.lit(name))
        return F.try_element_at(hits, F.lit(-1))["score"]

    pivoted = raw_scores.where(F.col("slug").isNotNull()).select(
        F.col("slug").alias("name"),
        F.struct(*[last_score(n).alias(n) for n in SCORE_NAMES]).alias("s"),
    )
    one = pivoted.groupBy("name").agg(F.max("s").alias("s"))
    return one.select(*[F.col("s")[n].alias(n) for n in SCORE_NAMES], "name")
