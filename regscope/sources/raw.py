"""Readers for the raw registry inputs, each with a declared schema.

Declaring the schema keeps the read independent of whatever extra fields the
files carry, lets Spark prune columns at the scan, and leaves the bulky
release texts (changelog, readme) out of every plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NAMES = "array<struct<name:string>>"

USERS = (
    "username string, slug string, display_name string, gravatar_id string, uri string, "
    "module_count bigint, release_count bigint, created_at string, updated_at string"
)

MODULES = (
    "slug string, name string, owner struct<username:string,slug:string,uri:string>, "
    "uri string, created_at string, updated_at string, deprecated_at string, "
    "deleted_at string, deprecated_for string, superseded_by struct<slug:string,uri:string>, "
    "endorsement string, module_group string, premium boolean, homepage_url string, "
    "downloads bigint, feedback_score bigint, "
    "releases array<struct<version:string,slug:string,file_uri:string>>, "
    "current_release struct<version:string,pdk:boolean,supported:boolean,"
    f"validation_score:bigint,tasks:{NAMES},plans:{NAMES},metadata:string>, "
    "fetched_at timestamp"
)

# changelog and readme are deliberately absent: they are never stored.
RELEASES = (
    "slug string, version string, "
    "module struct<name:string,slug:string,owner:struct<username:string,slug:string>>, "
    "uri string, created_at string, updated_at string, deleted_at string, "
    "deleted_for string, supported boolean, pdk boolean, tags array<string>, "
    "downloads bigint, feedback_score bigint, validation_score bigint, "
    f"tasks {NAMES}, plans {NAMES}, file_uri string, file_md5 string, "
    "file_sha256 string, file_size bigint, metadata string, fetched_at timestamp"
)

VALIDATION_SCORES = "slug string, scores array<struct<name:string,score:bigint>>"

DEPFILE_PATHS = "id bigint, repo_name string, path string"
DEPFILE_TEXTS = "id bigint, content string, md5 string"
REPO_STARS = "repo string, stars string"
REPO_METADATA = "repo string, metadata string"
RELEASE_ARCHIVES = "file_name string, content binary"

SCHEMAS = {
    "registry_users": USERS,
    "registry_modules": MODULES,
    "registry_releases": RELEASES,
    "validation_scores": VALIDATION_SCORES,
    "depfile_paths": DEPFILE_PATHS,
    "depfile_texts": DEPFILE_TEXTS,
    "repo_stars": REPO_STARS,
    "repo_metadata": REPO_METADATA,
    "release_archives": RELEASE_ARCHIVES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_users(spark, source_dir):
    return read_raw(spark, source_dir, "registry_users")


def read_modules(spark, source_dir):
    return read_raw(spark, source_dir, "registry_modules")


def read_releases(spark, source_dir):
    return read_raw(spark, source_dir, "registry_releases")


def read_validation_scores(spark, source_dir):
    return read_raw(spark, source_dir, "validation_scores")


def read_depfile_paths(spark, source_dir):
    return read_raw(spark, source_dir, "depfile_paths")


def read_depfile_texts(spark, source_dir):
    return read_raw(spark, source_dir, "depfile_texts")


def read_repo_stars(spark, source_dir):
    return read_raw(spark, source_dir, "repo_stars")


def read_repo_metadata(spark, source_dir):
    return read_raw(spark, source_dir, "repo_metadata")


def read_release_archives(spark, source_dir):
    return read_raw(spark, source_dir, "release_archives")
