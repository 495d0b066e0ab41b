"""The full refresh, in dependency order: one target or all, resumable, with a dry-run mode."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import default_warehouse
from ..sources import raw
from ..sources.tables import files_digest, read_table
from . import cleaned, corpus, deployment, ingest

STEPS = {
    "authors": ingest.mirror_authors,
    "modules": ingest.mirror_modules,
    "releases": ingest.mirror_releases,
    "validations": ingest.mirror_validations,
    "itemized": corpus.mirror_itemizations,
    "derived": ingest.derive_tables,
    "deployment_usage": deployment.mirror_deployment_usage,
}
JOURNAL_SCHEMA = "run string, inputs string, step string, rows bigint, finished timestamp"
RESULT_SCHEMA = "step string, rows bigint, status string, message string"


def _inputs(spark: SparkSession, source_dir: str, derived) -> str:
    """A digest of everything that a refresh depends on: the raw files and the configured tables."""
    states = [files_digest(spark, raw.table_path(source_dir, name)) for name in sorted(raw.SCHEMAS)]
    return hashlib.sha1(json.dumps([states, derived], sort_keys=True).encode()).hexdigest()


def _unfinished(spark: SparkSession, journal: str, inputs: str) -> tuple[str, dict[str, int]]:
    """The last run and what it finished, if it stopped midway over the same inputs; else a new run."""
    steps = read_table(spark, journal, JOURNAL_SCHEMA)
    last = steps.orderBy(F.desc("finished")).first()
    if last and last["inputs"] == inputs:
        done = {r["step"]: r["rows"] for r in steps.where(F.col("run") == last["run"]).collect()}  # a row for each step
        if done.keys() < STEPS.keys():
            return last["run"], done
    return uuid.uuid4().hex, {}


def mirror_all(spark: SparkSession, source_dir: str, warehouse: str | None = None, dry_run: bool = False,
               derived=None, target: str = "all") -> DataFrame:
    """Refresh every table in order: authors, modules, releases, validations,
    itemizations, derived tables, deployment usage; or only the ``target`` named.

    Returns one row per step with the table's row count after the step. A step's
    failure is reported in its row and stops the later steps. Finished steps are
    noted in the warehouse's ``journal``: the next full run over the same inputs
    starts with the step that failed and reports those before it as ``kept``. In a dry
    run every step is computed and counted but nothing is written.
    """
    if target != "all" and target not in STEPS:
        raise ValueError(f"unknown target {target!r}; there are all, {', '.join(STEPS)}")
    wh = (warehouse or default_warehouse(spark, source_dir)).rstrip("/")
    noted = target == "all" and not dry_run
    inputs = _inputs(spark, source_dir, derived) if noted else ""
    run, done = _unfinished(spark, f"{wh}/journal", inputs) if noted else ("", {})
    rows, failed = [], False
    for name in STEPS if target == "all" else [target]:
        if failed:
            rows.append((name, None, "skipped", None))
            continue
        if name in done:
            rows.append((name, done[name], "kept", None))
            continue
        try:
            options = {"specs": derived} if name == "derived" else {}
            with cleaned.saving(not dry_run):
                result = STEPS[name](spark, source_dir, warehouse=wh, dry_run=dry_run, **options)
                if name == "derived":
                    wrong = result.where("status = 'error'").first()  # one row for each configured table
                    if wrong:
                        raise RuntimeError(f"{wrong['name']}: {wrong['message']}")
                n = result.count()
            if noted:
                note = spark.createDataFrame([(run, inputs, name, n)], "run string, inputs string, step string, rows bigint")
                note.withColumn("finished", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{wh}/journal")
            rows.append((name, n, "dry run" if dry_run else "written", None))
        except Exception as exc:
            rows.append((name, None, "error", str(exc)))
            failed = True
    return spark.createDataFrame(rows, RESULT_SCHEMA)
