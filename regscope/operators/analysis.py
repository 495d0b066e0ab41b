"""User analyses of published modules, run where the archives are.

An analysis is a function of a module's identifiers and its files. The task that holds
an archive unpacks it as a stream and hands over one file at a time, so a module may
be larger than memory, and no file leaves the task.
"""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import tempfile
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..sources.archives import MAX_ARCHIVE, MAX_FILE, check_archive, unpack_checked


class File(NamedTuple):
    path: str
    content: str
    size: int


Analysis = Callable[[dict, Iterable[File]], Iterable[list]]
ROWS_SCHEMA = "release_slug string, row array<string>"


def analyse_archives(
    archives: DataFrame, analysis: Analysis, max_file: int = MAX_FILE, max_archive: int = MAX_ARCHIVE
) -> DataFrame:
    """The rows that ``analysis`` reports for each archive, as texts.

    ``archives`` holds ``content`` and the identifiers, ``release_slug`` and ``release_id``
    among them. An archive that cannot be read gives one row: ``failed``, the release
    id and the reason.
    """
    schema = to_arrow_schema(StructType.fromDDL(ROWS_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            infos = batch.drop_columns(["content"]).to_pylist()
            for info, blob in zip(infos, batch.column("content")):
                blob = blob.as_py()
                problem = check_archive(blob, max_file, max_archive)
                if problem:
                    rows = [["failed", info["release_id"], problem]]
                else:
                    rows = analysis(info, (File(*f) for f in unpack_checked(blob, max_archive=max_archive)))
                texts = [[None if v is None else str(v) for v in row] for row in rows]
                columns = [[info["release_slug"]] * len(texts), texts]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return archives.mapInArrow(run, ROWS_SCHEMA)


def file_inventory(info: dict, files: Iterable[File]) -> list[list]:
    """Default analysis: release id, module page, file count and total bytes."""
    sizes = [f.size for f in files]
    return [[info["release_id"], info["url"], len(sizes), sum(sizes)]]


def script_analysis(command: list[str]) -> Analysis:
    """An analysis that runs ``command`` in a private copy of the module.

    The files are written one by one to a fresh folder that the task creates and removes
    itself. The command gets no environment but ``PATH`` and ``module_owner``,
    ``module_name``, ``module_version``, ``module_downloads``, ``module_updated_at`` and
    ``module_deprecated_at`` (NULL as empty text), and must print a JSON array of
    arrays. A failing command yields one row: ``failed``, the release id and the reason.
    """
    keys = ("owner", "name", "version", "downloads", "updated_at", "deprecated_at")

    def run(info: dict, files: Iterable[File]) -> list[list]:
        root = os.path.realpath(tempfile.mkdtemp(prefix="module-"))
        try:
            for file in files:
                target = os.path.realpath(os.path.join(root, file.path))
                if target.startswith(root + os.sep):
                    os.makedirs(os.path.dirname(target), exist_ok=True)
                    with open(target, "w", encoding="utf-8") as copy:
                        copy.write(file.content)
            env = {f"module_{k}": "" if info.get(k) is None else str(info[k]) for k in keys}
            env["PATH"] = os.environ.get("PATH", os.defpath)
            done = subprocess.run(command, cwd=root, env=env, capture_output=True, text=True)
            if done.returncode != 0:
                return [["failed", info["release_id"], f"exit code {done.returncode}: {done.stderr}"]]
            rows = json.loads(done.stdout or "[]")
            if not isinstance(rows, list) or not all(isinstance(row, list) for row in rows):
                raise ValueError("the output is no array of arrays")
            return rows
        except (ValueError, OSError) as problem:
            return [["failed", info["release_id"], f"{type(problem).__name__}: {problem}"]]
        finally:
            shutil.rmtree(root, ignore_errors=True)

    return run
