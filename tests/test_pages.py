"""Saved API pages and star lists round-trip through their readers."""

import json
import os
import shutil

import pytest

from regscope.operators import clean
from regscope.sources import raw
from regscope.sources.pages import page_problems, read_registry_pages, read_star_list, write_star_list

from .conftest import data_root


def test_user_pages_round_trip(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    users = raw.read_users(spark, src).collect()
    folder = os.path.join(scratch_dir, "pages")
    os.makedirs(folder)
    for i in range(0, len(users), 5):
        page = {"pagination": {"next": f"/v3/users?offset={i + 5}"}, "results": [u.asDict() for u in users[i:i + 5]]}
        with open(os.path.join(folder, f"page-{i:04d}.json"), "w") as fh:
            json.dump(page, fh, indent=2)
    back = read_registry_pages(spark, folder, "users").drop("page_file", "page_index")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, users))
    cleaned = clean.authors_table(back)
    assert cleaned.count() == clean.authors_table(raw.read_users(spark, src)).count()


def save_pages(folder, entity, records, size, left_out=()):
    """Pages as the API delivers them, without those ``left_out``."""
    os.makedirs(folder)
    link = lambda at: f"/v3/{entity}?offset={at}" if 0 <= at < len(records) else None
    for at in range(0, len(records), size):
        page = {"pagination": {"previous": link(at - size), "current": link(at), "next": link(at + size)}, "results": records[at:at + size]}
        if at // size not in left_out:
            with open(os.path.join(folder, f"page-{at:06d}.json"), "w") as out:
                json.dump(page, out, default=str)


@pytest.mark.parametrize("entity,read,clean_table", [
    ("modules", raw.read_modules, clean.modules_table), ("releases", raw.read_releases, clean.releases_table),
])
def test_nested_pages_round_trip(spark, scratch_dir, entity, read, clean_table):
    rows = read(spark, os.path.join(data_root(), "sf0.001"))
    save_pages(f"{scratch_dir}/p", entity, [r.asDict(recursive=True) for r in rows.collect()], 50)
    back = read_registry_pages(spark, f"{scratch_dir}/p", entity).drop("page_file", "page_index")
    back = back.withColumn("fetched_at", back["fetched_at"].cast("timestamp"))
    assert sorted(map(repr, clean_table(back).collect())) == sorted(map(repr, clean_table(rows).collect()))
    assert page_problems(spark, f"{scratch_dir}/p").count() == 0


def test_missing_and_repeated_pages_are_found(spark, scratch_dir):
    folder = f"{scratch_dir}/p"
    save_pages(folder, "users", [{"username": f"u{k}"} for k in range(12)], 2, left_out=(2, 5))
    shutil.copy(f"{folder}/page-000002.json", f"{folder}/page-again.json")
    with open(f"{folder}/page-odd.json", "w") as out:
        out.write('{"results": []}')
    found = {r.link: (r.problem, len(r.page_files)) for r in page_problems(spark, folder).collect()}
    assert found == {
        "/v3/users?offset=4": ("missing", 2), "/v3/users?offset=6": ("unlinked", 1), "/v3/users?offset=10": ("missing", 1),
        "/v3/users?offset=2": ("repeated", 2), None: ("unnamed", 1),
    }


def test_star_list_round_trip(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.01")
    stars = raw.read_repo_stars(spark, src)
    out = os.path.join(scratch_dir, "stars")
    write_star_list(stars, out)
    back = read_star_list(spark, out)
    norm = lambda rows: sorted((r["repo"], (r["stars"] or "").strip()) for r in rows)
    assert norm(back.collect()) == norm(stars.collect())
