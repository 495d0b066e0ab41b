"""Reference SQL (DuckDB dialect) for the cleaned registry tables.

These common table expressions restate, in plain SQL over the raw input
tables, what ``operators.clean`` and ``operators.community`` compute. Each
query's own reference SQL continues this WITH clause; the test suite runs
both engines over the same files and compares the results. Defaults are
those of the queries: excluded owner ``vendorhq`` and the reporting date
equal to the UTC date of the newest release record.
"""


def ts(col: str) -> str:
    """API timestamp text -> clock time, NULL when unreadable."""
    return f"try_strptime(replace(substr({col}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')"


def age(col: str) -> str:
    return f"date_diff('day', CAST({col} AS DATE), (SELECT as_of FROM params))"


EXCLUDED_SQL = "('vendorhq')"

_META_FIELDS = """
    CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.license') END AS license,
    CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.source') END AS source,
    CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.project_page') END AS project_page,
    CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.issues_url') END AS issues_url
"""

REGISTRY_CTES = f"""
WITH params AS (
  SELECT DATE '1970-01-01' + CAST(floor(max(epoch(fetched_at)) / 86400) AS INTEGER) AS as_of
  FROM registry_releases
),
authors_valid AS (
  SELECT module_count, release_count, {ts('created_at')} AS created_at, display_name, username,
         {ts('updated_at')} AS updated_at, gravatar_id, slug, uri
  FROM registry_users
  WHERE module_count IS NOT NULL AND release_count IS NOT NULL AND created_at IS NOT NULL
    AND display_name IS NOT NULL AND username IS NOT NULL AND updated_at IS NOT NULL
    AND gravatar_id IS NOT NULL AND slug IS NOT NULL AND uri IS NOT NULL
    AND {ts('created_at')} IS NOT NULL AND {ts('updated_at')} IS NOT NULL
),
authors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY updated_at DESC NULLS LAST,
      module_count DESC NULLS LAST, release_count DESC NULLS LAST, display_name DESC NULLS LAST,
      created_at DESC NULLS LAST, gravatar_id DESC NULLS LAST, slug DESC NULLS LAST, uri DESC NULLS LAST) AS rn
    FROM authors_valid) WHERE rn = 1
),
community_authors AS (SELECT * FROM authors WHERE username NOT IN {EXCLUDED_SQL}),
modules_valid AS (
  SELECT fetched_at AS _f, {ts('updated_at')} AS _u, downloads AS _d,
         name, owner.username AS owner, current_release.version AS version, slug, uri,
         {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at,
         coalesce(list_transform(current_release.tasks, lambda t: t.name), []) AS tasks,
         coalesce(list_transform(current_release.plans, lambda t: t.name), []) AS plans,
         homepage_url, current_release.supported AS supported, endorsement, module_group, premium,
         current_release.pdk AS pdk, CAST(coalesce(len(releases), 0) AS BIGINT) AS release_count,
         downloads, feedback_score, current_release.validation_score AS validation_score,
         coalesce(list_transform(releases, lambda r: r.version), []) AS releases,
         superseded_by.slug AS superseded_by, deprecated_for,
         {ts('deprecated_at')} AS deprecated_at, {ts('deleted_at')} AS deleted_at,
         current_release.metadata AS metadata, md5(current_release.metadata) AS _mmd5
  FROM registry_modules
  WHERE name IS NOT NULL AND owner.username IS NOT NULL AND slug IS NOT NULL AND uri IS NOT NULL
    AND created_at IS NOT NULL AND updated_at IS NOT NULL AND downloads IS NOT NULL
    AND {ts('created_at')} IS NOT NULL AND {ts('updated_at')} IS NOT NULL
    AND (deprecated_at IS NULL OR {ts('deprecated_at')} IS NOT NULL)
    AND (deleted_at IS NULL OR {ts('deleted_at')} IS NOT NULL)
),
modules AS (
  SELECT * EXCLUDE (rn, _f, _u, _d, _mmd5) FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY _f DESC NULLS LAST, _u DESC NULLS LAST,
      _d DESC NULLS LAST, created_at DESC NULLS LAST, name DESC NULLS LAST, owner DESC NULLS LAST,
      uri DESC NULLS LAST, deprecated_at DESC NULLS LAST, deleted_at DESC NULLS LAST,
      deprecated_for DESC NULLS LAST, superseded_by DESC NULLS LAST, endorsement DESC NULLS LAST,
      module_group DESC NULLS LAST, premium DESC NULLS LAST, homepage_url DESC NULLS LAST,
      feedback_score DESC NULLS LAST, releases DESC NULLS LAST, version DESC NULLS LAST, pdk DESC NULLS LAST,
      supported DESC NULLS LAST, validation_score DESC NULLS LAST, tasks DESC NULLS LAST,
      plans DESC NULLS LAST, _mmd5 DESC NULLS LAST) AS rn
    FROM modules_valid) WHERE rn = 1
),
community_modules AS (SELECT * FROM modules WHERE owner NOT IN {EXCLUDED_SQL}),
releases_checked AS (
  SELECT *, CASE
    WHEN module.name IS NULL THEN 'missing name'
    WHEN module.owner.username IS NULL THEN 'missing owner'
    WHEN version IS NULL THEN 'missing version'
    WHEN slug IS NULL THEN 'missing slug'
    WHEN uri IS NULL THEN 'missing uri'
    WHEN created_at IS NULL THEN 'missing created_at'
    WHEN updated_at IS NULL THEN 'missing updated_at'
    WHEN downloads IS NULL THEN 'missing downloads'
    WHEN file_uri IS NULL THEN 'missing file_uri'
    WHEN file_size IS NULL THEN 'missing file_size'
    WHEN metadata IS NULL THEN 'missing metadata'
    WHEN {ts('created_at')} IS NULL THEN 'bad timestamp created_at'
    WHEN {ts('updated_at')} IS NULL THEN 'bad timestamp updated_at'
    WHEN deleted_at IS NOT NULL AND {ts('deleted_at')} IS NULL THEN 'bad timestamp deleted_at'
    WHEN NOT json_valid(metadata) OR json_type(metadata) <> 'OBJECT' THEN 'bad metadata'
  END AS reason
  FROM registry_releases
),
releases_valid AS (
  SELECT fetched_at AS _f, {ts('updated_at')} AS _u, downloads AS _d,
         module.name AS name, module.owner.username AS owner, version, slug, uri,
         {ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at,
         {ts('deleted_at')} AS deleted_at, deleted_for,
         coalesce(list_transform(tasks, lambda t: t.name), []) AS tasks,
         coalesce(list_transform(plans, lambda t: t.name), []) AS plans,
         supported, pdk, tags, downloads, feedback_score, validation_score,
         file_uri, file_md5, file_sha256, file_size, metadata, md5(metadata) AS _rmd5
  FROM releases_checked WHERE reason IS NULL
),
releases AS (
  SELECT * EXCLUDE (rn, _f, _u, _d, _rmd5) FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY _f DESC NULLS LAST, _u DESC NULLS LAST,
      _d DESC NULLS LAST, created_at DESC NULLS LAST, validation_score DESC NULLS LAST,
      feedback_score DESC NULLS LAST, version DESC NULLS LAST, name DESC NULLS LAST, owner DESC NULLS LAST,
      uri DESC NULLS LAST, deleted_at DESC NULLS LAST, deleted_for DESC NULLS LAST, supported DESC NULLS LAST,
      pdk DESC NULLS LAST, file_uri DESC NULLS LAST, file_md5 DESC NULLS LAST, file_sha256 DESC NULLS LAST,
      file_size DESC NULLS LAST, tags DESC NULLS LAST, tasks DESC NULLS LAST, plans DESC NULLS LAST,
      _rmd5 DESC NULLS LAST) AS rn
    FROM releases_valid) WHERE rn = 1
),
community_releases AS (SELECT * FROM releases WHERE owner NOT IN {EXCLUDED_SQL}),
current_rel AS (
  SELECT m.slug AS module_slug, r.slug AS release_slug, r.owner, r.version, r.created_at,
         r.validation_score, r.metadata
  FROM community_modules m JOIN community_releases r ON r.slug = m.slug || '-' || m.releases[1]
  WHERE len(m.releases) > 0
),
mstats AS (
  SELECT owner, sum(validation_score) AS s, count(validation_score) AS n,
         max(created_at) AS newest, min(created_at) AS oldest
  FROM current_rel GROUP BY owner
),
module_impact AS (
  SELECT a.username, a.display_name, a.module_count,
         CAST(CASE WHEN coalesce(n, 0) > 0 THEN s // n ELSE 0 END AS BIGINT) AS average,
         CAST(CASE WHEN coalesce(n, 0) > 0 THEN s // n ELSE 0 END AS BIGINT) * a.module_count AS impact,
         newest AS newest_release, oldest AS oldest_release
  FROM community_authors a LEFT JOIN mstats ON a.username = mstats.owner
  WHERE a.module_count <> 0
),
rstats AS (
  SELECT owner, count(*) AS cnt, sum(validation_score) AS s, count(validation_score) AS n,
         max(created_at) AS newest, min(created_at) AS oldest,
         count(*) FILTER (WHERE {age('created_at')} > 730) AS old_n,
         count(*) FILTER (WHERE {age('created_at')} <= 547) AS new_n
  FROM community_releases GROUP BY owner
),
release_impact AS (
  SELECT a.username, a.display_name, a.module_count, a.release_count,
         CAST(CASE WHEN coalesce(n, 0) > 0 THEN s // n ELSE 0 END AS BIGINT) AS average,
         CAST(CASE WHEN coalesce(n, 0) > 0 THEN s // n ELSE 0 END AS BIGINT) * a.release_count AS impact,
         newest AS newest_release, oldest AS oldest_release,
         CAST(coalesce(cnt, 0) AS BIGINT) AS releases,
         CAST(coalesce(old_n, 0) AS BIGINT) AS old_releases,
         CAST(coalesce(new_n, 0) AS BIGINT) AS new_releases
  FROM community_authors a LEFT JOIN rstats ON a.username = rstats.owner
  WHERE a.module_count <> 0
),
graph_nodes AS (
  SELECT release_slug, owner,
         json_extract_string(metadata, '$.name') AS name,
         from_json(json_extract(metadata, '$.dependencies'), '[{{"name":"VARCHAR"}}]') AS deps
  FROM current_rel
),
graph_targets AS (
  SELECT name, min(release_slug) AS dst_release FROM graph_nodes WHERE name IS NOT NULL GROUP BY name
),
graph_edges AS (
  SELECT d.src_release, d.src_name, t.dst_release, t.name AS dst_name
  FROM (SELECT release_slug AS src_release, name AS src_name, unnest(deps) AS dep FROM graph_nodes) d
  JOIN graph_targets t ON t.name = regexp_replace(d.dep.name, '^([^/]*)/', '\\1-')
  WHERE d.dep.name IS NOT NULL
),
module_deps AS (
  SELECT n.release_slug, n.name, n.owner,
         CAST(coalesce(e.cnt, 0) AS BIGINT) AS dependants,
         coalesce(e.names, []) AS dependant_names
  FROM graph_nodes n LEFT JOIN (
    SELECT dst_release, count(*) AS cnt, list_sort(list(src_name), 'ASC', 'NULLS FIRST') AS names
    FROM graph_edges GROUP BY dst_release) e ON e.dst_release = n.release_slug
),
author_deps AS (
  SELECT a.username, a.display_name, CAST(coalesce(x.avg_d, 0.0) AS DOUBLE) AS average_dependants,
         a.module_count, a.release_count
  FROM community_authors a LEFT JOIN (
    SELECT owner, avg(dependants) AS avg_d FROM module_deps WHERE dependants > 0 GROUP BY owner
  ) x ON x.owner = a.username
  WHERE a.module_count <> 0
),
top_connected AS (
  SELECT row_number() OVER (ORDER BY average_dependants DESC, username) AS position, username,
         display_name, average_dependants, CAST(floor(average_dependants) AS BIGINT) AS shown_average,
         module_count, release_count
  FROM author_deps ORDER BY average_dependants DESC, username LIMIT 20
)"""


def histogram_sql(source: str, value: str, width: float, where: str = "TRUE") -> str:
    """Continuation of REGISTRY_CTES computing a dense histogram."""
    return f""",
hv AS (SELECT CAST({value} AS DOUBLE) AS x FROM {source} WHERE {where}),
hn AS (SELECT x FROM hv WHERE x IS NOT NULL),
hw AS (SELECT least({float(width)}, CAST(count(*) AS DOUBLE)) AS w FROM hn),
hb AS (SELECT CAST(floor(x / w) AS BIGINT) AS i, count(*) AS c FROM hn, hw GROUP BY 1),
hr AS (SELECT unnest(range(lo, hi + 1)) AS i FROM (SELECT min(i) AS lo, max(i) AS hi FROM hb) WHERE lo IS NOT NULL)
SELECT hr.i * hw.w AS bin_start, CAST(coalesce(hb.c, 0) AS BIGINT) AS count
FROM hr CROSS JOIN hw LEFT JOIN hb ON hb.i = hr.i ORDER BY 1"""


def top_sql(source: str, order: str, columns: str, k: int = 20) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {order}) AS position, {columns}
FROM {source} ORDER BY {order} LIMIT {k}"""


# ------------------------------------------------------------ metadata SQL
# Column expressions over a table with a ``metadata`` text column.

_COMPARATOR_RE = (
    r"^(<=|>=|<|>|=|~|\^)?v?(\d+|[xX*])(?:\.(\d+|[xX*]))?(?:\.(\d+|[xX*]))?"
    r"(?:-[0-9A-Za-z.-]+)?(?:\+[0-9A-Za-z.-]+)?$"
)
_INF = "[1000000000000000, 0, 0]"


def _parse_range_sql(rng: str) -> str:
    """Range text -> list of alternatives, each a list of {valid, low, high}."""
    re_ = _COMPARATOR_RE
    parts = (
        f"{{'valid': regexp_matches(c, '{re_}'), 'op': regexp_extract(c, '{re_}', 1), "
        f"'a': TRY_CAST(regexp_extract(c, '{re_}', 2) AS BIGINT), "
        f"'b': TRY_CAST(regexp_extract(c, '{re_}', 3) AS BIGINT), "
        f"'c': TRY_CAST(regexp_extract(c, '{re_}', 4) AS BIGINT)}}"
    )
    norm = (
        "CASE WHEN trim(regexp_replace(regexp_replace(trim(x), '(<=|>=|<|>|=|~|\\^)\\s+', '\\1', 'g'),"
        " '^(\\S+)\\s+-\\s+(\\S+)$', '>=\\1 <=\\2')) = '' THEN '*' ELSE "
        "trim(regexp_replace(regexp_replace(trim(x), '(<=|>=|<|>|=|~|\\^)\\s+', '\\1', 'g'),"
        " '^(\\S+)\\s+-\\s+(\\S+)$', '>=\\1 <=\\2')) END"
    )
    low = ("CASE WHEN p.a IS NULL THEN [0, 0, 0] WHEN p.b IS NULL THEN [p.a, 0, 0] "
           "WHEN p.c IS NULL THEN [p.a, p.b, 0] ELSE [p.a, p.b, p.c] END")
    high = (f"CASE WHEN p.a IS NULL THEN {_INF} WHEN p.b IS NULL THEN [p.a + 1, 0, 0] "
            "WHEN p.c IS NULL THEN [p.a, p.b + 1, 0] ELSE [p.a, p.b, p.c + 1] END")
    tilde = f"CASE WHEN p.a IS NULL THEN {_INF} WHEN p.b IS NULL THEN [p.a + 1, 0, 0] ELSE [p.a, p.b + 1, 0] END"
    caret = f"CASE WHEN p.a IS NULL THEN {_INF} ELSE [p.a + 1, 0, 0] END"
    lower = f"CASE WHEN p.op = '>' THEN {high} WHEN p.op IN ('<', '<=') THEN [0, 0, 0] ELSE {low} END"
    upper = (f"CASE WHEN p.op IN ('>=', '>') THEN {_INF} WHEN p.op = '<' THEN {low} "
             f"WHEN p.op = '~' THEN {tilde} WHEN p.op = '^' THEN {caret} ELSE {high} END")
    return (
        f"list_transform(list_transform(string_split_regex({rng}, '\\|\\|'), "
        f"lambda x: list_transform(string_split_regex({norm}, '\\s+'), lambda c: {parts})), "
        f"lambda ps: list_transform(ps, lambda p: {{'valid': p.valid, 'low': {lower}, 'high': {upper}}}))"
    )


PROBES = [("2x", "[2, 99, 99]"), ("3x", "[3, 99, 99]"), ("4x", "[4, 99, 99]"), ("5x", "[5, 99, 99]"),
          ("6x", "[6, 99, 99]"), ("99x", "[99, 99, 99]")]


def platform_flags_sql(rng: str, parsed: str) -> str:
    """The six platform_* flag columns from a range column and its parse."""
    valid = f"list_bool_and(list_transform({parsed}, lambda cs: list_bool_and(list_transform(cs, lambda i: i.valid))))"
    cols = []
    for key, probe in PROBES:
        hit = (f"list_bool_or(list_transform({parsed}, lambda cs: list_bool_and(list_transform(cs, "
               f"lambda i: i.low <= {probe} AND {probe} < i.high))))")
        cols.append(f"CASE WHEN {rng} IS NULL OR NOT {valid} THEN NULL ELSE {hit} END AS platform_{key}")
    return ",\n  ".join(cols)


def range_sql(meta: str = "metadata") -> str:
    return (f"CASE WHEN json_valid({meta}) THEN (list_filter(from_json(json_extract({meta}, '$.requirements'), "
            f"'[{{\"name\":\"VARCHAR\",\"version_requirement\":\"VARCHAR\"}}]'), "
            f"lambda r: r.name = 'platform'))[1].version_requirement END")


def metadata_fields_sql(meta: str = "metadata") -> str:
    """license, source, project_page, issues_url, operatingsystem, dependencies."""
    deps = f"from_json(json_extract({meta}, '$.dependencies'), '[{{\"name\":\"VARCHAR\"}}]')"
    oss = f"from_json(json_extract({meta}, '$.operatingsystem_support'), '[{{\"operatingsystem\":\"VARCHAR\"}}]')"
    fields = ", ".join(
        f"CASE WHEN json_valid({meta}) THEN json_extract_string({meta}, '$.{k}') END AS {k}"
        for k in ("license", "source", "project_page", "issues_url")
    )
    return (
        f"{fields},\n"
        f"  CASE WHEN json_valid({meta}) THEN coalesce(list_transform({oss}, lambda o: o.operatingsystem), []) "
        f"ELSE [] END AS operatingsystem,\n"
        f"  CASE WHEN NOT json_valid({meta}) OR {deps} IS NULL THEN [] "
        f"WHEN list_bool_or(list_transform({deps}, lambda d: d.name IS NULL)) THEN [] "
        f"ELSE list_transform({deps}, lambda d: regexp_replace(d.name, '^([^/]*)/', '\\1-')) END AS dependencies"
    )


def with_platform_sql(source: str, keep: str) -> str:
    """CTE continuation: ``pf`` = ``source`` rows with metadata fields and flags."""
    return f""",
pm AS (SELECT {keep}, {metadata_fields_sql()}, {range_sql()} AS platform_range FROM {source}),
pp AS (SELECT *, {_parse_range_sql('platform_range')} AS _parsed FROM pm),
pf AS (SELECT * EXCLUDE (_parsed), {platform_flags_sql('platform_range', '_parsed')} FROM pp)"""
