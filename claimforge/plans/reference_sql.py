"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the stored tables as views under their own names.  Tests
run these on small tables and compare them with the Spark jobs of the same name.
"""

from __future__ import annotations

from claimforge.functions.text import WHITESPACE_CHARS
from claimforge.operators.audits import MAX_COLUMNS, MIN_COLUMNS

# The white-space set of the Spark jobs, spelled as a DuckDB string expression.
WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)


def _strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def _missing(expr: str) -> str:
    return (
        f"({expr} IS NULL OR lower({_strip(expr)}) IN "
        "('', 'not found', 'n/a', 'na', 'unknown', 'null', 'none', '-'))"
    )


CURRENT_CLAIMS = f"""
WITH docs AS (
    SELECT *, lower({_strip('provider')}) AS prov,
           row_number() OVER (PARTITION BY entity_id, lower({_strip('provider')})
                              ORDER BY generated_at DESC, doc_id DESC) AS rn
    FROM payloads
), cur AS (
    SELECT * FROM docs WHERE rn = 1
), ex AS (
    SELECT entity_id, prov AS provider, doc_id, generated_at,
           unnest(rows) AS r, generate_subscripts(rows, 1) AS row_pos
    FROM cur
), claims AS (
    SELECT entity_id, provider,
           CASE provider WHEN 'groq' THEN 1 WHEN 'baseten' THEN 2 WHEN 'gemini' THEN 3 ELSE 4 END AS source_rank,
           doc_id, CAST(row_pos AS INTEGER) AS row_pos, r.id AS raw_id,
           CASE WHEN regexp_full_match({_strip('r.id')}, '[0-9]+')
                THEN TRY_CAST({_strip('r.id')} AS BIGINT) END AS field_id,
           r.category AS category, r.a_c AS a_c, r.parameter AS parameter,
           r.research_output AS value, r.source AS source, generated_at
    FROM ex
)"""

CATALOG = f"""
catalog AS (
    SELECT sr_no AS field_id, {_strip('parameter')} AS label, {_strip('category')} AS category,
           CASE WHEN lower({_strip('a_c')}) = 'atomic' THEN 'Atomic'
                WHEN lower({_strip('a_c')}) = 'composite' THEN 'Composite'
                WHEN a_c IS NULL OR {_strip('a_c')} = ''
                     THEN CASE WHEN contains(lower(granularity), 'one to many') THEN 'Composite' ELSE 'Atomic' END
                ELSE {_strip('a_c')} END AS cardinality
    FROM field_catalog
)"""

EXPLODE_PAYLOADS = CURRENT_CLAIMS + """
SELECT * FROM claims
"""

GOLDEN = CURRENT_CLAIMS + "," + CATALOG + f""",
scored AS (
    SELECT c.*,
           CASE WHEN {_missing('c.value')} THEN -1
                WHEN k.cardinality = 'Atomic' THEN 1
                ELSE len(list_filter(list_transform(string_split(c.value, ';'), lambda x: {_strip('x')}),
                                     lambda x: x <> '')) END AS sc,
           CASE WHEN {_missing('c.value')} THEN -1 ELSE length({_strip('c.value')}) END AS sl,
           CASE WHEN {_missing('c.value')} THEN -1
                WHEN {_strip("coalesce(c.source, '')")} <> '' THEN 1 ELSE 0 END AS ss
    FROM claims c JOIN catalog k USING (field_id)
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY entity_id, field_id
                                     ORDER BY sc DESC, sl DESC, ss DESC, source_rank, provider, row_pos) AS pick
        FROM scored
    ) WHERE pick = 1
), golden AS (
    SELECT e.entity_id, k.field_id,
           CASE WHEN w.doc_id IS NOT NULL THEN w.category ELSE k.category END AS category,
           CASE WHEN w.doc_id IS NOT NULL THEN w.a_c ELSE k.cardinality END AS a_c,
           CASE WHEN w.doc_id IS NOT NULL THEN w.parameter ELSE k.label END AS parameter,
           CASE WHEN w.doc_id IS NOT NULL THEN w.value ELSE 'Not Found' END AS value,
           CASE WHEN w.doc_id IS NOT NULL THEN w.source ELSE '' END AS source,
           w.doc_id IS NOT NULL AS has_candidate, w.provider AS win_provider
    FROM entities e CROSS JOIN catalog k
    LEFT JOIN winners w ON w.entity_id = e.entity_id AND w.field_id = k.field_id
)"""

CONSOLIDATE_PAYLOADS = GOLDEN + """
SELECT entity_id, field_id, category, a_c, parameter, value, source FROM golden
"""

SOURCE_WIN_SHARE = GOLDEN + """
SELECT source, count(*) AS wins, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE NOT has_candidate) AS placeholders
FROM golden GROUP BY source
"""

FIELD_FILL_RATES = GOLDEN + f"""
SELECT field_id, count(*) AS entities, count(*) FILTER (WHERE NOT {_missing('value')}) AS filled,
       count(*) FILTER (WHERE NOT has_candidate) AS placeholders,
       count(*) FILTER (WHERE NOT {_missing('value')}) / count(*) AS fill_rate
FROM golden GROUP BY field_id
"""

CHECK_SOURCE_COVERAGE = CURRENT_CLAIMS + """
SELECT 'provider_without_output' AS "check", p AS provider, CAST(NULL AS BIGINT) AS entity_id
FROM (VALUES ('groq'), ('baseten'), ('gemini')) t(p)
WHERE p NOT IN (SELECT prov FROM cur)
UNION ALL
SELECT 'entity_without_claims', NULL, e.entity_id FROM entities e
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.entity_id = e.entity_id AND len(cur.rows) > 0)
"""

ENTITIES_NEEDING_REFRESH = CURRENT_CLAIMS + """,
last AS (SELECT entity_id, max(generated_at) AS last_doc FROM cur GROUP BY entity_id),
flagged AS (
    SELECT e.entity_id,
           CASE WHEN l.last_doc IS NULL THEN 'no_documents'
                WHEN r.updated_at IS NULL THEN 'no_record'
                WHEN l.last_doc > r.updated_at THEN 'newer_documents' END AS reason,
           l.last_doc, r.updated_at AS stored_at
    FROM entities e LEFT JOIN last l ON l.entity_id = e.entity_id
    LEFT JOIN record_store r ON r.company_id = e.entity_id
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

RESUME_PENDING_REQUESTS = f"""
WITH r AS (
    SELECT DISTINCT entity_id, lower({_strip('provider')}) AS provider, response_id, requested_at,
           response_text, error
    FROM responses WHERE kind = 'generate'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id, provider ORDER BY requested_at DESC, response_id DESC) AS rk
    FROM r
), stats AS (
    SELECT entity_id, provider,
           count(*) FILTER (WHERE error IS NULL AND response_text IS NOT NULL) AS ok,
           count(DISTINCT response_id) AS attempts,
           max(CASE WHEN rk = 1 THEN error END) AS last_error
    FROM ranked GROUP BY entity_id, provider
)
SELECT e.entity_id, p.provider, coalesce(s.attempts, 0) AS attempts, s.last_error
FROM entities e CROSS JOIN (VALUES ('groq'), ('baseten'), ('gemini')) p(provider)
LEFT JOIN stats s ON s.entity_id = e.entity_id AND s.provider = p.provider
WHERE coalesce(s.ok, 0) = 0
"""

CHECK_ID_COVERAGE = f"""
WITH lines AS (
    SELECT {_strip('company_name')} AS c, {_strip('id')} AS i FROM golden_exports
    WHERE {_strip('company_name')} <> ''
), ids AS (SELECT list(sr_no ORDER BY sr_no) AS cat FROM field_catalog),
per AS (
    SELECT c,
           count(*) FILTER (WHERE NOT regexp_full_match(i, '[0-9]+')) AS non_numeric,
           coalesce(list_distinct(list(TRY_CAST(i AS BIGINT)) FILTER (WHERE regexp_full_match(i, '[0-9]+'))), []) AS got
    FROM lines GROUP BY c
)
SELECT c AS company_name, len(got) AS distinct_ids, non_numeric,
       list_sort(list_filter(cat, lambda x: NOT list_contains(got, x)))[1:10] AS missing_ids,
       list_sort(list_filter(got, lambda x: NOT list_contains(cat, x)))[1:10] AS extra_ids,
       non_numeric = 0 AND len(list_filter(cat, lambda x: NOT list_contains(got, x))) = 0
           AND len(list_filter(got, lambda x: NOT list_contains(cat, x))) = 0 AS passed
FROM per, ids
UNION ALL
SELECT NULL, 0, 0, [], [], false WHERE NOT EXISTS (SELECT 1 FROM golden_exports)
"""

AUDIT_MIX_TOTALS = f"""
WITH cells AS (
    SELECT company_id, revenue_mix AS raw, {_strip('revenue_mix')} AS v,
           list_transform(regexp_extract_all({_strip('revenue_mix')}, '[-+]?\\d[\\d,]*(\\.\\d+)?'),
                          lambda x: CAST(replace(x, ',', '') AS DOUBLE)) AS nums
    FROM profiles
), judged AS (
    SELECT *, CASE WHEN len(nums) > 0 THEN list_sum(nums) END AS t,
           CASE WHEN len(nums) < 2 THEN 'too_few_parts'
                WHEN abs(list_sum(nums) - 100) < 1e-9 THEN 'ok'
                WHEN list_sum(nums) > 100 THEN 'over_100' ELSE 'under_100' END AS why
    FROM cells
)
SELECT company_id, 'revenue_mix' AS column_name, 'sum_100' AS rule,
       CASE WHEN raw IS NULL OR v = '' THEN 'SKIPPED' WHEN why = 'ok' THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN raw IS NULL OR v = '' THEN NULL ELSE why END AS reason,
       CASE WHEN raw IS NULL OR v = '' THEN NULL ELSE t END AS total,
       v AS value
FROM judged
"""

RENDER_CLAIM_TABLES = f"""
WITH docs AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id, lower({_strip('provider')})
                                 ORDER BY generated_at DESC, doc_id DESC) AS rn
    FROM payloads
)
SELECT doc_id, entity_id, lower({_strip('provider')}) AS provider,
       '| ID | Category | A/C | Parameter | Research Output / Data | Source |' || chr(10) ||
       '| --- | --- | --- | --- | --- | --- |' ||
       CASE WHEN len(rows) > 0 THEN chr(10) || array_to_string(list_transform(rows, lambda r:
           '| ' || concat_ws(' | ',
               {_strip("regexp_replace(coalesce(r.id, ''), '[\\r\\n]', ' ', 'g')")},
               {_strip("regexp_replace(coalesce(r.category, ''), '[\\r\\n]', ' ', 'g')")},
               {_strip("regexp_replace(coalesce(r.a_c, ''), '[\\r\\n]', ' ', 'g')")},
               {_strip("regexp_replace(coalesce(r.parameter, ''), '[\\r\\n]', ' ', 'g')")},
               {_strip("regexp_replace(coalesce(r.research_output, ''), '[\\r\\n]', ' ', 'g')")},
               {_strip("regexp_replace(coalesce(r.source, ''), '[\\r\\n]', ' ', 'g')")}) || ' |'), chr(10))
       ELSE '' END AS markdown
FROM docs WHERE rn = 1
"""

SUPERSEDED_PAYLOADS = f"""
WITH docs AS (
    SELECT doc_id, entity_id, lower({_strip('provider')}) AS provider, generated_at FROM payloads
), ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY entity_id, provider
                                        ORDER BY generated_at DESC, doc_id DESC) AS cur_doc,
              first_value(generated_at) OVER (PARTITION BY entity_id, provider
                                              ORDER BY generated_at DESC, doc_id DESC) AS cur_at
    FROM docs
)
SELECT doc_id, entity_id, provider, generated_at, cur_doc AS superseded_by, doc_id > cur_doc AS late,
       CAST(floor((epoch_us(cur_at) - epoch_us(generated_at)) / 1000000) AS BIGINT) AS age_seconds
FROM ranked WHERE doc_id <> cur_doc
"""

AUDIT_LENGTHS = f"""
WITH cells AS (
    SELECT company_id, 'short_name' AS column_name, short_name AS v, NULL AS lo, 50 AS hi FROM profiles
    UNION ALL SELECT company_id, 'overview_text', overview_text, 200, 500 FROM profiles
    UNION ALL SELECT company_id, 'mission_statement', mission_statement, NULL, 500 FROM profiles
    UNION ALL SELECT company_id, 'core_value_proposition', core_value_proposition, NULL, 2000 FROM profiles
    UNION ALL SELECT company_id, 'sustainability_csr', sustainability_csr, NULL, 2000 FROM profiles
    UNION ALL SELECT company_id, 'crisis_behavior', crisis_behavior, NULL, 2000 FROM profiles
)
SELECT company_id, column_name, 'length' AS rule,
       CASE WHEN v IS NULL OR {_strip('v')} = '' THEN 'SKIPPED'
            WHEN length(v) <= hi AND (lo IS NULL OR length(v) >= lo) THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN v IS NULL OR {_strip('v')} = '' THEN NULL ELSE CAST(length(v) AS INTEGER) END AS length,
       v AS value
FROM cells
"""

ACCEPTANCE = CURRENT_CLAIMS + f""",
cat AS (
    SELECT sr_no AS field_id, coalesce(contains(lower(nullability), 'not null'), false) AS required
    FROM field_catalog
), shaped AS (
    SELECT c.*, d.error,
           c.category IS NOT NULL
           AND coalesce(lower({_strip('c.a_c')}) IN ('atomic', 'composite'), false)
           AND NOT (c.parameter IS NULL OR {_strip('c.parameter')} = '')
           AND NOT (c.value IS NULL OR {_strip('c.value')} = '')
           AND NOT (c.source IS NULL OR {_strip('c.source')} = '') AS wf
    FROM claims c JOIN cur d ON d.doc_id = c.doc_id
), ranked AS (
    SELECT s.*, k.field_id IS NOT NULL AS known, coalesce(k.required, false) AS required,
           CASE WHEN s.wf THEN row_number() OVER (PARTITION BY s.doc_id, s.field_id, s.wf ORDER BY s.row_pos) END AS nth
    FROM shaped s LEFT JOIN cat k ON k.field_id = s.field_id
    WHERE s.error IS NULL AND s.field_id IS NOT NULL
)"""

ISSUES = ACCEPTANCE + f""",
row_issues AS (
    SELECT entity_id, provider, doc_id, field_id, row_pos,
           CASE WHEN NOT wf THEN 'malformed'
                WHEN NOT known THEN 'unknown_id'
                WHEN nth > 1 THEN 'duplicate_row'
                WHEN required AND {_missing('value')} THEN 'required_missing' END AS code
    FROM ranked
), issues AS (
    SELECT * FROM row_issues WHERE code IS NOT NULL
    UNION ALL
    SELECT d.entity_id, d.prov, d.doc_id, k.field_id, NULL, 'missing_row'
    FROM cur d CROSS JOIN cat k
    WHERE d.error IS NULL
      AND NOT EXISTS (SELECT 1 FROM ranked r WHERE r.doc_id = d.doc_id AND r.field_id = k.field_id AND r.wf)
    UNION ALL
    SELECT entity_id, prov, doc_id, NULL, NULL, 'provider_error' FROM cur WHERE error IS NOT NULL
)"""

RELAXED_CLAIM_ISSUES = ISSUES + """
SELECT entity_id, provider, doc_id, field_id, row_pos, code FROM issues
"""

SUMMARIZE_ISSUES = ISSUES + """,
documents AS (
    SELECT 'document' AS level, d.entity_id, d.prov AS provider, count(i.code) AS issue_count,
           coalesce(list(CASE WHEN i.field_id IS NULL THEN i.code ELSE 'ID ' || i.field_id || ': ' || i.code END
                         ORDER BY i.field_id NULLS FIRST, i.row_pos NULLS FIRST, i.code)
                    FILTER (WHERE i.code IS NOT NULL), []) AS messages
    FROM cur d LEFT JOIN issues i ON i.doc_id = d.doc_id
    GROUP BY d.doc_id, d.entity_id, d.prov
), per_entity AS (
    SELECT 'entity' AS level, e.entity_id, CAST(NULL AS VARCHAR) AS provider,
           coalesce(sum(d.issue_count), 0) AS issue_count, CAST(NULL AS VARCHAR[]) AS messages
    FROM entities e LEFT JOIN documents d ON d.entity_id = e.entity_id
    GROUP BY e.entity_id
)
SELECT level, entity_id, provider, issue_count, issue_count = 0 AS passed, messages FROM documents
UNION ALL
SELECT level, entity_id, provider, issue_count, issue_count = 0, messages FROM per_entity
UNION ALL
SELECT 'run', NULL, NULL, coalesce(sum(issue_count), 0), coalesce(sum(issue_count), 0) = 0, NULL FROM per_entity
"""

CHECK_ENUMS = ACCEPTANCE + "," + CATALOG + f""",
patterns AS (
    SELECT sr_no AS field_id,
           regexp_extract(regexp_replace({_strip('regex_pattern')}, '^`+|`+$', '', 'g'), '^\\^\\(([^)]+)\\)\\$$', 1) AS inner_text
    FROM field_catalog
), enums AS (
    SELECT field_id, list_transform(string_split(inner_text, '|'), lambda a: {_strip('a')}) AS enum_values
    FROM patterns
    WHERE inner_text <> ''
      AND list_bool_and(list_transform(string_split(inner_text, '|'),
              lambda a: regexp_matches(a, '\\pL') AND NOT regexp_matches(a, '[\\\\^$.|?*+()\\[\\]{{}}]')))
), accepted AS (
    SELECT r.*, k.cardinality, e.enum_values
    FROM ranked r JOIN catalog k ON k.field_id = r.field_id JOIN enums e ON e.field_id = r.field_id
    WHERE r.wf AND r.nth = 1 AND NOT {_missing('r.value')}
), parts AS (
    SELECT *, CASE WHEN cardinality = 'Atomic' THEN [{_strip('value')}]
                   ELSE list_filter(list_transform(string_split(value, ';'), lambda x: {_strip('x')}), lambda x: x <> '')
              END AS ps
    FROM accepted
), each_part AS (
    SELECT entity_id, provider, doc_id, field_id, row_pos, enum_values, unnest(ps) AS bad_value FROM parts
)
SELECT entity_id, provider, doc_id, field_id, row_pos, bad_value FROM each_part
WHERE NOT list_contains(enum_values, bad_value)
"""

# The golden-row CTEs without the shared claim CTEs, to append after another query's CTEs.
GOLDEN_TAIL = GOLDEN[len(CURRENT_CLAIMS) + 1:]

PROVIDER_SCORECARD = ISSUES + "," + GOLDEN_TAIL + f""",
docs_p AS (
    SELECT prov AS provider, count(*) AS documents, count(*) FILTER (WHERE error IS NOT NULL) AS failed
    FROM cur GROUP BY prov
), claims_p AS (
    SELECT provider, count(*) AS claims, count(*) FILTER (WHERE {_missing('value')}) AS missing_claims
    FROM claims GROUP BY provider
), issues_p AS (SELECT provider, count(*) AS n FROM issues GROUP BY provider),
wins_p AS (SELECT win_provider AS provider, count(*) AS wins FROM golden WHERE has_candidate GROUP BY win_provider)
SELECT d.provider, d.documents, d.failed, coalesce(c.claims, 0) AS claims,
       coalesce(c.missing_claims, 0) AS missing_claims, coalesce(i.n, 0) AS issues, coalesce(w.wins, 0) AS wins,
       CASE WHEN coalesce(c.claims, 0) > 0 THEN c.missing_claims / c.claims END AS missing_rate
FROM docs_p d
LEFT JOIN claims_p c ON c.provider = d.provider
LEFT JOIN issues_p i ON i.provider = d.provider
LEFT JOIN wins_p w ON w.provider = d.provider
"""

SOURCE_DISAGREEMENT = CURRENT_CLAIMS + f""",
present AS (
    SELECT entity_id, field_id, provider, lower(regexp_replace({_strip('value')}, '\\s+', ' ', 'g')) AS v
    FROM claims
    WHERE field_id IN (SELECT sr_no FROM field_catalog) AND NOT {_missing('value')}
)
SELECT entity_id, field_id, CAST(count(DISTINCT provider) AS INTEGER) AS providers_with_value,
       CAST(count(DISTINCT v) AS INTEGER) AS distinct_values, count(DISTINCT v) > 1 AS conflict
FROM present GROUP BY entity_id, field_id
"""

UNPIVOT_PROFILES = CATALOG.replace("catalog AS (", "WITH catalog AS (", 1) + """,
cells AS (
    UNPIVOT (SELECT * FROM profiles) ON COLUMNS(* EXCLUDE company_id) INTO NAME column_name VALUE v
), present_columns AS (
    SELECT column_name FROM (DESCRIBE profiles) WHERE column_name <> 'company_id'
), grid AS (
    SELECT p.company_id, k.field_id, k.category, k.cardinality, k.label, f.export_name
    FROM profiles p CROSS JOIN catalog k JOIN field_catalog f ON f.sr_no = k.field_id
    WHERE f.export_name IN (SELECT column_name FROM present_columns)
)
SELECT g.company_id, g.field_id, g.category, g.cardinality AS a_c, g.label AS parameter,
       coalesce(c.v, '') AS value, 'workbook' AS source
FROM grid g LEFT JOIN cells c ON c.company_id = g.company_id AND c.column_name = g.export_name
"""

BATCH_PROGRESS = CURRENT_CLAIMS + """,
per_entity AS (
    SELECT entity_id, count(*) AS docs,
           count(DISTINCT CASE WHEN error IS NULL AND prov IN ('groq', 'baseten', 'gemini') THEN prov END) AS ok_providers
    FROM cur GROUP BY entity_id
), pending AS (
""" + RESUME_PENDING_REQUESTS.strip().replace("WITH r AS (", "SELECT entity_id, count(*) AS n FROM (WITH r AS (", 1) + """
    ) GROUP BY entity_id
)
SELECT e.batch, count(*) AS entities,
       count(*) FILTER (WHERE p.docs > 0) AS with_documents,
       count(*) FILTER (WHERE p.ok_providers = 3) AS complete,
       count(*) FILTER (WHERE e.entity_id IN (SELECT company_id FROM record_store)) AS stored,
       coalesce(sum(q.n), 0) AS pending_requests
FROM entities e LEFT JOIN per_entity p ON p.entity_id = e.entity_id LEFT JOIN pending q ON q.entity_id = e.entity_id
GROUP BY e.batch
"""

ASSIGN_COMPANY_IDS = f"""
WITH companies AS (
    SELECT {_strip('company_name')} AS company_name, min(line_no) AS first_line_no
    FROM golden_exports WHERE {_strip('company_name')} <> '' GROUP BY 1
), stored AS (
    SELECT {_strip('source_company_name')} AS company_name, min(company_id) AS stored_id
    FROM record_store WHERE source_company_name IS NOT NULL GROUP BY 1
), top AS (SELECT coalesce(max(company_id), 0) AS m FROM record_store)
SELECT c.company_name,
       coalesce(s.stored_id, (SELECT m FROM top)
                + row_number() OVER (PARTITION BY s.stored_id IS NULL ORDER BY c.first_line_no)) AS company_id,
       s.stored_id IS NOT NULL AS reused, c.first_line_no
FROM companies c LEFT JOIN stored s ON s.company_name = c.company_name
"""

MIGRATE_GOLDEN_EXPORTS = f"""
WITH ids AS ({ASSIGN_COMPANY_IDS}), lines AS (
    SELECT {_strip('company_name')} AS company_name, TRY_CAST({_strip('id')} AS BIGINT) AS field_id, research_output,
           row_number() OVER (PARTITION BY {_strip('company_name')}, TRY_CAST({_strip('id')} AS BIGINT) ORDER BY line_no DESC) AS rn
    FROM golden_exports WHERE regexp_full_match({_strip('id')}, '[0-9]+')
), cells AS (
    SELECT i.company_id, i.company_name, k.sr_no, k.export_name, coalesce({_strip('l.research_output')}, '') AS cell
    FROM ids i CROSS JOIN field_catalog k
    LEFT JOIN lines l ON l.company_name = i.company_name AND l.field_id = k.sr_no AND l.rn = 1
), records AS (
    SELECT company_id, company_name,
           list(CASE WHEN export_name = 'name' AND cell = '' THEN company_name ELSE cell END ORDER BY sr_no) AS cells
    FROM cells GROUP BY ALL
)
SELECT coalesce(r.company_id, s.company_id) AS company_id, coalesce(r.company_name, s.source_company_name) AS source_company_name,
       r.company_id IS NOT NULL AS migrated, r.cells,
       CASE WHEN s.company_id IS NULL THEN TIMESTAMP '2027-01-01' ELSE s.created_at END AS created_at,
       CASE WHEN r.company_id IS NULL THEN s.updated_at ELSE TIMESTAMP '2027-01-01' END AS updated_at
FROM record_store s FULL JOIN records r ON r.company_id = s.company_id
"""

AUDIT_RECORD_FILL = """
WITH cells AS (
    UNPIVOT (SELECT * FROM profiles) ON COLUMNS(* EXCLUDE company_id) INTO NAME column_name VALUE v
), filled AS (
    SELECT company_id, count(*) FILTER (WHERE v <> '') AS n FROM cells GROUP BY company_id
)
SELECT p.company_id, CAST(coalesce(f.n, 0) AS INTEGER) AS populated,
       CASE WHEN coalesce(f.n, 0) >= 20 THEN 'PASS' ELSE 'FAIL' END AS status
FROM profiles p LEFT JOIN filled f ON f.company_id = p.company_id
"""

AUDIT_TYPES = f"""
WITH classes(column_name, expected_class) AS (
    VALUES ('name', 'string'), ('short_name', 'string'), ('category', 'string'), ('employee_size', 'string'),
           ('focus_sectors', 'string'), ('offerings_description', 'string'), ('key_competitors', 'string'),
           ('technology_partners', 'string'), ('overview_text', 'string'), ('recent_news', 'string'),
           ('office_locations', 'string'), ('employee_turnover', 'string'), ('logo_url', 'string'),
           ('incorporation_year', 'integer'), ('office_count', 'integer'),
           ('annual_revenue', 'number'), ('valuation', 'number'), ('website_rating', 'number')
), cells AS (
    UNPIVOT (SELECT * FROM profiles) ON COLUMNS(* EXCLUDE company_id) INTO NAME column_name VALUE v
), typed AS (
    SELECT c.company_id, c.column_name, k.expected_class,
           CASE WHEN regexp_full_match({_strip('c.v')}, '[-+]?[0-9]+') THEN 'integer'
                WHEN regexp_full_match({_strip('c.v')}, '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?') THEN 'number'
                WHEN lower({_strip('c.v')}) IN ('true', 'false') THEN 'boolean'
                ELSE 'string' END AS t
    FROM cells c JOIN classes k ON k.column_name = c.column_name
    WHERE c.v IS NOT NULL AND {_strip('c.v')} <> ''
), judged AS (
    SELECT *, CASE expected_class WHEN 'string' THEN t = 'string' WHEN 'integer' THEN t = 'integer'
                                  ELSE t IN ('integer', 'number') END AS fits
    FROM typed
)
SELECT k.column_name, k.expected_class, count(j.company_id) AS checked,
       count(j.company_id) FILTER (WHERE NOT j.fits) AS violations,
       min(j.company_id) FILTER (WHERE NOT j.fits) AS first_bad_company_id,
       CASE WHEN count(j.company_id) FILTER (WHERE NOT j.fits) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM classes k LEFT JOIN judged j ON j.column_name = k.column_name
GROUP BY k.column_name, k.expected_class
"""

AUDIT_URL_LIVENESS = f"""
WITH raw AS (
    SELECT unnest([logo_url, website_url, linkedin_url, facebook_url, instagram_url, marketing_video_url]) AS v,
           false AS handle
    FROM profiles
    UNION ALL
    SELECT twitter_handle, true FROM profiles
), urls AS (
    SELECT DISTINCT CASE WHEN handle AND NOT starts_with({_strip('v')}, 'http')
                         THEN 'https://x.com/' || regexp_replace({_strip('v')}, '^@', '')
                         ELSE {_strip('v')} END AS url
    FROM raw WHERE v IS NOT NULL AND {_strip('v')} <> ''
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk FROM url_fetches
    ) WHERE rk = 1
), joined AS (
    SELECT u.url, l.status_code, l.final_url, l.body_head, l.error, l.url IS NOT NULL AS has_fetch,
           starts_with(u.url, 'http://') OR starts_with(u.url, 'https://') AS scheme_ok,
           coalesce(fd.status_code = 200, false) OR coalesce(rs.status_code = 200, false) AS feed
    FROM urls u
    LEFT JOIN latest l ON l.url = u.url
    LEFT JOIN latest fd ON fd.url = regexp_replace(u.url, '/$', '') || '/feed'
    LEFT JOIN latest rs ON rs.url = regexp_replace(u.url, '/$', '') || '/rss'
), flagged AS (
    SELECT *, scheme_ok AND has_fetch AS known, coalesce(status_code = 200, false) AS is_ok,
           lower(coalesce(body_head, '')) AS body
    FROM joined
)
SELECT url, scheme_ok,
       CASE WHEN scheme_ok THEN has_fetch END AS fetched,
       CASE WHEN known THEN is_ok END AS ok,
       CASE WHEN known THEN coalesce(status_code IN (401, 403, 404), false) OR error IS NOT NULL END AS failed,
       CASE WHEN known THEN is_ok AND coalesce(final_url <> '' AND final_url <> url, false) END AS redirected,
       CASE WHEN known THEN error IS NOT NULL END AS network_error,
       CASE WHEN known THEN contains(body, 'private') OR contains(body, 'login') OR contains(body, 'suspended')
                            OR contains(body, 'terminated') END AS restricted,
       CASE WHEN known THEN is_ok AND feed END AS has_feed,
       CASE WHEN known THEN CASE WHEN is_ok THEN 'WARNING' ELSE 'FAIL' END END AS inactivity
FROM flagged
"""

# Columns audited for their largest ('max') and smallest ('min') stripped number, as VALUES rows.
EXTREME_COLUMNS = ", ".join([f"('{c}', 'max')" for c in MAX_COLUMNS] + [f"('{c}', 'min')" for c in MIN_COLUMNS])
FLOAT_TEXT = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"

COLUMN_EXTREMES = f"""
WITH pairs(column_name, extreme) AS (VALUES {EXTREME_COLUMNS}),
cells AS (
    UNPIVOT (SELECT * FROM profiles) ON COLUMNS(* EXCLUDE company_id) INTO NAME column_name VALUE v
), scored AS (
    SELECT k.column_name, k.extreme, c.company_id, p.name, c.v AS value,
           regexp_replace(c.v, '[\\s$,+%<>KkMmBbTt]', '', 'g') AS cleaned
    FROM pairs k JOIN cells c ON c.column_name = k.column_name JOIN profiles p ON p.company_id = c.company_id
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(cleaned, '{FLOAT_TEXT}') THEN TRY_CAST(cleaned AS DOUBLE) END AS number,
           regexp_replace(cleaned, '[A-Za-z]+$', '') AS head
    FROM scored
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name, extreme
                                 ORDER BY number IS NULL, CASE WHEN extreme = 'max' THEN -number ELSE number END,
                                          company_id) AS rk
    FROM numbered
)
SELECT column_name, extreme, company_id, name, value, number,
       NOT (value IS NULL OR upper({_strip('value')}) IN ('', 'NULL', 'NONE', 'NAN')) AS present,
       coalesce(CASE WHEN regexp_full_match(head, '{FLOAT_TEXT}') THEN TRY_CAST(head AS DOUBLE) END >= 0, false)
       OR coalesce(CASE WHEN regexp_full_match(regexp_extract(head, '^([^-]*)', 1), '{FLOAT_TEXT}')
                        THEN TRY_CAST(regexp_extract(head, '^([^-]*)', 1) AS DOUBLE) END >= 0, false) AS non_negative
FROM ranked WHERE rk = 1
"""

NUMBERS = "list_transform(regexp_extract_all({x}, '[-+]?[0-9][0-9,]*(\\.[0-9]+)?'), lambda n: CAST(replace(n, ',', '') AS DOUBLE))"


def _numbers(x: str) -> str:
    return NUMBERS.format(x=x)


def _first_number(x: str) -> str:
    return f"{_numbers(x)}[1]"


def _verdicts(checks: list[tuple[str, str]]) -> str:
    """One PASS/FAIL/SKIPPED row per profile and (column, condition); the rule is the column name."""
    parts = []
    for column, ok in checks:
        s = _strip(column)
        parts.append(
            f"SELECT company_id, '{column}' AS column_name, '{column}' AS rule, "
            f"CASE WHEN {column} IS NULL OR {s} = '' THEN 'SKIPPED' "
            f"WHEN coalesce({ok.format(s=s)}, false) THEN 'PASS' ELSE 'FAIL' END AS status, {s} AS value FROM profiles"
        )
    return "\nUNION ALL\n".join(parts)


AUDIT_SIGNED_VALUES = _verdicts([
    ("annual_profit",
     "lower({s}) IN ('0', '0%', '0.0', '0.00') OR contains(lower({s}), 'zero') OR contains(lower({s}), 'break-even') "
     "OR contains(lower({s}), 'breakeven') OR len(" + _numbers("{s}") + ") > 0"),
    ("yoy_growth_rate", _first_number("{s}") + " IS NOT NULL"),
    ("net_promoter_score", "trunc(" + _first_number("{s}") + ") BETWEEN -100 AND 100"),
    ("burn_rate", _first_number("{s}") + " IS NOT NULL AND " + _first_number("{s}") + " <> 0"),
])

AUDIT_BOUNDS = _verdicts([
    ("market_share_percentage", _first_number("{s}") + " BETWEEN 0 AND 100"),
    ("churn_rate", _first_number("{s}") + " BETWEEN 0 AND 100"),
    ("employee_turnover", _first_number("{s}") + " BETWEEN 0 AND 100"),
    ("yoy_growth_rate", _first_number("{s}") + " IS NOT NULL"),
    ("net_promoter_score", _first_number("{s}") + " BETWEEN -100 AND 100"),
    ("brand_sentiment_score",
     "lower({s}) IN ('positive', 'neutral', 'negative') OR (regexp_full_match({s}, '[0-9]{{1,3}}') "
     "AND TRY_CAST({s} AS INTEGER) <= 100)"),
])

CHECK_TABLE_CONTRACT = f"""
WITH lines AS (
    SELECT {_strip('company_name')} AS c, {_strip('id')} AS i FROM golden_exports
), kept AS (
    SELECT DISTINCT c FROM lines
    WHERE c <> '' AND regexp_full_match(i, '[0-9]+') AND TRY_CAST(i AS BIGINT) IN (SELECT sr_no FROM field_catalog)
)
SELECT 'profiles' AS table_name, 'has_columns' AS "check",
       CASE WHEN count(*) = 6 THEN 'PASS' ELSE 'FAIL' END AS status,
       coalesce(string_agg(NULL, ', '), '') AS detail
FROM (DESCRIBE profiles)
WHERE column_name IN ('name', 'short_name', 'category', 'incorporation_year', 'overview_text', 'website_url')
UNION ALL
SELECT 'profiles', 'has_rows', CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END, CAST(count(*) AS VARCHAR) FROM profiles
UNION ALL
SELECT 'golden_exports', 'has_columns', CASE WHEN count(*) = 7 THEN 'PASS' ELSE 'FAIL' END, ''
FROM (DESCRIBE golden_exports)
WHERE column_name IN ('company_name', 'id', 'category', 'a_c', 'parameter', 'research_output', 'source')
UNION ALL
SELECT 'golden_exports', 'has_rows', CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END, CAST(count(*) AS VARCHAR)
FROM golden_exports
UNION ALL
SELECT 'flat_profiles', 'counts_match', 'PASS', CAST(count(*) AS VARCHAR) || '=' || CAST(count(*) AS VARCHAR) FROM kept
"""

def _graded(column: str, rule: str, status: str, value: str | None = None) -> str:
    """One row per profile: SKIPPED for a blank cell, else the given status expression."""
    s = _strip(column)
    return (
        f"SELECT company_id, '{column}' AS column_name, '{rule}' AS rule, "
        f"CASE WHEN {column} IS NULL OR {s} = '' THEN 'SKIPPED' ELSE {status.format(s=s)} END AS status, "
        f"{(value or '{s}').format(s=s)} AS value FROM profiles"
    )


# Four-digit year mentions 1800..2199: maximal digit runs of length four (no look-around in this dialect).
YEARS = (
    "list_filter(list_transform(list_filter(regexp_extract_all({s}, '[0-9]+'), lambda d: length(d) = 4), "
    "lambda d: CAST(d AS INTEGER)), lambda y: y BETWEEN 1800 AND 2199)"
)


def _pf(cond: str) -> str:
    return f"CASE WHEN coalesce({cond}, false) THEN 'PASS' ELSE 'FAIL' END"


AUDIT_DATES = "\nUNION ALL\n".join(
    [_graded(c, c, _pf(YEARS + "[1] <= 2026")) for c in
     ("incorporation_year", "recent_funding_rounds", "event_participation", "emergency_preparedness", "case_studies")]
    + [_graded(c, c, _pf(YEARS + "[1] BETWEEN 1900 AND 2026")) for c in ("recent_news", "layoff_history")]
    + [
        _graded("innovation_roadmap", "innovation_roadmap",
                _pf("len(" + YEARS + ") > 0 AND list_bool_and(list_transform(" + YEARS + ", lambda x: x >= 2026))")),
        _graded("future_projections", "future_projections",
                _pf("len(" + YEARS + ") > 0 AND list_bool_and(list_transform(" + YEARS + ", lambda x: x > 2026))")),
        _graded("exit_strategy_history", "exit_strategy_history", _pf(
            "CASE WHEN contains(lower({s}), 'plan') AND list_bool_or(list_transform(" + YEARS + ", lambda x: x > 2026)) "
            "THEN true WHEN contains(lower({s}), 'acquir') AND list_bool_or(list_transform(" + YEARS
            + ", lambda x: x <= 2026)) THEN true WHEN list_bool_or(list_transform(" + YEARS
            + ", lambda x: x > 2026)) THEN false ELSE true END")),
    ]
)

N1 = _first_number("{s}")
GRADE_RATIOS = "\nUNION ALL\n".join([
    _graded("cac_ltv_ratio", "cac_ltv_ratio",
            f"CASE WHEN {N1} IS NULL OR {N1} < 0 OR {N1} > 1 THEN 'FAIL' WHEN {N1} = 1 THEN 'WARNING' "
            f"WHEN {N1} BETWEEN 0.2 AND 0.5 OR {N1} = 0 THEN 'PASS' ELSE 'WARNING' END"),
    _graded("burn_multiplier", "burn_multiplier",
            f"CASE WHEN {N1} IS NULL OR {N1} < 0 THEN 'FAIL' WHEN {N1} = 0 THEN 'PASS' WHEN {N1} <= 1.5 THEN 'ACCEPTABLE' "
            f"WHEN {N1} < 2 THEN 'WARNING' ELSE 'FAIL' END"),
    _graded("churn_rate", "churn_rate",
            "CASE WHEN NOT regexp_full_match(regexp_replace({s}, '[<>]', '', 'g'), '-?[0-9]{{1,3}}(\\.[0-9]{{1,2}})?%?') "
            f"THEN 'FAIL' WHEN {N1} < 0 OR {N1} >= 100 THEN 'FAIL' WHEN {N1} = 5 THEN 'WARNING' ELSE 'PASS' END"),
    _graded("employee_turnover", "employee_turnover",
            f"CASE WHEN {N1} IS NULL OR {N1} < 0 OR {N1} >= 100 THEN 'FAIL' WHEN {N1} = 20 THEN 'WARNING' ELSE 'PASS' END"),
    _graded("customer_concentration_risk", "customer_concentration_risk",
            f"CASE WHEN {N1} IS NULL OR {N1} < 0 OR {N1} >= 100 THEN 'FAIL' WHEN {N1} = 50 THEN 'WARNING' ELSE 'PASS' END"),
    _graded("fixed_vs_variable_pay", "fixed_vs_variable_pay",
            "CASE WHEN lower({s}) = 'fixed only' THEN 'ACCEPTABLE' "
            "WHEN NOT regexp_full_match({s}, '[0-9]{{1,3}}:[0-9]{{1,3}}') THEN 'FAIL' "
            "WHEN CAST(split_part({s}, ':', 1) AS INTEGER) = 0 AND CAST(split_part({s}, ':', 2) AS INTEGER) = 100 THEN 'WARNING' "
            "WHEN CAST(split_part({s}, ':', 1) AS INTEGER) = 100 AND CAST(split_part({s}, ':', 2) AS INTEGER) = 0 "
            "THEN 'ACCEPTABLE' "
            "WHEN CAST(split_part({s}, ':', 1) AS INTEGER) + CAST(split_part({s}, ':', 2) AS INTEGER) <> 100 THEN 'FAIL' "
            "ELSE 'PASS' END"),
    _graded("r_and_d_investment", "r_and_d_investment",
            f"CASE WHEN {N1} < 0 THEN 'FAIL' WHEN {N1} = 0 OR {N1} = 100 THEN 'WARNING' WHEN {N1} > 100 THEN 'ACCEPTABLE' "
            "ELSE 'PASS' END"),
])

def _url_rows() -> str:
    from claimforge.operators.rules import URL_SHAPES

    parts = []
    for column, pattern in URL_SHAPES.items():
        url = ("CASE WHEN {s} = '' THEN {s} WHEN starts_with({s}, 'http') THEN {s} ELSE 'https://x.com/' || regexp_replace({s}, '^@', '') END"
               if column == "twitter_handle" else "{s}")
        escaped = pattern.replace("{", "{{").replace("}", "}}")
        parts.append(_graded(column, "format", _pf(f"regexp_full_match({url}, '{escaped}')"), url))
        if column == "linkedin_url":
            parts.append(_graded(column, "not_person", _pf(f"NOT coalesce(contains({url}, '/in/'), false)"), url))
    return "\nUNION ALL\n".join(parts)


AUDIT_URL_FORMATS = _url_rows()

def _segment_rows() -> str:
    from claimforge.operators.rules import (
        ACCESS_LEVELS, EMAIL_RE, NATURE_VALUES, PRIVATE_SEGMENT, PROFITABILITY_VALUES, SEGMENT_REQUIRED,
    )

    def quoted(values) -> str:
        return "(" + ", ".join(f"'{v}'" for v in values) + ")"

    def empty(c: str) -> str:
        return f"({c} IS NULL OR upper({_strip(c)}) IN ('', 'NULL', 'NONE', 'NAN'))"

    def http(c: str) -> str:
        return f"(starts_with({_strip(c)}, 'http://') OR starts_with({_strip(c)}, 'https://'))"

    def row(c: str, rule: str, ok: str) -> str:
        return (f"SELECT company_id, '{c}' AS column_name, '{rule}' AS rule, {_pf(ok)} AS status, "
                f"{_strip(c)} AS value FROM profiles WHERE nature_of_company IN {quoted(PRIVATE_SEGMENT)}")

    year = _strip("incorporation_year")
    level = _strip(f"regexp_extract({_strip('decision_maker_access')}, '^([^,;]*)', 1)")
    rows = [row(c, "non_empty", f"NOT {empty(c)}") for c in SEGMENT_REQUIRED]
    rows += [
        row("incorporation_year", "year_range",
            f"CASE WHEN regexp_full_match({year}, '{FLOAT_TEXT}') THEN TRY_CAST(trunc(TRY_CAST({year} AS DOUBLE)) AS BIGINT) END "
            "BETWEEN 1800 AND 2026"),
        row("overview_text", "min_length", f"NOT {empty('overview_text')} AND length({_strip('overview_text')}) >= 10"),
        row("nature_of_company", "enum", f"{_strip('nature_of_company')} IN {quoted(NATURE_VALUES)}"),
        row("profitability_status", "enum", f"{_strip('profitability_status')} IN {quoted(PROFITABILITY_VALUES)}"),
        row("website_url", "http", f"NOT {empty('website_url')} AND {http('website_url')}"),
    ]
    rows += [row(c, "optional_http", f"{empty(c)} OR coalesce({http(c)}, false)") for c in ("linkedin_url", "ceo_linkedin_url")]
    rows += [row(c, "optional_email", f"{empty(c)} OR coalesce(regexp_full_match({_strip(c)}, '{EMAIL_RE}'), false)")
             for c in ("primary_contact_email", "contact_person_email")]
    rows.append(row("decision_maker_access", "optional_level",
                    f"{empty('decision_maker_access')} OR coalesce({level} IN {quoted(ACCESS_LEVELS)}, false)"))
    return "\nUNION ALL\n".join(rows)


AUDIT_PRIVATE_SEGMENT = _segment_rows()

def _items_sql(x: str, sep: str, var: str = "it") -> str:
    return f"list_filter(list_transform(string_split({x}, '{sep}'), lambda {var}: {_strip(var)}), lambda {var}: {var} <> '')"


# Java's Unicode word and digit classes, spelled for RE2 (which has no Unicode mode for \w and \d).
W = r"\pL\pN\pM_"
D = r"\p{Nd}"


def _list_rows() -> str:
    def full(x: str, pattern: str) -> str:
        return f"coalesce(regexp_full_match({x}, '{pattern}'), false)".replace("{", "{{").replace("}", "}}").replace(
            "{{s}}", "{s}")

    news = rf"{D}{{4}}-{D}{{2}}-{D}{{2}}\s-\s.+\s-\shttps?://.+"
    funding = rf"[A-Za-z0-9\s]+\s-\s{D}{{4}}-{D}{{2}}-{D}{{2}}\s-\s\$?{D}+(\.{D}+)?[KMB]?"
    checks = [
        ("operating_countries", full("{s}", r"[A-Za-z\s]+(,\s*[A-Za-z\s]+)*")),
        ("office_locations", "len(" + _items_sql("{s}", ";") + ") > 0 AND list_bool_and(list_transform("
         + _items_sql("{s}", ";") + ", lambda o: len(" + _items_sql("o", ",", "p") + ") >= 2))"),
        ("focus_sectors", "contains({s}, ',')"),
        ("key_competitors", full("{s}", rf"[{W}\s&.,\-/]+")),
        ("technology_partners", full("{s}", rf"[{W}\s&.,\-/]+")),
        ("key_investors", full("{s}", rf"[{W}\s&.,\-()]+")),
        ("recent_news", "coalesce(list_bool_and(list_transform(" + _items_sql("{s}", ";") + ", lambda o: "
         + full("o", news) + ")), true)"),
        ("recent_funding_rounds", "coalesce(list_bool_and(list_transform(" + _items_sql("{s}", ",") + ", lambda o: "
         + full("o", funding) + ")), true)"),
        ("tech_stack", "contains({s}, ',') AND len(" + _items_sql("{s}", ",") + ") >= 2"),
        ("partnership_ecosystem", full("{s}", r"[A-Za-z0-9 &.\-()]+(,\s*[A-Za-z0-9 &.\-()]+)*")),
        ("industry_associations", full("{s}", r"[^,]+(,\s*[^,]+)*") + " AND NOT ends_with({s}, ',') AND NOT contains({s}, '/')"),
    ]
    return "\nUNION ALL\n".join(_graded(c, "list_format", _pf(ok)) for c, ok in checks)


AUDIT_LIST_FORMATS = _list_rows()

_N = _first_number("s")
_SUM = "list_sum(" + _numbers("s") + ")"
_HAS = "len(" + _numbers("s") + ") > 0"
# (column, selector, condition on the stripped cell s)
SELECTORS = [
    (c, sel, cond)
    for c in ("market_share_percentage", "churn_rate", "employee_turnover")
    for sel, cond in (
        ("pct_eq_0", f"{_N} = 0"), ("pct_eq_100", f"{_N} = 100"), ("pct_gt_100", f"{_N} > 100"),
        ("pct_lt_0", f"{_N} < 0"), ("pct_between_0_100", f"{_N} BETWEEN 0 AND 100"),
    )
] + [
    ("revenue_mix", "sum_eq_100", f"{_HAS} AND abs({_SUM} - 100) < 1e-9"),
    ("revenue_mix", "sum_gt_100", f"{_HAS} AND {_SUM} > 100"),
    ("revenue_mix", "sum_lt_100", f"{_HAS} AND {_SUM} < 100"),
    ("brand_sentiment_score", "enum_positive", "lower(s) = 'positive'"),
    ("brand_sentiment_score", "enum_neutral", "lower(s) = 'neutral'"),
    ("brand_sentiment_score", "enum_negative", "lower(s) = 'negative'"),
    ("brand_sentiment_score", "enum_invalid", "contains(lower(s), 'positive') AND lower(s) <> 'positive'"),
    ("net_promoter_score", "nps_eq_-100", f"{_N} = -100"),
    ("net_promoter_score", "nps_eq_100", f"{_N} = 100"),
    ("net_promoter_score", "nps_gt_100", f"{_N} > 100"),
]

FIRST_MATCHES = """
WITH cells AS (
    UNPIVOT (SELECT * FROM profiles) ON COLUMNS(* EXCLUDE company_id) INTO NAME column_name VALUE v
), cand AS (
    SELECT company_id, column_name, """ + _strip("v") + """ AS s FROM cells
    WHERE v IS NOT NULL AND """ + _strip("v") + """ <> ''
), hits AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, '{sel}' AS selector, company_id, s FROM cand "
    f"WHERE column_name = '{c}' AND coalesce({cond}, false)"
    for c, sel, cond in SELECTORS
) + """
), firsts AS (
    SELECT column_name, selector, min(company_id) AS company_id, arg_min(s, company_id) AS value
    FROM hits GROUP BY column_name, selector
), wanted(column_name, selector) AS (VALUES """ + ", ".join(f"('{c}', '{sel}')" for c, sel, _ in SELECTORS) + """)
SELECT w.column_name, w.selector, f.company_id, f.value,
       CASE WHEN f.company_id IS NOT NULL THEN 'FOUND' ELSE 'SKIPPED' END AS status
FROM wanted w LEFT JOIN firsts f ON f.column_name = w.column_name AND f.selector = w.selector
"""

AUDIT_RECENT_EVENTS = """
WITH cells AS (
    UNPIVOT (SELECT * FROM profiles) ON COLUMNS(* EXCLUDE company_id) INTO NAME column_name VALUE v
), filled AS (
    SELECT company_id, count(*) FILTER (WHERE v <> '') AS n FROM cells GROUP BY company_id
), kinds AS (
    SELECT company_id, 'leadership' AS kind FROM profiles
    WHERE contains(recent_news, '2025') AND ceo_name IS NOT NULL AND ceo_linkedin_url IS NOT NULL
    UNION ALL
    SELECT company_id, 'funding' FROM profiles WHERE contains(recent_funding_rounds, '2025') AND valuation IS NOT NULL
    UNION ALL
    SELECT company_id, 'launch' FROM profiles
    WHERE contains(recent_news, '2025')
      AND (coalesce(contains(product_pipeline, '2025'), false) OR coalesce(contains(innovation_roadmap, '2025'), false))
    UNION ALL
    SELECT company_id, 'exit' FROM profiles
    WHERE contains(exit_strategy_history, '2025') AND regexp_matches(lower(exit_strategy_history), 'acquir|ipo')
)
SELECT k.company_id, k.kind, CAST(coalesce(f.n, 0) AS INTEGER) AS populated,
       CASE WHEN coalesce(f.n, 0) >= 20
                 AND (k.kind <> 'leadership'
                      OR (coalesce(regexp_full_match(p.ceo_name, '[A-Za-z\\s.\\-'']+'), false)
                          AND coalesce(regexp_full_match(p.ceo_linkedin_url,
                                                         'https?://(www\\.)?linkedin\\.com/in/[A-Za-z0-9_\\-]+/?'), false)))
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM kinds k JOIN profiles p ON p.company_id = k.company_id LEFT JOIN filled f ON f.company_id = k.company_id
"""

AUDIT_CONFUSABLE_ENTITIES = """
WITH g(group_id) AS (VALUES ('labs'), ('systems'), ('analytics'), ('capital'), ('global')),
members AS (
    SELECT g.group_id, coalesce(p.name, 'nan') AS name_text, p AS whole_row,
           p.category, p.incorporation_year, p.focus_sectors, p.headquarters_address
    FROM g JOIN profiles p ON contains(lower(coalesce(p.name, 'nan')), g.group_id)
), per AS (
    SELECT group_id, count(*) AS n, count(DISTINCT name_text) AS names, count(DISTINCT whole_row) AS rows_distinct,
           greatest(count(DISTINCT category), count(DISTINCT incorporation_year), count(DISTINCT focus_sectors),
                    count(DISTINCT headquarters_address)) >= 2 AS varies
    FROM members GROUP BY group_id
)
SELECT g.group_id, coalesce(p.n, 0) AS rows,
       CASE WHEN coalesce(p.n, 0) >= 2 THEN p.names = p.n END AS unique_names,
       CASE WHEN coalesce(p.n, 0) >= 2 THEN p.varies END AS varies,
       CASE WHEN coalesce(p.n, 0) >= 2 THEN p.rows_distinct = p.n END AS distinct_rows,
       CASE WHEN coalesce(p.n, 0) < 2 THEN 'SKIPPED'
            WHEN p.names = p.n AND p.varies AND p.rows_distinct = p.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM g LEFT JOIN per p ON p.group_id = g.group_id
"""

QUERIES = {
    "explode_payloads": EXPLODE_PAYLOADS,
    "relaxed_claim_issues": RELAXED_CLAIM_ISSUES,
    "check_enums": CHECK_ENUMS,
    "summarize_issues": SUMMARIZE_ISSUES,
    "provider_scorecard": PROVIDER_SCORECARD,
    "source_disagreement": SOURCE_DISAGREEMENT,
    "unpivot_profiles": UNPIVOT_PROFILES,
    "batch_progress": BATCH_PROGRESS,
    "assign_company_ids": ASSIGN_COMPANY_IDS,
    "migrate_golden_exports": MIGRATE_GOLDEN_EXPORTS,
    "audit_record_fill": AUDIT_RECORD_FILL,
    "audit_types": AUDIT_TYPES,
    "audit_url_liveness": AUDIT_URL_LIVENESS,
    "column_extremes": COLUMN_EXTREMES,
    "audit_signed_values": AUDIT_SIGNED_VALUES,
    "audit_bounds": AUDIT_BOUNDS,
    "check_table_contract": CHECK_TABLE_CONTRACT,
    "audit_dates": AUDIT_DATES,
    "grade_ratios": GRADE_RATIOS,
    "audit_url_formats": AUDIT_URL_FORMATS,
    "audit_private_segment": AUDIT_PRIVATE_SEGMENT,
    "audit_list_formats": AUDIT_LIST_FORMATS,
    "first_matches": FIRST_MATCHES,
    "audit_recent_events": AUDIT_RECENT_EVENTS,
    "audit_confusable_entities": AUDIT_CONFUSABLE_ENTITIES,
    "consolidate_payloads": CONSOLIDATE_PAYLOADS,
    "source_win_share": SOURCE_WIN_SHARE,
    "field_fill_rates": FIELD_FILL_RATES,
    "check_source_coverage": CHECK_SOURCE_COVERAGE,
    "entities_needing_refresh": ENTITIES_NEEDING_REFRESH,
    "resume_pending_requests": RESUME_PENDING_REQUESTS,
    "check_id_coverage": CHECK_ID_COVERAGE,
    "audit_mix_totals": AUDIT_MIX_TOTALS,
    "render_claim_tables": RENDER_CLAIM_TABLES,
    "superseded_payloads": SUPERSEDED_PAYLOADS,
    "audit_lengths": AUDIT_LENGTHS,
}
