"""Shared pieces of the DuckDB reference SQL that tests compare jobs with.

The reference SQL states each job's result by another route (DuckDB's JSON
functions over the raw lines, window functions where the job aggregates), over
views named like the input tables.
"""

# Parsed registry lines: one JSON object whose bus.base is an object.
PARSED_LINES_CTE = """
parsed AS (
  SELECT line_id, province, batch, line
  FROM registry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_type(line, '$.bus.base') = 'OBJECT', false)
)"""

# The company dimension: parsed lines that are not sole traders.
COMPANIES_CTE = PARSED_LINES_CTE + """,
companies AS (
  SELECT line_id AS company_id,
         json_extract_string(line, '$.bus.base.name') AS name,
         json_extract_string(line, '$.bus.base.reg_no') AS reg_no,
         json_extract_string(line, '$.bus.base.type') AS type,
         json_extract_string(line, '$.bus.base.address') AS address,
         province
  FROM parsed
  WHERE json_extract_string(line, '$.bus.base.type') IS NULL
     OR NOT contains(json_extract_string(line, '$.bus.base.type'), '个体')
)"""

# Parsed lines of known regions with their region code.
KNOWN_CTE = PARSED_LINES_CTE + """,
regions AS (
  SELECT DISTINCT name AS slug, CAST(code AS INTEGER) AS code, id_offset FROM code_tables WHERE kind = 'province'
),
known AS (
  SELECT p.line_id AS company_id, r.code AS province, p.line
  FROM parsed p JOIN regions r ON p.province = r.slug
)"""

# Annual reports of known-region lines with their 0-based position.
REPORTS_CTE = KNOWN_CTE + """,
reports_all AS (
  SELECT company_id, province, unnest(l) AS r, generate_subscripts(l, 1) - 1 AS report_pos
  FROM (SELECT company_id, province, json_extract(line, '$.ent.reports[*]') AS l FROM known)
),
reports AS (SELECT * FROM reports_all WHERE json_type(r) = 'OBJECT')"""


def element_rows(parent: str, source: str, path: str, keys: str) -> str:
    """SQL over ``parent`` rows: one row per JSON object element of ``path`` in ``source``."""
    return (
        f"(SELECT {keys}, province, e FROM (SELECT {keys}, province, unnest(json_extract({source}, '{path}[*]')) AS e "
        f"FROM {parent}) WHERE json_type(e) = 'OBJECT')"
    )


def fields(names: list, renames: dict | None = None, source: str = "e") -> str:
    """json_extract_string of each field, renamed where given."""
    renames = renames or {}
    return ", ".join(f"json_extract_string({source}, '$.{n}') AS \"{renames.get(n, n)}\"" for n in names)
