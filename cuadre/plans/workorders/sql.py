"""DuckDB SQL implementations of the work-order loads and data quality checks."""

from cuadre.plans.sql import LINE_AMOUNT, key
from cuadre.plans.workorders.sheets import AMOUNT_COLUMNS, DATA_COLUMNS, SERVICE_COLUMNS
from cuadre.sources.schemas import CELL_COLUMNS


def _normalize_heading(heading: str) -> str:
    return f"trim(regexp_replace(lower({heading}), '[^a-z0-9]+', '_', 'g'), '_')"


def _get_cell(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def _parse_amount(text: str) -> str:
    normalized = f"replace(regexp_replace({text}, '[$. ]', '', 'g'), ',', '.')"
    return rf"CASE WHEN regexp_full_match({normalized}, '[+-]?[0-9]+(\.[0-9]+)?') THEN {normalized}::DOUBLE END"


def _parse_digits(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN {text}::DOUBLE END"


def _build_master_select_list(column_exprs: dict[str, str], source: str) -> str:
    exprs = {name: column_exprs.get(name, "NULL::VARCHAR") for name in DATA_COLUMNS}
    columns = [
        f"{_parse_amount(expr) if name in AMOUNT_COLUMNS else expr} AS {name}"
        for name, expr in exprs.items()
    ]
    return f"libro, row_idx, {', '.join(columns)}, '{source}' AS fuente"


_SERVICE_EXPRESSIONS = {
    **{column: _get_cell(heading) for heading, column in SERVICE_COLUMNS.items()},
    "b": f"CASE {_parse_digits(_get_cell('subc_costos'))} WHEN 20 THEN '31' WHEN 10 THEN '30' END",
    "uen": f"CASE WHEN {_parse_digits(_get_cell('numero_os'))} <= 17000 THEN 'ADN' END",
}

_SHEETS_CTE = f"""
WITH RECURSIVE grid AS (
    SELECT libro, hoja, row_idx, [{", ".join(CELL_COLUMNS)}][1:if(hoja = 'BASE', 36, 16)] AS cells FROM hoja_ordenes
), headers AS (
    SELECT libro, hoja, row_idx AS header_row, cells AS headings, [{_normalize_heading("cell")} FOR cell IN cells] AS names
    FROM grid
    WHERE hoja = 'SERVICIO' AND row_idx = 2 OR hoja = 'BASE' AND row_idx < 20 AND 2 <= len([
        word FOR word IN ['ORDEN', 'VR. CONTRATADO', 'DESCRIPCION', 'OP']
        IF list_bool_or([contains(upper(cell), word) FOR cell IN cells])])
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY libro, hoja)
), data_rows AS (
    SELECT * FROM grid JOIN headers USING (libro, hoja) WHERE row_idx > header_row
), primary_rows AS (
    SELECT * FROM data_rows WHERE hoja = 'BASE' AND list_contains(names, 'orden')
), primary_orders AS (
    SELECT {_build_master_select_list({name: _get_cell(name) for name in DATA_COLUMNS}, "BASE_GENERAL")} FROM primary_rows
), service_orders AS (
    SELECT {_build_master_select_list(_SERVICE_EXPRESSIONS, "POSTVENTA")} FROM data_rows WHERE hoja = 'SERVICIO'
)"""

WORK_ORDER_PRIMARY_LOAD_SQL = f"{_SHEETS_CTE} SELECT * FROM primary_orders"

SERVICE_ORDER_MAPPING_SQL = f"{_SHEETS_CTE} SELECT * FROM service_orders"

WORK_ORDER_MASTER_LOAD_SQL = f"""{_SHEETS_CTE}
SELECT * EXCLUDE (libro, row_idx) FROM primary_orders
UNION ALL
SELECT * EXCLUDE (libro, row_idx) FROM service_orders ANTI JOIN primary_orders USING (orden) WHERE orden IS NOT NULL"""

WORK_ORDER_MASTER_UPSERT_SQL = f"""{_SHEETS_CTE}, changes AS (
    SELECT * EXCLUDE (libro, row_idx) FROM primary_orders WHERE {key("orden")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orden ORDER BY libro DESC, row_idx DESC) = 1
)
SELECT * FROM changes UNION ALL SELECT * FROM basegeneralcostos ANTI JOIN changes USING (orden)"""

_VERSION_AGGREGATES = f"count(*) AS n, list_sort(list(DISTINCT struct_pack({', '.join(DATA_COLUMNS)}))) AS versions"

WORK_ORDER_SNAPSHOT_DIFF_SQL = f"""{_SHEETS_CTE}
SELECT orden, CASE WHEN t.n IS NULL THEN 'new' WHEN s.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       ifnull(s.n, 0) AS sheet_rows, ifnull(t.n, 0) AS table_rows
FROM (SELECT orden, {_VERSION_AGGREGATES} FROM primary_orders GROUP BY orden) s
FULL JOIN (SELECT orden, {_VERSION_AGGREGATES} FROM basegeneralcostos GROUP BY orden) t USING (orden)
WHERE orden IS NOT NULL AND s.versions IS DISTINCT FROM t.versions"""


def _build_column_profile_sql(name: str) -> str:
    num_expr, text_expr = (
        (name, "NULL::VARCHAR") if name in AMOUNT_COLUMNS else ("NULL::DOUBLE", name)
    )
    return f"""
    SELECT '{name}' AS column_name, count({name}) AS filled, count(*) - filled AS missing, avg({num_expr}) AS mean,
           stddev_samp({num_expr}) AS std, min({num_expr}) AS minimum, quantile_cont({num_expr}, 0.25) AS p25,
           quantile_cont({num_expr}, 0.5) AS p50, quantile_cont({num_expr}, 0.75) AS p75, max({num_expr}) AS maximum,
           min({text_expr}) AS text_min, max({text_expr}) AS text_max
    FROM primary_orders"""


WORK_ORDER_SHEET_PROFILE_SQL = _SHEETS_CTE + " UNION ALL ".join(
    _build_column_profile_sql(name) for name in DATA_COLUMNS
)

WORK_ORDER_STATUS_COUNTS_SQL = (
    f"{_SHEETS_CTE} SELECT estado, count(*) AS orders FROM primary_orders GROUP BY ALL"
)

SHEET_HEADER_CHECK_SQL = f"""{_SHEETS_CTE}
SELECT libro, header_row, count(*) FILTER (row_idx > header_row) AS data_rows,
       ifnull(array_to_string(
           [name FOR name IN {sorted(DATA_COLUMNS)} IF list_contains(names, name) IS NOT TRUE], ','), '')
       AS missing_columns,
       list_contains(names, 'orden') IS TRUE AS loadable
FROM grid LEFT JOIN headers USING (libro, hoja) WHERE hoja = 'BASE' GROUP BY libro, header_row, names"""

SHEET_COLUMN_NAMES_SQL = f"""{_SHEETS_CTE}, naming AS (
    SELECT libro, hoja, headings, []::VARCHAR[] AS taken,
           [ifnull(nullif(if(trim(cell, ' ') IN ('None', 'nan', 'null'), '', {_normalize_heading("cell")}), ''), 'col')
            FOR cell IN headings] AS waiting
    FROM headers
    UNION ALL
    SELECT libro, hoja, headings,
           list_append(taken, [name FOR name IN [waiting[1] || if(n = 0, '', '_' || n) FOR n IN range(40)]
                               IF NOT list_contains(taken, name)][1]),
           waiting[2:]
    FROM naming WHERE len(waiting) > 0
)
SELECT libro, hoja, (len(taken) - 1)::INTEGER AS cell_index, headings[len(taken)] AS heading, taken[-1] AS column_name
FROM naming WHERE len(taken) > 0"""

SHEET_AMOUNT_AUDIT_SQL = rf"""{_SHEETS_CTE}
SELECT *, {_parse_amount("cell")} AS parsed,
       CASE WHEN parsed IS NULL THEN 'unreadable'
            WHEN NOT contains(cell, ',') AND regexp_matches(cell, '\.[0-9][0-9]? *$') THEN 'dotted_decimal' END
       AS problem
FROM (SELECT libro, row_idx, unnest({list(AMOUNT_COLUMNS)}) AS column_name,
             unnest([{", ".join(_get_cell(name) for name in AMOUNT_COLUMNS)}]) AS cell
      FROM primary_rows)
WHERE trim(cell, ' ') <> '' AND problem IS NOT NULL"""

WORK_ORDER_LINEAGE_SQL = f"""
WITH RECURSIVE links AS (
    SELECT {key("orden")} AS node, {key("orden_vieja_nueva")} AS replaced FROM basegeneralcostos WHERE node IS NOT NULL
), orders AS (
    SELECT node AS orden,
           min(replaced) FILTER (replaced <> node AND replaced IN (SELECT node FROM links)) AS predecessor,
           (SELECT ifnull(sum({LINE_AMOUNT}), 0) FROM linealegalizacion l WHERE trim(l.ot, ' ') = node) AS spent
    FROM links GROUP BY node
), descent AS (
    SELECT orden, orden AS original, 0 AS renewals, spent AS chain_spent FROM orders WHERE predecessor IS NULL
    UNION ALL
    SELECT orders.orden, original, renewals + 1, chain_spent + spent
    FROM descent JOIN orders ON predecessor = descent.orden
)
SELECT orden, predecessor, original, renewals, chain_spent, original IS NULL AS circular
FROM orders LEFT JOIN descent USING (orden)"""
