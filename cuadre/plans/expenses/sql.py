"""DuckDB SQL equivalents of the expense reports, using the jobs' default parameters."""

from cuadre.functions.dates import SPANISH_MONTHS
from cuadre.plans.sql import (
    CATEGORY,
    COST_OBJECT,
    LINE_AMOUNT,
    NULLABLE_COST_OBJECT,
    REPORTED_LINES,
    parse_id,
    is_posted,
    key,
    month_name,
    round_to_pesos,
    total,
)

EXPENSE_LINES_REPORT_SQL = f"""
SELECT r.fechaaplicacion::DATE AS fecha_entrega, upper(r.nombreempleado) AS nombre,
       {parse_id("r.empleado")} AS documento_identidad, {NULLABLE_COST_OBJECT} AS ot_cc,
       ifnull(l.fecharealgasto::DATE, fecha_entrega) AS fecha_gasto, year(fecha_gasto)::INTEGER AS anio,
       {month_name("fecha_gasto")} AS mes, week(fecha_gasto)::INTEGER AS semana, site.cliente AS obra, site.ciudad,
       l.centrocosto AS centro_costo, l.subcentrocosto AS sub_centro, l.categoria AS descripcion,
       ifnull({round_to_pesos("l.valorconfactura")}, 0) AS valor_factura,
       ifnull({round_to_pesos("l.valorsinfactura")}, 0) AS valor_sin_factura,
       {round_to_pesos(LINE_AMOUNT)} AS aprobado, aprobado AS solicitado, r.codigolegalizacion AS radicado,
       string_split(radicado, '-')[1] AS area, 0::BIGINT AS diferencia
FROM {REPORTED_LINES} LEFT JOIN otviaticos site ON site.numero = l.ot"""

EXPENSE_LINES_SHORT_SQL = f"""
SELECT codigolegalizacion AS radicado, nombreempleado, fechaaplicacion, {NULLABLE_COST_OBJECT} AS ot_cc, categoria,
       valorconfactura::DECIMAL(38,2) + valorsinfactura AS valor_aprobado
FROM {REPORTED_LINES}"""

_ORDER_CHARGES = f"{REPORTED_LINES} WHERE trim(l.ot, ' ') <> '' AND upper(r.estado) = 'CONTABILIZADO'"

WORK_ORDER_COST_DETAIL_SQL = f"""
SELECT {parse_id("r.empleado")} AS documento_identidad, l.ot AS ot_cc, l.centrocosto AS centro_costo,
       l.subcentrocosto AS sub_centro, r.codigolegalizacion AS radicado, {round_to_pesos(f"sum({LINE_AMOUNT})")} AS valor_ot
FROM {_ORDER_CHARGES} GROUP BY r.empleado, ot_cc, centro_costo, sub_centro, radicado"""

WORK_ORDER_COST_SUMMARY_SQL = f"""
SELECT upper(r.nombreempleado) AS empleado, {round_to_pesos(f"sum({LINE_AMOUNT})")} AS aprobado, l.ot AS ot_cc,
       l.centrocosto AS cc, l.subcentrocosto AS sub_centro, {parse_id("r.empleado")} AS cedula,
       r.codigolegalizacion AS radicado, printf('%s-%s-%d', r.empleado, ot_cc, aprobado) AS llave
FROM {_ORDER_CHARGES} GROUP BY r.nombreempleado, r.empleado, ot_cc, cc, sub_centro, radicado"""

WORK_ORDER_COST_REFRESH_SQL = f"""
SELECT 'work_order_cost_detail' AS report, count(*) AS row_count, ifnull(sum(valor_ot), 0)::BIGINT AS total
FROM ({WORK_ORDER_COST_DETAIL_SQL})
UNION ALL
SELECT 'work_order_cost_summary', count(*), ifnull(sum(aprobado), 0)::BIGINT FROM ({WORK_ORDER_COST_SUMMARY_SQL})"""


def _build_dataload_sql(predicate: str) -> str:
    return f"""
    SELECT * EXCLUDE (fechaaplicacion), printf('%s-%d', radicado, row_number() OVER numbering) AS llave
    FROM (SELECT codigolegalizacion AS radicado, empleado AS documento_identidad, {COST_OBJECT} AS ot_cc,
                 fechaaplicacion, {round_to_pesos(f"sum({LINE_AMOUNT})")} AS aprobado
          FROM {REPORTED_LINES} WHERE {predicate} GROUP BY ALL)
    WINDOW numbering AS (
        PARTITION BY radicado ORDER BY ot_cc, documento_identidad NULLS LAST, fechaaplicacion NULLS LAST)"""


MONTHLY_DATALOAD_SQL = _build_dataload_sql("true")

MONTHLY_DATALOAD_FOR_PERIOD_SQL = _build_dataload_sql(
    "fechaaplicacion BETWEEN '2024-01-01 00:00:00' AND '2025-12-31 00:00:00'"
)

REPORTS_PER_MONTH_SQL = f"""
SELECT year(fechaaplicacion)::INTEGER AS anio, {month_name("fechaaplicacion")} AS mes, count(*) AS total_legalizaciones
FROM legalizacion GROUP BY ALL"""

EXPENSE_TOTAL_PER_EMPLOYEE_SQL = f"""
SELECT empleado, nombreempleado, sum(valorconfactura::DECIMAL(38,2) + valorsinfactura) AS total_gastos
FROM {REPORTED_LINES} GROUP BY ALL"""

EXPENSE_REPORT_TREND_SQL = f"""
SELECT *, reports - lag(reports) OVER in_time AS reports_change, amount - lag(amount) OVER in_time AS amount_change
FROM (SELECT first_day::DATE AS month_start, count(codigo) AS reports, {total("valortotal")} AS amount
      FROM generate_series(TIMESTAMP '2026-09-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) months(first_day)
      LEFT JOIN legalizacion ON date_trunc('month', fechaaplicacion) = first_day AND fechaaplicacion < '2026-12-16'
      GROUP BY ALL)
WINDOW in_time AS (ORDER BY month_start)
QUALIFY reports_change IS NOT NULL"""

REPORTS_OVER_THRESHOLD_SQL = f"""
SELECT codigo, codigolegalizacion, empleado, nombreempleado, fechaaplicacion, count(*) AS line_count,
       sum({LINE_AMOUNT}) AS aprobado
FROM {REPORTED_LINES} GROUP BY ALL HAVING aprobado > 1000000"""

TOP_EXPENSES_BY_CATEGORY_SQL = f"""
SELECT categoria, (row_number() OVER (PARTITION BY categoria ORDER BY amount DESC, codigo))::INTEGER AS place,
       codigo, radicado, empleado, amount, sum(amount) OVER (PARTITION BY categoria) AS category_total
FROM (SELECT {CATEGORY} AS categoria, codigo, codigolegalizacion AS radicado, empleado, {LINE_AMOUNT} AS amount
      FROM {REPORTED_LINES})
QUALIFY place <= 5"""

_MONTH_COLUMNS = ", ".join(
    f"{total('amount', f'month(spent_at) = {month_number}')} AS {name.lower()}"
    for month_number, name in enumerate(SPANISH_MONTHS, start=1)
)

EXPENSE_PIVOT_SQL = f"""
SELECT year(spent_at)::INTEGER AS anio, area, categoria, {_MONTH_COLUMNS}, sum(amount) AS total
FROM (SELECT ifnull(fecharealgasto, fechaaplicacion) AS spent_at, string_split(codigolegalizacion, '-')[1] AS area,
             {CATEGORY} AS categoria, {LINE_AMOUNT} AS amount
      FROM {REPORTED_LINES})
WHERE spent_at IS NOT NULL GROUP BY ALL"""

COST_CENTER_SUBTOTALS_SQL = f"""
SELECT CASE grouping(l.centrocosto, l.subcentrocosto) WHEN 0 THEN 'subcenter' WHEN 1 THEN 'center' ELSE 'all' END
       AS tier, l.centrocosto, l.subcentrocosto, count(*) AS line_count, count(DISTINCT codigo) AS reports,
       {total("valorconfactura")} AS with_invoice, {total("valorsinfactura")} AS without_invoice
FROM {REPORTED_LINES} WHERE {is_posted("estado")} GROUP BY ROLLUP (l.centrocosto, l.subcentrocosto)"""

WORK_ORDER_SPEND_VS_CONTRACT_SQL = f"""
WITH spending AS (
    SELECT {key("ot")} AS orden, sum({LINE_AMOUNT}) AS spent, count(DISTINCT codigo) AS reports
    FROM {REPORTED_LINES} WHERE {is_posted("estado")} AND orden IS NOT NULL GROUP BY ALL
), master AS (
    SELECT {key("orden")} AS listed, max(vr_contratado) FILTER (WHERE isfinite(vr_contratado)) AS vr_contratado
    FROM basegeneralcostos GROUP BY ALL
)
SELECT spending.*, listed IS NOT NULL AS in_master, vr_contratado,
       CASE WHEN vr_contratado > 0 THEN spent::DOUBLE / vr_contratado END AS spent_share
FROM spending LEFT JOIN master ON orden = listed"""
