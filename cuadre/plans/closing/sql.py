"""DuckDB SQL equivalents of the scheduled jobs' control totals, using the jobs' default parameters."""

from cuadre.plans.sql import (
    DISTINCT_LEDGER,
    LINE_AMOUNT,
    REPORTED_LINES,
    SIGNED_AMOUNT,
    parse_id,
    is_posted,
    round_to_pesos,
    total,
)

ERP_TABLE_LANDING_SQL = f"""
SELECT table_name,
       CASE WHEN fechaaplicacion IS NULL THEN 'no_date' WHEN {parse_id("empleado")} IS NULL THEN 'bad_employee'
            ELSE strftime(fechaaplicacion, '%Y-%m') END AS destination,
       count(*) AS row_count, {total("valor")} AS amount
FROM (SELECT 'consignacion' AS table_name, fechaaplicacion, empleado, valor FROM consignacion
      UNION ALL SELECT 'legalizacion', fechaaplicacion, empleado, valortotal FROM legalizacion
      UNION ALL SELECT 'transaccionviaticos', fechaaplicacion, empleado, valor FROM transaccionviaticos)
GROUP BY ALL"""

_IN_MONTH = "strftime(fechaaplicacion, '%Y-%m') = '2026-11'"

MONTH_END_CLOSE_SQL = f"""
SELECT 'balances' AS report, count(DISTINCT [empleado]) AS row_count, {total(SIGNED_AMOUNT)} AS total
FROM {DISTINCT_LEDGER} WHERE fechaaplicacion < '2026-12-01'
UNION ALL
SELECT 'deposits', count(*), {total(round_to_pesos("valor", "1.004"))}
FROM {DISTINCT_LEDGER}
WHERE tipodocumento = 'CONSIGNACION' AND {_IN_MONTH}
  AND numerodocumento IN (SELECT codigoconsignacion FROM consignacion WHERE {is_posted("estado")})
UNION ALL
SELECT 'expenses', count(*), {total(LINE_AMOUNT)} FROM {REPORTED_LINES} WHERE {is_posted("estado")} AND {_IN_MONTH}"""
