"""DuckDB SQL equivalents of the treasury reports, using the jobs' default parameters."""

from cuadre.plans.sql import parse_id, month_name, round_to_pesos, total

_DEPOSITS = f"""(
    SELECT e.codigo, year(e.fechaaplicacion)::INTEGER AS anio, {month_name("e.fechaaplicacion")} AS mes,
           day(e.fechaaplicacion)::INTEGER AS dia, e.fechaaplicacion::DATE AS fecha,
           {parse_id("e.empleado")} AS cedula, ifnull(upper(a.nombreempleado), '') AS empleado,
           e.numerodocumento AS contrato, {round_to_pesos("e.valor")} AS consignacion,
           {round_to_pesos("e.valor", "0.004")} AS imp_4x1000, {round_to_pesos("e.valor", "1.004")} AS total_consignacion
    FROM transaccionviaticos e JOIN consignacion a ON a.codigoconsignacion = e.numerodocumento
    WHERE e.tipodocumento = 'CONSIGNACION' AND contains(upper(a.estado), 'CONTABILIZADO')
)"""

DEPOSIT_CONTRACT_LIST_SQL = """
SELECT a.empleado AS cedula, a.nombreempleado AS empleado, a.codigoconsignacion AS contrato, a.valor AS consignacion
FROM consignacion a"""

DEPOSITS_SIMPLE_SQL = (
    f"SELECT * EXCLUDE (codigo, imp_4x1000, total_consignacion) FROM {_DEPOSITS}"
)

DEPOSITS_WITH_LEVY_SQL = (
    f"SELECT * EXCLUDE (codigo), NULL::VARCHAR AS viatico_a_pagar FROM {_DEPOSITS}"
)

DEPOSITS_MARKED_FOR_PAYMENT_SQL = f"""
SELECT * EXCLUDE (anio, mes, dia), 1 AS viatico_a_pagar
FROM {_DEPOSITS} WHERE contrato IN (SELECT p.contrato FROM seleccion_pago p)"""

POSTED_DEPOSITS_PER_EMPLOYEE_SQL = """
SELECT empleado, nombreempleado, sum(valor) AS total_consignaciones
FROM consignacion WHERE contains(upper(estado), 'CONTABILIZADO') GROUP BY ALL"""

DEPOSITS_PER_AREA_SQL = """
SELECT string_split(codigoconsignacion, '-')[1] AS area, count(*) AS total,
       (SELECT count(*) FROM consignacion) AS all_deposits
FROM consignacion GROUP BY 1"""

DEPOSITS_LAST_MONTH_SQL = """
SELECT codigo, codigoconsignacion, fechaaplicacion, empleado, nombreempleado, valor, estado
FROM consignacion WHERE strftime(fechaaplicacion, '%Y-%m') = '2026-11'"""

TOP_DEPOSIT_EMPLOYEES_SQL = f"""
SELECT (row_number() OVER (ORDER BY deposits DESC, amount DESC, empleado))::INTEGER AS place, *
FROM (SELECT empleado, max(nombreempleado) AS nombreempleado, count(*) AS deposits, {total("valor")} AS amount
      FROM consignacion
      WHERE fechaaplicacion::DATE BETWEEN '2026-01-01' AND '2026-12-15' AND trim(empleado, ' ') <> ''
      GROUP BY empleado)
QUALIFY place <= 5"""
