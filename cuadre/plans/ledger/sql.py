"""The ledger reports in plain DuckDB SQL, with the jobs' default parameters."""

from cuadre.plans.sql import DISTINCT_LEDGER, SIGNED_AMOUNT, is_posted, total

_DOCUMENTS = """(
    SELECT codigo, fechaaplicacion, empleado, codigoconsignacion AS numerodocumento,
           'CONSIGNACION' AS tipodocumento, valor, nombreempleado, estado, observaciones
    FROM consignacion
    UNION ALL
    SELECT codigo, fechaaplicacion, empleado, codigolegalizacion,
           'LEGALIZACION', valortotal, nombreempleado, estado, observaciones
    FROM legalizacion
)"""

_JOINED_LEDGER = """(
    SELECT e.*, ifnull(a.nombreempleado, r.nombreempleado) AS nombreempleado,
           ifnull(a.observaciones, r.observaciones) AS observaciones
    FROM transaccionviaticos e
    LEFT JOIN consignacion a ON e.numerodocumento = a.codigoconsignacion
    LEFT JOIN legalizacion r ON e.numerodocumento = r.codigolegalizacion
)"""


def _document_lookup_sql(text: str) -> str:
    return f"""ifnull((SELECT max({text}) FROM consignacion WHERE codigoconsignacion = numerodocumento),
                      (SELECT max({text}) FROM legalizacion WHERE codigolegalizacion = numerodocumento)) AS {text}"""


_LEDGER_DOCUMENTS = f"""(
    SELECT *, {_document_lookup_sql("nombreempleado")}, {_document_lookup_sql("observaciones")}
    FROM (SELECT fechaaplicacion, empleado, numerodocumento, tipodocumento, min(codigo) AS codigo, sum(valor) AS valor
          FROM transaccionviaticos GROUP BY ALL)
)"""

_TYPE_CONDITIONS = {
    "valor_consignacion": "tipodocumento = 'CONSIGNACION'",
    "valor_legalizacion": "tipodocumento = 'LEGALIZACION'",
}
_STATUS_CONDITIONS = {
    f"{document_type.lower()}_{suffix}": f"tipodocumento = '{document_type}' AND upper(trim(estado, ' ')) = '{status}'"
    for suffix, status in (
        ("contabilizado", "CONTABILIZADO"),
        ("firmadas", "EN FIRME"),
        ("pendientes", "PENDIENTE"),
    )
    for document_type in ("CONSIGNACION", "LEGALIZACION")
}


def _build_statement_sql(
    rows: str,
    amount_conditions: dict[str, str],
    where: str = "year(fechaaplicacion) >= 1900",
) -> str:
    columns = ", ".join(
        f"if({condition}, valor, 0) AS {name}"
        for name, condition in amount_conditions.items()
    )
    return f"""
    SELECT codigo, fechaaplicacion AS fecha_aplicacion, s.empleado AS cedula, nombreempleado AS empleado,
           numerodocumento AS radicado, {columns},
           sum({SIGNED_AMOUNT}) OVER (PARTITION BY s.empleado ORDER BY fechaaplicacion, codigo) AS saldo, observaciones
    FROM {rows} s WHERE {where}"""


ACCOUNT_STATEMENT_SQL = _build_statement_sql(_LEDGER_DOCUMENTS, _TYPE_CONDITIONS)

ACCOUNT_STATEMENT_SEARCH_SQL = _build_statement_sql(
    _LEDGER_DOCUMENTS,
    _TYPE_CONDITIONS,
    "year(fechaaplicacion) = 2026 AND regexp_matches(nombreempleado, '(?is)ñ.r')",
)

ACCOUNT_STATEMENT_BY_LINE_SQL = _build_statement_sql(_JOINED_LEDGER, _TYPE_CONDITIONS)

ACCOUNT_STATEMENT_BY_STATUS_SQL = _build_statement_sql(_DOCUMENTS, _STATUS_CONDITIONS)

ACCOUNT_STATEMENT_POSTED_SQL = _build_statement_sql(
    f"""(SELECT fechaaplicacion, empleado, numerodocumento, tipodocumento, min(codigo) AS codigo, sum(valor) AS valor,
                max(nombreempleado) AS nombreempleado, max(observaciones) AS observaciones
         FROM {_DOCUMENTS} WHERE {is_posted("estado")} GROUP BY ALL)""",
    _TYPE_CONDITIONS,
)

STATEMENT_TOTALS_SQL = f"""
SELECT count(*) AS row_count, {", ".join(f"{total('valor', where)} AS {name}" for name, where in _STATUS_CONDITIONS.items())}
FROM {_DOCUMENTS} WHERE year(fechaaplicacion) = 2026"""

BALANCE_AT_CUTOFF_SQL = f"""
SELECT c.empleado AS cedula, max(nombreempleado) AS empleado, sum({SIGNED_AMOUNT}) AS saldo
FROM {_JOINED_LEDGER} c WHERE fechaaplicacion <= '2025-01-31 23:59:59' GROUP BY c.empleado"""

BALANCE_AT_CUTOFF_DEDUPLICATED_SQL = f"""
WITH once AS (
    SELECT empleado AS cedula, {total(SIGNED_AMOUNT)} AS saldo
    FROM {DISTINCT_LEDGER} WHERE fechaaplicacion <= '2025-01-31 23:59:59' GROUP BY ALL
)
SELECT once.cedula, once.saldo, coalesce(usual.saldo, 0) - once.saldo AS excess
FROM once JOIN ({BALANCE_AT_CUTOFF_SQL}) usual ON once.cedula IS NOT DISTINCT FROM usual.cedula"""

LEDGER_EMPLOYEE_NAMES_SQL = f"""
SELECT DISTINCT nombreempleado AS empleado FROM {_JOINED_LEDGER} WHERE trim(nombreempleado, ' ') <> ''"""

MONTH_END_BALANCES_SQL = f"""
SELECT empleado AS cedula, last_day(first_day) AS month_end,
       {total(SIGNED_AMOUNT, "fechaaplicacion < first_day")} AS opening,
       {total("valor", "fechaaplicacion >= first_day AND tipodocumento = 'CONSIGNACION'")} AS advances,
       {total("valor", "fechaaplicacion >= first_day AND tipodocumento = 'LEGALIZACION'")} AS expenses,
       {total(SIGNED_AMOUNT)} AS closing
FROM {DISTINCT_LEDGER}
JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) months(first_day)
  ON fechaaplicacion < first_day + INTERVAL 1 MONTH
WHERE tipodocumento IN ('CONSIGNACION', 'LEGALIZACION')
GROUP BY ALL"""

_CUMULATIVE_INTERVALS = f"""(
    SELECT *, sum(valor) OVER (PARTITION BY empleado, tipodocumento ORDER BY fechaaplicacion, codigo) AS stop
    FROM {DISTINCT_LEDGER} WHERE valor > 0 AND empleado IS NOT NULL AND fechaaplicacion IS NOT NULL
)"""

ADVANCE_EXPENSE_MATCHING_SQL = f"""
WITH stretches AS {_CUMULATIVE_INTERVALS}
SELECT a.codigo AS advance_codigo, e.codigo AS expense_codigo, a.empleado AS cedula,
       least(a.stop, e.stop) - greatest(a.stop - a.valor, e.stop - e.valor) AS matched,
       (e.fechaaplicacion::DATE - a.fechaaplicacion::DATE)::INTEGER AS days
FROM stretches a JOIN stretches e ON a.empleado = e.empleado AND a.stop - a.valor < e.stop AND e.stop - e.valor < a.stop
WHERE a.tipodocumento = 'CONSIGNACION' AND e.tipodocumento = 'LEGALIZACION'"""

ADVANCE_AGING_SQL = f"""
WITH stretches AS (SELECT * FROM {_CUMULATIVE_INTERVALS} WHERE fechaaplicacion < '2027-01-01'),
spent AS (SELECT empleado, {total("valor", "tipodocumento = 'LEGALIZACION'")} AS spent FROM stretches GROUP BY ALL),
advances AS (
    SELECT empleado, fechaaplicacion::DATE AS day, DATE '2026-12-31' - day AS age, least(valor, stop - spent) AS rest
    FROM stretches JOIN spent USING (empleado) WHERE tipodocumento = 'CONSIGNACION' AND stop > spent
)
SELECT empleado AS cedula, {total("rest", "age <= 30")} AS days_0_30,
       {total("rest", "age BETWEEN 31 AND 60")} AS days_31_60, {total("rest", "age BETWEEN 61 AND 90")} AS days_61_90,
       {total("rest", "age > 90")} AS days_over_90, sum(rest) AS open_total, min(day) AS oldest_open
FROM advances GROUP BY ALL"""
