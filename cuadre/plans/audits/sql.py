"""DuckDB reference queries for the audits."""

from cuadre.plans.sql import (
    CATEGORY,
    LINE_AMOUNT,
    REPORTED_LINES,
    parse_id,
    is_posted,
    key,
    number,
    total,
)
from cuadre.plans.staff.records import ACCOUNT_NUMBER_COLUMNS, BENEFIT_AMOUNT_COLUMNS

LEDGER_DOCUMENT_RECONCILIATION_SQL = f"""
WITH stated AS (
    SELECT 'CONSIGNACION' AS tipo, codigoconsignacion AS radicado, {total("valor")} AS document_amount
    FROM consignacion WHERE {is_posted("estado")} GROUP BY ALL
    UNION ALL
    SELECT 'LEGALIZACION', codigolegalizacion, {total("valortotal")}
    FROM legalizacion WHERE {is_posted("estado")} GROUP BY ALL
), booked AS (
    SELECT tipodocumento AS tipo, numerodocumento AS radicado, {total("valor")} AS ledger_amount
    FROM transaccionviaticos WHERE tipo IN ('CONSIGNACION', 'LEGALIZACION') GROUP BY ALL
)
SELECT tipo, radicado,
       CASE WHEN ledger_amount IS NULL THEN 'not_in_ledger' WHEN document_amount IS NULL THEN 'no_posted_document'
            WHEN ledger_amount <> document_amount THEN 'amount_differs' END AS finding,
       document_amount, ledger_amount, ifnull(ledger_amount, 0) - ifnull(document_amount, 0) AS difference
FROM stated FULL JOIN booked USING (tipo, radicado) WHERE radicado IS NOT NULL AND finding IS NOT NULL"""

REPORT_TOTAL_VS_LINES_SQL = f"""
SELECT codigo, codigolegalizacion,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN valortotal IS NULL THEN 'no_total'
            WHEN valortotal <> lines_total THEN 'differs' END AS finding,
       valortotal, line_count, lines_total, valortotal - lines_total AS difference
FROM (SELECT codigo, codigolegalizacion, valortotal, count(l.legalizacion) AS line_count,
             {total(LINE_AMOUNT)} AS lines_total
      FROM legalizacion r LEFT JOIN linealegalizacion l ON l.legalizacion = r.codigo GROUP BY ALL)
WHERE finding IS NOT NULL"""

DUPLICATE_EXPENSE_CLAIMS_SQL = f"""
SELECT cedula, spent_on, categoria, amount, count(DISTINCT codigo) AS reports, count(*) AS line_count,
       min(codigo) AS first_report, max(codigo) AS last_report
FROM (SELECT {key("empleado")} AS cedula, fecharealgasto::DATE AS spent_on, {CATEGORY} AS categoria,
             {LINE_AMOUNT} AS amount, codigo
      FROM {REPORTED_LINES})
WHERE cedula IS NOT NULL AND spent_on IS NOT NULL AND amount > 0 GROUP BY ALL HAVING reports >= 2"""

EXPENSE_OUTLIERS_SQL = f"""
WITH lines AS (
    SELECT l.legalizacion, ot, fecharealgasto, {CATEGORY} AS categoria, {LINE_AMOUNT} AS amount
    FROM linealegalizacion l WHERE amount > 0
), quartiles AS (
    SELECT categoria, amounts[(len(amounts) + 3) // 4] AS q1, amounts[(3 * len(amounts) + 3) // 4] AS q3
    FROM (SELECT categoria, list(amount ORDER BY amount) AS amounts FROM lines GROUP BY ALL)
)
SELECT lines.*, q3 + 3 * (q3 - q1) AS fence
FROM lines JOIN quartiles ON lines.categoria IS NOT DISTINCT FROM quartiles.categoria WHERE amount > fence"""


def _foreign_key_audit_sql(
    name: str, child_table: str, child_col: str, target: str, target_col: str
) -> str:
    return f"""
    SELECT '{name}' AS link, count(*) AS row_count, count(*) - count(value) AS blank,
           count(value) FILTER (targets = 0) AS dangling, count(value) FILTER (targets = 1) AS matched,
           count(value) FILTER (targets > 1) AS ambiguous
    FROM (SELECT value, (SELECT count(*) FROM {target} t WHERE trim(t.{target_col}::VARCHAR, ' ') = value) AS targets
          FROM (SELECT {key(f"r.{child_col}::VARCHAR")} AS value FROM {child_table} r))"""


def _ledger_entries_sql(document_type: str) -> str:
    return (
        f"(SELECT * FROM transaccionviaticos WHERE tipodocumento = '{document_type}')"
    )


LINK_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    [
        _foreign_key_audit_sql(
            "ledger_deposit",
            _ledger_entries_sql("CONSIGNACION"),
            "numerodocumento",
            "consignacion",
            "codigoconsignacion",
        ),
        _foreign_key_audit_sql(
            "ledger_report",
            _ledger_entries_sql("LEGALIZACION"),
            "numerodocumento",
            "legalizacion",
            "codigolegalizacion",
        ),
        _foreign_key_audit_sql(
            "ledger_employee",
            "transaccionviaticos",
            "empleado",
            "establecimiento",
            "nrocedula",
        ),
        _foreign_key_audit_sql(
            "line_report", "linealegalizacion", "legalizacion", "legalizacion", "codigo"
        ),
        _foreign_key_audit_sql(
            "line_order", "linealegalizacion", "ot", "otviaticos", "numero"
        ),
        _foreign_key_audit_sql(
            "contract_employee",
            "contrato",
            "establecimiento",
            "establecimiento",
            "nrocedula",
        ),
        _foreign_key_audit_sql(
            "benefit_contract", "beneficio", "contrato", "contrato", "numerocontrato"
        ),
    ]
)

STAFF_NUMBER_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS value, count(*) AS row_count
        FROM {table} WHERE {key(name)} IS NOT NULL AND {parsed} IS NULL GROUP BY {name}"""
    for table, name, parsed in (
        *(
            ("establecimiento", name, parse_id(name))
            for name in ("nrocedula", "nrohijos")
        ),
        *(("contrato", name, number(name, 30, 0)) for name in ACCOUNT_NUMBER_COLUMNS),
        ("contrato", "riesgoarl", number("riesgoarl", 12, 6)),
        *(("beneficio", name, number(name)) for name in BENEFIT_AMOUNT_COLUMNS),
    )
)
