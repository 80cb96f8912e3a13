"""DuckDB SQL equivalents of the staff reports, using the jobs' default parameters."""

from collections.abc import Mapping

from cuadre.plans.sql import (
    DISTINCT_LEDGER,
    SIGNED_AMOUNT,
    parse_id,
    key,
    number,
    nullify_placeholder_date,
    total,
)
from cuadre.plans.staff.establishment import BENEFIT_FLAGS, column_name
from cuadre.plans.staff.layouts import ESTABLISHMENT_FIELDS, HISTORY_FIELDS
from cuadre.plans.staff.records import BENEFIT_AMOUNT_COLUMNS


def _build_select_list(
    fields: Mapping[str, str], expressions: Mapping[str, str]
) -> str:
    return ", ".join(
        f'{expressions.get(field, field)} AS "{column_name(header)}"'
        for header, field in fields.items()
    )


_FLAGS = (
    "employee.viaticante",
    "contract.pazysalvo",
    *(f"benefit.{name}" for name in BENEFIT_FLAGS),
)
_COMMON_EXPRESSIONS = {
    **{flag: f"if({flag}, 'SI', 'NO')" for flag in _FLAGS},
    "employee.hora": "string_split(employee.hora, '.')[1]",
    "derived.age": "year(age(TIMESTAMP '2026-12-31', employee.fechanacimiento::TIMESTAMP))::INTEGER",
}
_ESTABLISHMENT_EXPRESSIONS = {
    **_COMMON_EXPRESSIONS,
    **{field: parse_id(field) for field in ("employee.nrocedula", "employee.nrohijos")},
    **{
        field: f"trim({field}, ' ')"
        for field in ("contract.numerocontrato", "benefit.contrato")
    },
    **{
        field: number(field, 30, 0)
        for field in (
            "contract.cuenta",
            "contract.tipocontable",
            "contract.cuentanomina",
        )
    },
    **{f"benefit.{name}": number(f"benefit.{name}") for name in BENEFIT_AMOUNT_COLUMNS},
    "contract.riesgoarl": number("contract.riesgoarl", 12, 6),
    "contract.fechainicioetapaproductiva": "nullif(contract.fechainicioetapaproductiva, DATE '1900-01-01')",
    "contract.fecharetiro": nullify_placeholder_date("contract.fecharetiro"),
    "employee.baseviaticos": "ifnull(employee.baseviaticos, 0)",
    "derived.birth_month": "strftime(employee.fechanacimiento, '%b')",
    "derived.first_start": f"min({nullify_placeholder_date('contract.fechainicio')}) OVER (PARTITION BY employee.codigo)",
    "derived.renewal_letter": f"if(contract.estado = 'Activo', {nullify_placeholder_date('contract.fechavencimiento')} - 35, NULL)",
    "derived.status": """CASE ifnull(benefit.estado, '') WHEN '' THEN if(contract.estado = 'Activo', 'A', 'RET')
                         WHEN 'Activo' THEN 'A' WHEN 'Inactivo' THEN 'RET' ELSE benefit.estado END""",
}

ESTABLISHMENT_REPORT_SQL = f"""
SELECT DISTINCT {_build_select_list(ESTABLISHMENT_FIELDS, _ESTABLISHMENT_EXPRESSIONS)}
FROM establecimiento employee
LEFT JOIN contrato contract ON trim(contract.establecimiento, ' ') = trim(employee.nrocedula, ' ')
LEFT JOIN beneficio benefit ON trim(benefit.contrato, ' ') = trim(contract.numerocontrato, ' ')"""

ESTABLISHMENT_ACTIVE_SQL = (
    f"SELECT * FROM ({ESTABLISHMENT_REPORT_SQL}) WHERE estado = 'A'"
)

ESTABLISHMENT_HISTORY_SQL = f"""
SELECT DISTINCT {_build_select_list(HISTORY_FIELDS, _COMMON_EXPRESSIONS)}
FROM establecimiento employee
JOIN contrato contract ON contract.establecimiento = employee.nrocedula
JOIN beneficio benefit ON benefit.contrato = contract.numerocontrato"""

CURRENT_CONTRACT_SQL = """
SELECT e.nrocedula, e.nombre, c.cargo, c.area, c.estado, c.ciudadcontratacion, e.viaticante, e.baseviaticos,
       c.centrocosto
FROM establecimiento e JOIN contrato c ON trim(c.establecimiento, ' ') = trim(e.nrocedula, ' ') AND c.estado = 'Activo'
QUALIFY 1 = row_number() OVER (
    PARTITION BY e.nrocedula
    ORDER BY c.fechainicio DESC, e.codigo DESC, c.cargo, c.area, c.ciudadcontratacion, c.centrocosto)"""

_LATEST_RECORDS = f"""(
    SELECT * FROM (SELECT *, {key("nrocedula")} AS cedula FROM establecimiento) WHERE cedula IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cedula ORDER BY codigo DESC) = 1
)"""

_CONTRACTS = f"""(
    SELECT *, {key("establecimiento")} AS cedula, {nullify_placeholder_date("fechainicio")} AS first_day,
           {nullify_placeholder_date("fecharetiro")} AS final_day
    FROM contrato WHERE cedula IS NOT NULL
)"""

_BALANCES = f"""(
    SELECT {key("empleado")} AS cedula, {total(SIGNED_AMOUNT)} AS saldo, max(fechaaplicacion) AS last_movement
    FROM {DISTINCT_LEDGER} GROUP BY ALL
)"""

HR_EXPIRY_NOTICES_SQL = f"""
WITH active AS (SELECT * FROM {_CONTRACTS} WHERE estado = 'Activo'),
holders AS (SELECT * FROM {_LATEST_RECORDS} WHERE cedula IN (SELECT cedula FROM active))
SELECT *, ({nullify_placeholder_date("expires")} - DATE '2026-12-31')::INTEGER AS days_left
FROM (SELECT cedula, 'contract' AS kind, fechavencimiento AS expires FROM active
      UNION SELECT cedula, 'medical', fechavencimientoexamenmedico FROM holders
      UNION SELECT cedula, 'heights', fechavencimientoalturas FROM holders
      UNION SELECT cedula, 'first_aid', fechavencimientoprimerosauxilios FROM holders)
WHERE days_left <= 35"""

REPORT_CONTRACT_IN_FORCE_SQL = f"""
SELECT r.codigo, trim(r.empleado, ' ') AS cedula, r.fechaaplicacion::DATE AS fecha, c.cedula IS NOT NULL AS in_force,
       trim(c.numerocontrato, ' ') AS numerocontrato, c.fechainicio, c.centrocosto
FROM legalizacion r LEFT JOIN {_CONTRACTS} c
  ON c.cedula = trim(r.empleado, ' ')
 AND r.fechaaplicacion::DATE BETWEEN c.first_day AND ifnull(c.final_day, DATE 'infinity')
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.codigo ORDER BY c.fechainicio DESC, trim(c.numerocontrato, ' ') DESC, c.centrocosto DESC)"""

RETIRED_EMPLOYEES_WITH_BALANCE_SQL = f"""
SELECT cedula, nombre, retired_on, saldo, last_movement
FROM (SELECT cedula, max(final_day) AS retired_on FROM {_CONTRACTS}
      GROUP BY ALL HAVING bool_and(estado IS DISTINCT FROM 'Activo'))
JOIN {_BALANCES} USING (cedula) LEFT JOIN {_LATEST_RECORDS} USING (cedula)
WHERE saldo <> 0"""

MONTHLY_HEADCOUNT_SQL = f"""
SELECT month_end, upper(trim(empresa, ' ')) AS empresa,
       count(DISTINCT cedula) FILTER (month_end BETWEEN first_day AND ifnull(final_day, month_end)) AS headcount,
       count(DISTINCT cedula) FILTER (last_day(first_day) = month_end) AS starters,
       count(DISTINCT cedula) FILTER (last_day(final_day) = month_end) AS leavers
FROM (SELECT *, last_day(unnest(generate_series(DATE '2023-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))) AS month_end
      FROM {_CONTRACTS} WHERE first_day IS NOT NULL)
GROUP BY 1, 2"""

_PAY_COLUMNS = (
    "salario",
    "auxilioalimentacionmensual",
    "auxiliovivienda",
    "rodamiento",
)

PAYROLL_COST_BY_AREA_SQL = f"""
SELECT empresa, area, moneda, count(DISTINCT number) AS contracts,
       {", ".join(f"{total(number('b.' + name))} AS {name}" for name in _PAY_COLUMNS)},
       count(*) - count({number("b.salario")}) AS without_salary
FROM (SELECT DISTINCT {key("numerocontrato")} AS number, upper(trim(empresa, ' ')) AS empresa,
                      upper(trim(area, ' ')) AS area
      FROM contrato WHERE estado = 'Activo')
JOIN (SELECT DISTINCT * FROM beneficio WHERE estado = 'Activo') b ON {key("b.contrato")} = number
GROUP BY ALL"""

# Recursively pair each employee with every manager above them, stopping at the root or on a cycle.
_REPORTING_CHAINS_CTE = f"""
WITH RECURSIVE records AS {_LATEST_RECORDS},
people AS (
    SELECT r.cedula, b.cedula AS boss
    FROM records r LEFT JOIN records b ON b.cedula = trim(r.jefe, ' ') AND b.cedula <> r.cedula
), chains AS (
    SELECT cedula, cedula AS reached, boss AS ahead, [cedula] AS seen FROM people
    UNION ALL
    SELECT chains.cedula, people.cedula, people.boss, list_append(seen, people.cedula)
    FROM chains JOIN people ON people.cedula = ahead WHERE NOT list_contains(seen, people.cedula)
)"""

REPORTING_CHAIN_SQL = f"""{_REPORTING_CHAINS_CTE}
SELECT cedula, boss, reached AS top_boss, (len(seen) - 1)::INTEGER AS depth, reached IS NULL AS circular
FROM people LEFT JOIN (SELECT * FROM chains WHERE ahead IS NULL) USING (cedula)"""

MANAGER_BALANCE_ROLLUP_SQL = f"""{_REPORTING_CHAINS_CTE}
SELECT reached AS cedula, count(*) FILTER (len(seen) = 2) AS direct_reports, count(*) - 1 AS team_size,
       {total("saldo", "len(seen) = 1")} AS own_balance, {total("saldo", "len(seen) > 1")} AS team_balance
FROM chains LEFT JOIN {_BALANCES} USING (cedula)
GROUP BY reached HAVING team_size > 0"""

EMPLOYEE_RECORD_CLUSTERS_SQL = f"""
WITH RECURSIVE identifiers AS (
    SELECT DISTINCT codigo, lower(unnest(
        ['i' || {key("nrocedula")}, 'e' || {key("correopersonal")}, 'p' || {key("telefono")}])) AS identifier
    FROM establecimiento
), reach AS (
    SELECT codigo, codigo AS other FROM identifiers
    UNION
    SELECT reach.codigo, b.codigo
    FROM reach JOIN identifiers a ON a.codigo = other JOIN identifiers b USING (identifier)
)
SELECT reach.codigo, min(other) AS person_codigo, count(DISTINCT other) AS records,
       count(DISTINCT identifier) FILTER (identifier LIKE 'i%') AS id_numbers
FROM reach JOIN identifiers ON identifiers.codigo = other GROUP BY ALL"""
