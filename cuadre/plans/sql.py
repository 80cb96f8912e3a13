"""DuckDB SQL fragments shared by queries in several packages."""

LINE_AMOUNT = (
    "(coalesce(l.valorconfactura, 0)::DECIMAL(38,2) + coalesce(l.valorsinfactura, 0))"
)
REPORTED_LINES = "linealegalizacion l JOIN legalizacion r ON l.legalizacion = r.codigo"
CATEGORY = "nullif(upper(trim(l.categoria, ' ')), '')"
COST_OBJECT = (
    "CASE WHEN trim(l.ot, ' ') <> '' THEN l.ot ELSE concat('C', l.centrocosto) END"
)
NULLABLE_COST_OBJECT = (
    "CASE WHEN trim(l.ot, ' ') <> '' THEN l.ot ELSE 'C' || l.centrocosto END"
)
DISTINCT_LEDGER = "(SELECT DISTINCT * FROM transaccionviaticos)"
SIGNED_AMOUNT = "CASE tipodocumento WHEN 'CONSIGNACION' THEN valor WHEN 'LEGALIZACION' THEN -valor ELSE 0 END"


def parse_id(expr: str) -> str:
    """Return SQL that parses an ID as BIGINT, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,18}} *') THEN trim({expr})::BIGINT END"


def number(expr: str, digits: int = 16, decimals: int = 2) -> str:
    """Return SQL that parses a numeric string as DECIMAL, or null if it is invalid."""
    fraction = rf"(\.[0-9]{{1,{decimals}}})?" if decimals else ""
    return f"""CASE WHEN regexp_full_match({expr}, ' *-?[0-9]{{1,{digits}}}{fraction} *')
               THEN trim({expr})::DECIMAL({digits + decimals},{decimals}) END"""


def key(expr: str) -> str:
    """Return SQL that trims a string and converts blanks to null."""
    return f"nullif(trim({expr}, ' '), '')"


def is_posted(status: str) -> str:
    """Return a SQL predicate that matches the posted status, ignoring case and surrounding spaces."""
    return f"upper(trim({status}, ' ')) = 'CONTABILIZADO'"


def month_name(date_expr: str) -> str:
    """Return SQL for the Spanish month name of a date."""
    names = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
    return f"string_split('{names}', ' ')[month({date_expr})]"


def nullify_placeholder_date(date_expr: str) -> str:
    """Return SQL that converts placeholder dates to null."""
    return f"CASE WHEN {date_expr} NOT IN ('1900-01-01', '1900-01-02', '1990-01-01') THEN {date_expr} END"


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums a monetary amount over rows matching `condition`, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(38,2)"


def round_to_pesos(amount: str, factor: str = "1") -> str:
    """Return SQL that multiplies `amount` by `factor` and rounds to whole pesos."""
    return f"round(({amount})::DECIMAL(30,2) * {factor})::BIGINT"
