"""Generate small random tables of dirty data. All values are synthetic, and many are deliberately malformed.

Values are sampled from short lists to produce duplicate keys, sort ties, dangling foreign keys and circular references.
Only two ERP invariants hold: rows with the same `codigo` are exact duplicates, and sheet positions are unique.
"""

from random import Random

from cuadre.sources.schemas import SCHEMAS
from tests.tables import make_sheet_rows

IDS = (
    ["1"] * 8
    + [str(number) for number in range(2, 14)]
    + [" 2", "3 ", "03", "", " ", "x7", "4\n", "9" * 19]
)
CODES = [f"{area}-{number}" for area in ("A", "B") for number in range(12)] + [
    "a-1",
    "A-1 ",
    "",
    "AB",
    "-5",
    "A-1-2",
]
ORDERS = [str(number) for number in range(100, 112)] + [
    " 100",
    "101 ",
    "",
    "  ",
    "17000",
    "17001",
    "C7",
    "x",
]
CONTRACTS = [f"K{number}" for number in range(25)] + [" K1", "K2 ", ""]
NAMES = [
    "Ana Peñara",
    "ANA PEÑARA",
    "ana penara ",
    "Ñur",
    "Zoe O'Prueba",
    "ñ\nr",
    "",
    " ",
    'Éric "E" \\',
]
NUMBERS = [
    "100",
    " 250.5 ",
    "-3.25",
    "1.234",
    "1,5",
    "N/A",
    "",
    " ",
    "+4",
    "1e3",
    "7\n",
    "1" * 16,
    "1" * 17,
]
AMOUNT_CELLS = [
    "$ 1.234.567,89",
    "1500.5",
    " 2.000 ",
    "-$ 7,5",
    "1,2,3",
    "12d",
    "NaN",
    "1e3",
    "(5)",
    "5\n",
    " ",
    "$",
]
STATUSES = ["CONTABILIZADO"] * 4 + [
    " Contabilizado ",
    "contabilizado",
    "NO CONTABILIZADO",
    "EN FIRME",
    "pendiente ",
]
STAFF_STATUSES = [
    "Activo",
    "Activo",
    "Terminado",
    "Terminado",
    "Inactivo",
    "activo",
    "Activo ",
    "A",
    "",
    " ",
]

# Synthetic chat SQL statements. Some are destructive, but they are only validated, never executed.
STATEMENTS = [
    *(
        "SELECT 1",
        " \n```SQL\n select * from Legalizacion\n```\t",
        "``````",
        "```sql```select 1```",
        "```",
        "",
        "hola",
    ),
    *(
        "select updated_at, drop from consignacion",
        "SELECT * FROM pg_tables",
        "SELECT 1 ```\n;",
        "DELETE FROM x",
    ),
]

VALUES_BY_TYPE = {
    "string": ["a", "B", "b ", "ñ", ""],
    "bigint": [1, 2, 3],
    "int": [0, 1, 2],
    "boolean": [True, False],
    "double": [0.0, -5.0, 15005.0, 2000.0, float("inf"), float("nan")],
    "decimal(18,2)": [
        "0",
        "2.50",
        "-2.50",
        "0.49",
        "100",
        "100",
        "125",
        "300",
        "1000000",
        "98765432109876.55",
    ],
    "date": [
        *(
            "1900-01-01",
            "1900-01-02",
            "1990-01-01",
            "2000-02-29",
            "2022-12-31",
            "2023-01-31",
            "2024-01-01",
        ),
        *(
            "2025-01-31",
            "2025-02-01",
            "2026-11-30",
            "2026-12-31",
            "2027-02-04",
            "2027-02-05",
            "9999-12-31",
        ),
    ],
    "timestamp_ntz": [
        *(
            "1899-12-31 23:59:59",
            "2021-01-03",
            "2024-01-01",
            "2025-01-31 23:59:59",
            "2025-01-31 23:59:59.5",
        ),
        *(
            "2025-12-31",
            "2025-12-31 12:00",
            "2026-01-01",
            "2026-01-01",
            "2026-09-30",
            "2026-10-02",
            "2026-11-01",
        ),
        *(
            "2026-11-30 23:59:59.999999",
            "2026-12-01",
            "2026-12-15 23:00",
            "2026-12-31 23:59:59.5",
            "2027-01-01",
        ),
    ],
}
VALUES_BY_COLUMN = {
    "empleado nrocedula establecimiento jefe": IDS,
    "codigoconsignacion codigolegalizacion numerodocumento seleccion_pago.contrato": CODES,
    "ot numero orden orden_vieja_nueva": ORDERS,
    "numerocontrato beneficio.contrato": CONTRACTS,
    "nombreempleado nombre": NAMES,
    "salario auxilioalimentacionmensual auxiliovivienda rodamiento cuenta riesgoarl nrohijos": NUMBERS,
    "consignacion.estado legalizacion.estado": [*STATUSES, "RECHAZADO"],
    "contrato.estado beneficio.estado": STAFF_STATUSES,
    "correopersonal telefono": [
        *(f"v{number}" for number in range(150)),
        " V1",
        "",
        " ",
    ],
    "legalizacion": [1] * 20 + list(range(1, 70)),
    "tipodocumento": ["CONSIGNACION", "LEGALIZACION"] * 4
    + ["AJUSTE", "consignacion", "LEGALIZACION "],
    "sentencia": STATEMENTS,
    "hora": ["08:00:00", "08:00:00.5"],
}
ROW_COUNTS = {
    "transaccionviaticos": 400,
    "linealegalizacion": 300,
    "establecimiento": 30,
    "contrato": 45,
    "otviaticos": 15,
}

PRIMARY_HEADINGS = [
    "OP",
    "Orden ",
    "ORDEN",
    "VR. CONTRATADO",
    "Cajas\nMenores",
    "UBICACIÓN",
    "UBICACION",
    "Estado",
]
SERVICE_HEADINGS = [
    "NUMERO OS",
    "Cliente",
    "CLIENTE",
    "Subc. Costos",
    "CC",
    "ciudad",
    "Valor presupuestado",
]
UNMAPPED_HEADINGS = [None, None, " nan", "%", "A B", "A_B", "a b 1", "col_1"]


def _get_candidate_values(table: str, column: str, data_type: str) -> list:
    matches = (
        choices
        for names, choices in VALUES_BY_COLUMN.items()
        if {column, f"{table}.{column}"} & set(names.split())
    )
    return next(matches, VALUES_BY_TYPE[data_type])


def _generate_rows(rng: Random, table: str) -> list[dict]:
    choices = {
        field.name: _get_candidate_values(
            table, field.name, field.dataType.simpleString()
        )
        for field in SCHEMAS[table]
    }
    rows = [
        {
            name: None if rng.random() < 0.1 else rng.choice(options)
            for name, options in choices.items()
        }
        for _ in range(ROW_COUNTS.get(table, 60))
    ]
    if "codigo" in choices:
        rows = [row | {"codigo": row_id} for row_id, row in enumerate(rows, start=1)]
    if table not in ("legalizacion", "consulta_chat"):
        rows += rng.choices(rows, k=len(rows) // 5)
    return rows


def _generate_sheet_rows(rng: Random, workbook_id: int, sheet_name: str) -> list[dict]:
    headers = (
        PRIMARY_HEADINGS if sheet_name == "BASE" else SERVICE_HEADINGS + [None] * 3
    ) + UNMAPPED_HEADINGS
    headers = rng.sample(headers, len(headers) - rng.choice([0, 0, 2, 9]))
    title_rows = rng.choices(
        [[], ["Informe"], ["ORD", "EN", "O", "P"]], k=rng.choice([0, 2, 2, 2, 19, 20])
    )
    cell_values = (
        [None] * 3 + ORDERS + AMOUNT_CELLS + ["20", "020", "10", " 10", "20.0"]
    )
    data_rows = [
        rng.choices(cell_values, k=len(headers)) for _ in range(rng.choice([0, 12, 30]))
    ]
    return make_sheet_rows(
        workbook_id, sheet_name, *title_rows, headers, *data_rows, *data_rows[:2], []
    )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        table: _generate_rows(rng, table)
        for table in SCHEMAS
        if table not in ("hoja_ordenes", "pregunta_chat")
    }
    sheets = [
        _generate_sheet_rows(rng, workbook_id, sheet_name)
        for workbook_id in range(12)
        for sheet_name in ("BASE", "SERVICIO")
    ]
    tables["hoja_ordenes"] = [
        row for sheet in sheets for row in sheet if rng.random() > 0.03
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
