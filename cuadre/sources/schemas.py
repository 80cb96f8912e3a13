"""Names and declared schemas of the ERP tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ADVANCES = "consignacion"
REPORTS = "legalizacion"
LINES = "linealegalizacion"
LEDGER = "transaccionviaticos"
KNOWN_ORDERS = "otviaticos"
PAYMENT_SELECTIONS = "seleccion_pago"
EMPLOYEES = "establecimiento"
CONTRACTS = "contrato"
BENEFITS = "beneficio"
SHEETS = "hoja_ordenes"
ORDER_MASTER = "basegeneralcostos"
CHAT_REQUESTS = "consulta_chat"
CHAT_QUESTIONS = "pregunta_chat"

# Columns that hold the cells of an ingested spreadsheet row, from left to right.
CELL_COLUMNS = tuple(f"c{index}" for index in range(36))

_PESO_TYPE = DecimalType(18, 2)


def _build_fields(names: str, data_type: DataType = StringType()) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _build_document_schema(code_col: str, amount_col: str) -> StructType:
    return StructType(
        _build_fields("codigo", LongType())
        + _build_fields(code_col)
        + _build_fields("fecha", DateType())
        + _build_fields("hora")
        + _build_fields("fechaaplicacion", TimestampNTZType())
        + _build_fields("empleado nombreempleado area")
        + _build_fields(amount_col, _PESO_TYPE)
        + _build_fields("estado")
        + _build_fields("usuario", LongType())
        + _build_fields("observaciones")
        + _build_fields("anexo", IntegerType())
        + _build_fields("centrocosto cargo ciudad")
    )


_JOB_FIELDS = _build_fields(
    "empresa area cargo gerencia jefe regional centrocosto nomina arl cuenta riesgoarl "
    "cuentanomina ciudadcontratacion banco eps afp ccf afc"
)

SCHEMAS: dict[str, StructType] = {
    ADVANCES: _build_document_schema("codigoconsignacion", "valor"),
    REPORTS: _build_document_schema("codigolegalizacion", "valortotal"),
    LINES: StructType(
        _build_fields("legalizacion", LongType())
        + _build_fields("ot centrocosto subcentrocosto categoria")
        + _build_fields("valorconfactura valorsinfactura", _PESO_TYPE)
        + _build_fields("fecharealgasto", TimestampNTZType())
    ),
    LEDGER: StructType(
        _build_fields("codigo", LongType())
        + _build_fields("fechaaplicacion", TimestampNTZType())
        + _build_fields("empleado numerodocumento tipodocumento")
        + _build_fields("valor", _PESO_TYPE)
    ),
    KNOWN_ORDERS: StructType(_build_fields("numero cliente ciudad")),
    PAYMENT_SELECTIONS: StructType(
        _build_fields("contrato")
        + _build_fields("usuario", LongType())
        + _build_fields("marcado", TimestampNTZType())
    ),
    EMPLOYEES: StructType(
        _build_fields("codigo", LongType())
        + _build_fields("fecha", DateType())
        + _build_fields(
            "hora nrocedula nombre correocorporativo correopersonal sexo rh gradoalcanzado "
            "tituloobtenido tarjetaprofesional ciudadresidencia direccionresidencia barrio telefono "
            "tallacamisa tallapantalon tallabotas contactoemergencia parentesco "
            "telefonocontactoemergencia archivo1 archivo2 archivo3 archivo4"
        )
        + _build_fields("viaticante", BooleanType())
        + _build_fields("baseviaticos", _PESO_TYPE)
        + _build_fields("nrohijos")
        + _build_fields("fechanacimiento", DateType())
        + _build_fields("examenmedico")
        + _build_fields("fechavencimientoexamenmedico", DateType())
        + _build_fields("certificadoalturas")
        + _build_fields("fechavencimientoalturas", DateType())
        + _build_fields("certificadoprimerosauxilios")
        + _build_fields(
            "fechavencimientoprimerosauxilios primerafechaingreso", DateType()
        )
        + _build_fields("tipo")
        + _JOB_FIELDS
    ),
    CONTRACTS: StructType(
        _build_fields("numerocontrato establecimiento estado tipo")
        + _JOB_FIELDS
        + _build_fields("tipocontable observaciones archivo")
        + _build_fields(
            "fechainicio fechainicioetapaproductiva fechavencimiento fecharetiro",
            DateType(),
        )
        + _build_fields("duracionmeses", IntegerType())
        + _build_fields("causaterminacion")
        + _build_fields("pazysalvo", BooleanType())
    ),
    BENEFITS: StructType(
        _build_fields(
            "contrato estado salario auxilioalimentacionmensual auxilioalimentacionquincenal "
            "auxiliovivienda rodamiento baserodamiento valormaximobono capacidadendeudamiento "
            "auxiliolegaltransporte observaciones"
        )
        + _build_fields("autorizacionrodamiento autorizacionhorasextras", BooleanType())
        + _build_fields("fechainicio fechafin", DateType())
        + _build_fields("moneda periodicidadpago")
    ),
    SHEETS: StructType(
        _build_fields("libro", LongType())
        + _build_fields("hoja")
        + _build_fields("row_idx", LongType())
        + _build_fields(" ".join(CELL_COLUMNS))
    ),
    # The 31 columns of the work-order master, in load order.
    ORDER_MASTER: StructType(
        _build_fields(
            "op orden orden_vieja_nueva clasificacion_de_la_orden cc scc b especialidad cod_uen uen "
            "sub_indice estado apertura_siigo cierre_siigo descripcion_producto_terminado codigo_pp "
            "codigo_pt categoria_sub_indice cliente ubicaci_n estado_base_contrato "
            "apertura_base_contratos cierre_base_contratos ingeniero ot_planta nit uen_fact"
        )
        + _build_fields("vr_contratado", DoubleType())
        + _build_fields("descripcion")
        + _build_fields("cajas_menores", DoubleType())
        + _build_fields("fuente")
    ),
    CHAT_REQUESTS: StructType(
        _build_fields("codigo", LongType())
        + _build_fields("recibida", TimestampNTZType())
        + _build_fields("usuario", LongType())
        + _build_fields("pregunta sentencia")
    ),
    CHAT_QUESTIONS: StructType(
        _build_fields("codigo", LongType())
        + _build_fields("recibida", TimestampNTZType())
        + _build_fields("pregunta")
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise SchemaMismatch if a table's schema differs from the declared one. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"table {table}: " + "; ".join(errors))
