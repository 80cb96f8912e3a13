"""Column layouts for the denormalized staff reports.

Each layout maps a header to its source field, as `table.column`. The establishment headers match what
HR's workbooks expect, including typos and trailing spaces. The history headers are uppercased and some
are reworded, so workbooks that look up those columns by header may need updating.
"""

ESTABLISHMENT_FIELDS = {
    "CEDULA": "employee.nrocedula",
    "NOMBRE": "employee.nombre",
    "ESTADO": "derived.status",
    "EMPRESA": "contract.empresa",
    "AREA": "contract.area",
    "CARGO ESTABLECIMIENTO": "contract.cargo",
    "GERENCIA": "contract.gerencia",
    "JEFE INMEDIATO": "contract.jefe",
    "REGIONAL QUE REPORTA": "contract.regional",
    "CENTRO DE COSTO": "contract.centrocosto",
    "CUENTA": "contract.cuenta",
    "TIPO": "contract.tipocontable",
    "NOMINA": "contract.nomina",
    "RIESGO ARL": "contract.riesgoarl",
    "A.R.L": "contract.arl",
    "CORREO CORPORTIVO": "employee.correocorporativo",
    "VIATICANTE": "employee.viaticante",
    "BASE VIATICOS": "employee.baseviaticos",
    "NUMERO CONTRATO": "contract.numerocontrato",
    "ESTADO CONTRATO": "contract.estado",
    "TIPO DE CONTRATO": "contract.tipo",
    "CIUDAD CONTRATACION": "contract.ciudadcontratacion",
    "1A FECHA INGRESO": "derived.first_start",
    "FECHA ULTIMO INGRESO": "contract.fechainicio",
    "FECHA INICIO ETAPA PRODUCTIVA": "contract.fechainicioetapaproductiva",
    "FECHA VENCIMIENTO CONTRATO": "contract.fechavencimiento",
    "FECHA RETIRO": "contract.fecharetiro",
    "CARTA DE PRORROGA": "derived.renewal_letter",
    "OBSERVACIONES CONTRATO": "contract.observaciones",
    "NUMERO BENEFICIO": "benefit.contrato",
    "ESTADO BENEFICIO": "benefit.estado",
    "SALARIO AÑO 2025": "benefit.salario",
    "AUXILIO LEGAL TRANSPORTE": "benefit.auxiliolegaltransporte",
    "AUX ALIMENTACION MENSUAL": "benefit.auxilioalimentacionmensual",
    "AUX ALIMENTACION (QUINCENAL)": "benefit.auxilioalimentacionquincenal",
    "AUX VIVIENDA ": "benefit.auxiliovivienda",
    "RODAMIENTO": "benefit.rodamiento",
    "BASE RODAMIENTO": "benefit.baserodamiento",
    "VALOR MAXIMO BONO 40%": "benefit.valormaximobono",
    "CAPACIDAD ENDEUDAMIENTO": "benefit.capacidadendeudamiento",
    "AUTORIZAN RODAMIENTO": "benefit.autorizacionrodamiento",
    "AUTORIZAN HORAS EXTRAS": "benefit.autorizacionhorasextras",
    "OBSERVACIONES BENEFICIO": "benefit.observaciones",
    "BANCO": "contract.banco",
    "CTA DE NOMINA": "contract.cuentanomina",
    "E.P.S": "contract.eps",
    "A.F.P": "contract.afp",
    "C.C.F": "contract.ccf",
    "A.F.C": "contract.afc",
    "EXAMEN DE INGRESO": "employee.examenmedico",
    "FECHA VENCIMIENTO EXAMEN DE INGRESO": "employee.fechavencimientoexamenmedico",
    "CERTIFICADO TRABAJO EN ALTURAS": "employee.certificadoalturas",
    "FECHA VENCIMIENTO TRABAJO EN ALTURAS": "employee.fechavencimientoalturas",
    "CERTIFICADO PRIMEROS AUXILIOS": "employee.certificadoprimerosauxilios",
    "FECHA VENCIMIENTO PRIMEROS AUXILIOS": "employee.fechavencimientoprimerosauxilios",
    "ARCHIVO CONTRATO": "contract.archivo",
    "FECHA NACIMIENTO": "employee.fechanacimiento",
    "MES CUMPLEAÑOS": "derived.birth_month",
    "SEXO": "employee.sexo",
    "EDAD": "derived.age",
    "RH": "employee.rh",
    "CUANTOS HIJOS": "employee.nrohijos",
    "CORREO PERSONAL": "employee.correopersonal",
    "GRADO ALCANZADO": "employee.gradoalcanzado",
    "TITULO OBTENIDO": "employee.tituloobtenido",
    "TARJETA PROFESIONAL": "employee.tarjetaprofesional",
    "CUIDAD DE RESIDENCIA": "employee.ciudadresidencia",
    "DIRECCION RESIDENCIA": "employee.direccionresidencia",
    "BARRIO": "employee.barrio",
    "TELEFONO": "employee.telefono",
    "TALLA CAMISA": "employee.tallacamisa",
    "TALLA PANTALON ": "employee.tallapantalon",
    "TALLA BOTAS": "employee.tallabotas",
    "CONTACTO EMERGENCIA": "employee.contactoemergencia",
    "PARENTESCO": "employee.parentesco",
    "TELEFONO CONTACTO EMERGENCIA": "employee.telefonocontactoemergencia",
    "ARCHIVO 1": "employee.archivo1",
    "ARCHIVO 2": "employee.archivo2",
    "ARCHIVO 3": "employee.archivo3",
    "ARCHIVO 4": "employee.archivo4",
    "CODIGO": "employee.codigo",
    "FECHA DE REGISTRO": "employee.fecha",
    "HORA DE REGISTRO": "employee.hora",
}

HISTORY_FIELDS = {
    "CODIGO": "employee.codigo",
    "FECHA DE REGISTRO": "employee.fecha",
    "HORA DE REGISTRO": "employee.hora",
    "NUMERO DE CEDULA": "employee.nrocedula",
    "NOMBRE": "employee.nombre",
    "FECHA DE NACIMIENTO": "employee.fechanacimiento",
    "EDAD": "derived.age",
    "PRIMERA FECHA INGRESO": "employee.primerafechaingreso",
    "CARGO": "employee.cargo",
    "EMPRESA": "employee.empresa",
    "ESTADO": "contract.estado",
    "CENTRO DE COSTO": "employee.centrocosto",
    "CUENTA": "employee.cuenta",
    "TIPO": "employee.tipo",
    "NOMINA": "employee.nomina",
    "REGIONAL": "employee.regional",
    "AREA": "employee.area",
    "JEFE": "employee.jefe",
    "GERENCIA": "employee.gerencia",
    "CIUDAD DE CONTRATACION": "employee.ciudadcontratacion",
    "GRADO ALCANZADO": "employee.gradoalcanzado",
    "TITULO OBTENIDO": "employee.tituloobtenido",
    "TARJETA PROFESIONAL": "employee.tarjetaprofesional",
    "RH": "employee.rh",
    "CUENTA DE NOMINA": "employee.cuentanomina",
    "BANCO": "employee.banco",
    "RIESGO ARL": "employee.riesgoarl",
    "SEXO": "employee.sexo",
    "NUMERO DE HIJOS": "employee.nrohijos",
    "CORREO CORPORATIVO": "employee.correocorporativo",
    "CORREO PERSONAL": "employee.correopersonal",
    "ARL": "employee.arl",
    "EPS": "employee.eps",
    "AFP": "employee.afp",
    "CCF": "employee.ccf",
    "AFC": "employee.afc",
    "VIATICANTE": "employee.viaticante",
    "BASE VIATICOS": "employee.baseviaticos",
    "TALLA CAMISA": "employee.tallacamisa",
    "TALLA PANTALON": "employee.tallapantalon",
    "TALLA BOTAS": "employee.tallabotas",
    "EXAMEN DE INGRESO": "employee.examenmedico",
    "FECHA VENCIMIENTO EXAMEN DE INGRESO": "employee.fechavencimientoexamenmedico",
    "CERTIFICADO TRABAJO EN ALTURAS": "employee.certificadoalturas",
    "FECHA VENCIMIENTO TRABAJO EN ALTURAS": "employee.fechavencimientoalturas",
    "CERTIFICADO PRIMEROS AUXILIOS": "employee.certificadoprimerosauxilios",
    "FECHA VENCIMIENTO PRIMEROS AUXILIOS": "employee.fechavencimientoprimerosauxilios",
    "TIPO CONTRATO": "contract.tipo",
    "FECHA INICIO CONTRATO": "contract.fechainicio",
    "FECHA INICIO ETAPA PRODUCTIVA": "contract.fechainicioetapaproductiva",
    "FECHA VENCIMIENTO": "contract.fechavencimiento",
    "FECHA RETIRO": "contract.fecharetiro",
    "DURACION MESES": "contract.duracionmeses",
    "ESTADO CONTRATO": "contract.estado",
    "CAUSA TERMINACION": "contract.causaterminacion",
    "PAZ Y SALVO": "contract.pazysalvo",
    "FECHA INICIO BENEFICIO": "benefit.fechainicio",
    "FECHA FIN": "benefit.fechafin",
    "SALARIO": "benefit.salario",
    "MONEDA": "benefit.moneda",
    "VALOR MAXIMO BONO": "benefit.valormaximobono",
    "CAPACIDAD ENDEUDAMIENTO": "benefit.capacidadendeudamiento",
    "AUTORIZACION HORAS EXTRAS": "benefit.autorizacionhorasextras",
    "AUXILIO ALIMENTACION QUINCENAL": "benefit.auxilioalimentacionquincenal",
    "AUXILIO ALIMENTACION MENSUAL": "benefit.auxilioalimentacionmensual",
    "BASE RODAMIENTO": "benefit.baserodamiento",
    "AUTORIZACION RODAMIENTO": "benefit.autorizacionrodamiento",
    "RODAMIENTO": "benefit.rodamiento",
    "AUXILIO VIVIENDA": "benefit.auxiliovivienda",
    "PERIODICIDAD PAGO": "benefit.periodicidadpago",
    "ESTADO BENEFICIO": "benefit.estado",
}
