"""Declared schemas of the source tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the five manually maintained CSV tables, in file order. All are loaded as strings.
CSV_COLUMNS = {
    "proveedores": ("id_proveedor", "cuit", "nombre", "provincia", "rubro"),
    "facturas": (
        "id_factura",
        "id_proveedor",
        "monto_usd",
        "area_interna",
        "fecha",
        "articulos",
    ),
    "ipc": (
        "periodo_ipc",
        "fecha_ipc",
        "ipc",
        "ipc_fecha_max",
        "fecha_ipc_max",
        "coeficiente",
    ),
    "tc": ("tipo_cambio", "periodo"),
    "savings_proy": ("rubros", "factibilidad", "kpi_min", "kpi_max", "variacion"),
}


def _build_string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


SCHEMAS = {
    **{
        table: StructType(_build_string_fields(*columns))
        for table, columns in CSV_COLUMNS.items()
    },
    "archivos_csv": StructType(
        [
            *_build_string_fields("archivo", "tabla"),
            StructField("subido_ts", TimestampType()),
            *_build_string_fields("contenido"),
        ]
    ),
    "facturas_erp": StructType(
        [
            StructField("id_evento", LongType()),
            StructField("emitido_ts", TimestampType()),
            *_build_string_fields("operacion", *CSV_COLUMNS["facturas"]),
        ]
    ),
    "autorizaciones": StructType(
        [
            StructField("id_autorizacion", LongType()),
            *_build_string_fields("id_factura"),
            StructField("decidido_ts", TimestampType()),
            *_build_string_fields("estado", "monto_autorizado", "aprobador"),
        ]
    ),
    "acuerdos_marco": StructType(
        [
            StructField("id_acuerdo", LongType()),
            *_build_string_fields("id_proveedor", "vigencia_desde", "vigencia_hasta"),
            StructField(
                "precios",
                ArrayType(StructType(_build_string_fields("sku", "precio_usd"))),
            ),
        ]
    ),
    "cotizaciones": StructType(
        [
            StructField("id_cotizacion", LongType()),
            *_build_string_fields(
                "id_proveedor", "area_interna", "fecha", "sku", "precio_usd"
            ),
        ]
    ),
}
