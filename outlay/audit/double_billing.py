"""Detect duplicate charges billed under different invoice ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.operators.joins import lookup
from outlay.operators.ordered import with_previous_row
from outlay.sources.scratch import materialize
from outlay.staging.invoices import IS_AUDITABLE

MAX_DAYS_APART = 6

_DUPLICATE_CHARGE_KEYS = ("id_proveedor", "area_interna", "monto_usd")


def find_double_billing_suspects(
    invoices: DataFrame, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Find invoices that repeat the same supplier, area and amount within `max_days_apart` days."""
    auditable = invoices.filter(
        f"{IS_AUDITABLE} AND area_interna IS NOT NULL"
    ).selectExpr(
        "id_factura", *_DUPLICATE_CHARGE_KEYS, "fecha_parsed AS fecha", "articulos"
    )
    # Most amounts occur only once, so filter to duplicate keys before sorting.
    duplicate_keys = (
        auditable.groupBy(*_DUPLICATE_CHARGE_KEYS).count().filter("count > 1")
    )
    candidates = materialize(
        lookup(auditable, duplicate_keys, _DUPLICATE_CHARGE_KEYS, "left_semi")
    )
    return (
        with_previous_row(
            candidates, _DUPLICATE_CHARGE_KEYS, ["fecha", "id_factura"], "previous"
        )
        .selectExpr(
            "id_factura",
            *_DUPLICATE_CHARGE_KEYS,
            "fecha",
            "previous.id_factura AS previous_invoice",
            "datediff(fecha, previous.fecha) AS days_apart",
            "coalesce(articulos != '' AND articulos = previous.articulos, false) AS same_items",
        )
        .filter(f"days_apart <= {max_days_apart}")
    )
