"""Check that large purchases were approved in advance for their full amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from outlay import policy
from outlay.functions.dates import utc_date
from outlay.functions.numbers import parse_locale_number
from outlay.functions.text import trim_text

APPROVED = "APROBADA"
NEEDS_APPROVAL = (
    f"fecha_parsed IS NOT NULL AND monto_usd > {policy.PREAUTHORIZATION_LIMIT_USD}"
)


def parse_decisions(raw_decisions: DataFrame) -> DataFrame:
    """Parse decisions into an invoice id, UTC date and `decision` struct sortable by timestamp."""
    return (
        trim_text(raw_decisions, untouched=["estado"])
        .filter("id_factura != ''")
        .select(
            "id_factura",
            utc_date("decidido_ts").alias("decided_on"),
            struct(
                "decidido_ts",
                "id_autorizacion",
                col("estado").eqNullSafe(APPROVED).alias("approved"),
                parse_locale_number("monto_autorizado").alias("ceiling_usd"),
            ).alias("decision"),
        )
    )


def preauthorization_compliance(invoices: DataFrame, decisions: DataFrame) -> DataFrame:
    """Assign a compliance verdict to every dated invoice above the approval limit.

    `decisions` is the output of `parse_decisions`. The effective decision (`ruling`) is the latest
    one on or before the invoice date. The verdict is NONE if there are no decisions, LATE if all
    follow the invoice date, NOT_APPROVED if the effective decision is not an approval, EXCEEDED if
    it does not cover the invoice amount, and OK otherwise.
    """
    large_invoices = invoices.filter(NEEDS_APPROVAL).selectExpr(
        "id_factura", "area_interna", "fecha_parsed AS fecha", "monto_usd"
    )
    # Only a day's latest decision can take effect, so join at most one row per invoice and day.
    latest_per_day = decisions.groupBy("id_factura", "decided_on").agg(
        F.max("decision").alias("decision")
    )
    return (
        large_invoices.join(latest_per_day, "id_factura", "left")
        .groupBy(*large_invoices.columns)
        .agg(
            count("decision").alias("decisions"),
            expr("max(IF(decided_on <= fecha, decision, NULL)) AS ruling"),
        )
        .selectExpr(
            *large_invoices.columns,
            "ruling.id_autorizacion",
            """CASE WHEN decisions = 0 THEN 'NONE'
                    WHEN ruling IS NULL THEN 'LATE'
                    WHEN NOT ruling.approved THEN 'NOT_APPROVED'
                    WHEN ruling.ceiling_usd >= monto_usd THEN 'OK'
                    ELSE 'EXCEEDED' END AS verdict""",
        )
    )
