"""Invoice version history (SCD Type 2) for auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outlay.feed.events import CANCELLED, counting_events
from outlay.operators.ordered import with_adjacent_rows
from outlay.operators.sieve import sift_by_keys
from outlay.sources.scratch import materialize
from outlay.staging.invoices import parse_invoices

TRACKED_COLUMNS = (
    "id_proveedor",
    "monto_usd",
    "area_interna",
    "fecha_parsed",
    "articulos",
)


def invoice_audit_trail(invoices: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the initial staged `invoices` plus a version per `feed` event, in emission order.

    Each version is valid until the next and is marked LOADED, CREATED, CORRECTED or CANCELLED.
    Corrections list their `changed_fields`. Only invoices that appear in the feed are sorted.
    """
    is_cancelled = f"operacion = '{CANCELLED}'"
    events_df = materialize(
        parse_invoices(counting_events(feed).distinct()).selectExpr(
            "id_factura",
            "emitido_ts AS valid_from",
            "id_evento",
            f"{is_cancelled} AS cancelled",
            *(
                f"IF({is_cancelled}, NULL, {name}) AS {name}"
                for name in TRACKED_COLUMNS
            ),
        )
    )
    initial_df = invoices.select("id_factura", *TRACKED_COLUMNS)
    feed_keys_df = events_df.select("id_factura").distinct()
    candidates_df, unmatched_df = sift_by_keys(
        initial_df, events_df.select("id_factura")
    )
    history_df = events_df.unionByName(
        candidates_df.join(feed_keys_df, "id_factura", "left_semi"),
        allowMissingColumns=True,
    )
    versions_df = with_adjacent_rows(
        history_df, ["id_factura"], ["valid_from", "id_evento"]
    ).unionByName(
        candidates_df.join(feed_keys_df, "id_factura", "left_anti").union(unmatched_df),
        allowMissingColumns=True,
    )
    diff_exprs = (
        f"IF({name} <=> previous.{name}, NULL, '{name}')" for name in TRACKED_COLUMNS
    )
    change_type_sql = """CASE WHEN cancelled IS NULL THEN 'LOADED' WHEN cancelled THEN 'CANCELLED'
                     WHEN previous IS NULL OR previous.cancelled THEN 'CREATED'
                     ELSE 'CORRECTED' END"""
    return versions_df.withColumn("change", expr(change_type_sql)).selectExpr(
        "id_factura",
        "coalesce(place, 1) AS version_no",
        "id_evento",
        "valid_from",
        "next.valid_from AS valid_to",
        "change",
        *TRACKED_COLUMNS,
        f"IF(change = 'CORRECTED', concat_ws(',', {', '.join(diff_exprs)}), NULL) changed_fields",
    )
