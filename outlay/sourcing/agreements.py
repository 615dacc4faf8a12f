"""Match purchases and quotes to framework agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit, struct, trunc, when

from outlay import policy
from outlay.functions.dates import parse_dmy_date, date_to_period
from outlay.functions.numbers import TOTAL, parse_locale_number, ratio, sum_of_totals
from outlay.functions.text import trim_text
from outlay.marts.fact import join_supplier_attributes
from outlay.operators.intervals import merge_intervals, with_best_in_force
from outlay.sources.scratch import materialize
from outlay.sourcing.items import IS_BILLED


def get_valid_agreements(raw_agreements: DataFrame) -> DataFrame:
    """Return agreements with a valid date range, `valid_from` to `valid_to` inclusive.

    A missing end date means open-ended. Agreements with a missing start date, an unparseable date
    or an end before the start are dropped.
    """
    open_ended = when(
        expr("coalesce(vigencia_hasta, '') = ''"), expr("DATE '9999-12-31'")
    )
    return (
        trim_text(raw_agreements)
        .select(
            "id_acuerdo",
            expr("nullif(id_proveedor, '') AS id_proveedor"),
            parse_dmy_date("vigencia_desde").alias("valid_from"),
            open_ended.otherwise(parse_dmy_date("vigencia_hasta")).alias("valid_to"),
            "precios",
        )
        .filter("valid_from <= valid_to")
    )


def agreement_periods(raw_agreements: DataFrame) -> DataFrame:
    """Merge each supplier's agreement date ranges into an array of non-overlapping `periods`."""
    agreements = get_valid_agreements(raw_agreements).filter("id_proveedor IS NOT NULL")
    return (
        merge_intervals(agreements, ["id_proveedor"])
        .groupBy("id_proveedor")
        .agg(expr("sort_array(collect_list(struct(valid_from, valid_to))) AS periods"))
    )


def purchase_type_tagging(invoices: DataFrame, agreements: DataFrame) -> DataFrame:
    """Tag each staged invoice as under an agreement with its supplier or as a spot purchase.

    If several agreements are active, use the latest start date, breaking ties by the greatest id.
    """
    purchases = invoices.selectExpr(
        "id_factura", "id_proveedor", "fecha_parsed AS fecha", "monto_usd"
    )
    intervals = agreements.withColumn("agreement", struct("valid_from", "id_acuerdo"))
    tagged = with_best_in_force(
        purchases, "fecha", intervals, ["id_proveedor"], "agreement", F.max
    )
    return tagged.selectExpr(
        *purchases.columns,
        f"IF(agreement IS NULL, '{policy.SPOT}', '{policy.UNDER_AGREEMENT}') AS tipo_compra",
        "agreement.id_acuerdo",
    )


def compute_agreement_coverage(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute agreement coverage of the tagged `purchases` per category and quarter."""
    is_covered = f"tipo_compra = '{policy.UNDER_AGREEMENT}'"
    agreement_usd = expr(f"cast(sum(IF({is_covered}, monto_usd, 0)) AS {TOTAL})")
    return (
        join_supplier_attributes(
            purchases.filter("fecha IS NOT NULL AND monto_usd > 0"),
            suppliers,
            "category",
        )
        .groupBy("category", trunc("fecha", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("invoice_count"),
            F.sum("monto_usd").alias("total_usd"),
            expr(f"count_if({is_covered}) AS agreement_invoices"),
            agreement_usd.alias("agreement_usd"),
            ratio(agreement_usd, F.sum("monto_usd")).alias("coverage"),
            expr(
                f"count(DISTINCT IF({is_covered}, NULL, id_proveedor)) AS spot_suppliers"
            ),
        )
    )


def extract_agreed_prices(agreements: DataFrame) -> DataFrame:
    """Explode valid agreements into one row per listed item with a positive `price_usd`."""
    listed_prices = agreements.select(
        "id_proveedor", "valid_from", "valid_to", inline("precios")
    )
    return (
        trim_text(listed_prices, untouched=["id_proveedor"])
        .withColumn("price_usd", parse_locale_number("precio_usd"))
        .filter("sku != '' AND price_usd > 0")
        .drop("precio_usd")
    )


def agreement_leakage(items: DataFrame, agreements: DataFrame) -> DataFrame:
    """Break down spend on billed `items` by agreement status, per area and month.

    A line is covered if its supplier had the item under agreement on the invoice date, leaked if
    only other suppliers did, and unlisted otherwise. Ties for the top leaked item go to the
    smallest SKU.
    """
    line_items = materialize(
        items.filter(IS_BILLED).select(
            "area_interna", "fecha", "id_proveedor", "sku", "item_usd"
        )
    )
    offers = materialize(extract_agreed_prices(agreements).drop("price_usd"))
    for flag, join_keys in (("own", ["sku", "id_proveedor"]), ("listed", ["sku"])):
        # Merge a popular item's many offers into a few intervals, so each line is looked up once.
        intervals = merge_intervals(offers, join_keys).withColumn(flag, lit(True))
        line_items = with_best_in_force(
            line_items, "fecha", intervals, join_keys, flag, F.max
        )
    status_rules = {
        "covered": "own",
        "leaked": "listed AND own IS NULL",
        "unlisted": "listed IS NULL",
    }
    return (
        line_items.groupBy(
            "area_interna", date_to_period("fecha").alias("periodo"), "sku"
        )
        .agg(
            count("*").alias("lines"),
            expr(f"count_if({status_rules['leaked']}) AS leaks"),
            *(
                expr(f"sum(IF({rule}, item_usd, 0)) AS {status}")
                for status, rule in status_rules.items()
            ),
        )
        .groupBy("area_interna", "periodo")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("leaks").alias("leaked_lines"),
            *(sum_of_totals(status).alias(f"{status}_usd") for status in status_rules),
            expr(
                "min(IF(leaks > 0, struct(-leaked, sku), NULL)).sku AS top_leaked_sku"
            ),
        )
    )


def typed_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Trim and parse quotes, setting `valid_on` only for those with a SKU and a positive price."""
    has_sku_and_price = expr("sku != '' AND precio_usd > 0")
    return (
        trim_text(raw_quotes)
        .withColumn("precio_usd", parse_locale_number("precio_usd"))
        .withColumn("valid_on", when(has_sku_and_price, parse_dmy_date("fecha")))
    )


def quote_prevalidation(raw_quotes: DataFrame, agreements: DataFrame) -> DataFrame:
    """Compare each quote with the lowest agreed prices on its date, for its supplier and overall.

    The verdict is INVALID without a date, an item or a positive price; WITHIN or ABOVE relative to
    the supplier's agreed price; OFF_AGREEMENT if only other suppliers have an agreed price; and
    NO_AGREEMENT otherwise.
    """
    quotes = typed_quotes(raw_quotes)
    # Explode quotes and offers over two join keys: their supplier id, and '' for any supplier. No
    # agreement has an empty supplier id, so it is safe to use as a sentinel.
    market_key_expr = "explode(array(nullif(id_proveedor, ''), '')) AS market"
    quotes_with_prices = with_best_in_force(
        quotes.selectExpr(
            "id_cotizacion", "precio_usd", "valid_on", "sku", market_key_expr
        ),
        "valid_on",
        extract_agreed_prices(agreements).selectExpr("*", market_key_expr),
        ["sku", "market"],
        "price_usd",
        F.min,
    )
    return (
        quotes_with_prices.groupBy("id_cotizacion", "precio_usd", "valid_on")
        .agg(
            expr("min(IF(market != '', price_usd, NULL)) AS agreed_usd"),
            F.min("price_usd").alias("best_usd"),
        )
        .selectExpr(
            "* EXCEPT (valid_on)",
            """CASE WHEN valid_on IS NULL THEN 'INVALID'
                    WHEN precio_usd <= agreed_usd THEN 'WITHIN'
                    WHEN precio_usd > agreed_usd THEN 'ABOVE'
                    WHEN best_usd IS NOT NULL THEN 'OFF_AGREEMENT'
                    ELSE 'NO_AGREEMENT' END AS verdict""",
        )
    )
