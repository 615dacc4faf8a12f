-- Each month's active suppliers, agreements, approvals and critical alerts against their targets.
WITH months AS (
    SELECT periodo, max(last_day(fecha_parsed)) AS month_end,
           count(DISTINCT id_proveedor) FILTER (fk_valido) AS active
    FROM stage_invoices
    WHERE monto_positivo AND fecha_ok
    GROUP BY periodo
), figures AS (
    SELECT periodo, active AS active_suppliers,
           (SELECT active FROM months e WHERE e.periodo = m.periodo - 100) AS suppliers_year_before,
           (SELECT count(*) FROM agreement_terms t
            WHERE month_end BETWEEN t.first_day AND t.last_day) AS agreements_in_force,
           (SELECT count(*) FROM preauthorization_compliance
            WHERE last_day(fecha) = month_end) AS large_purchases,
           (SELECT count(*) FROM preauthorization_compliance
            WHERE last_day(fecha) = month_end AND verdict = 'OK') AS preauthorized,
           (SELECT count(*) FROM split_purchase_alerts
            WHERE last_day(anchor_date) = month_end AND severity = 'CRÍTICO') AS critical_alerts
    FROM months m
)
SELECT periodo, active_suppliers, suppliers_year_before,
       10 * active_suppliers <= 7 * suppliers_year_before AS supplier_target_met,
       agreements_in_force, large_purchases, preauthorized,
       large_purchases = preauthorized AS preauthorization_target_met,
       critical_alerts, critical_alerts = 0 AS alert_target_met
FROM figures
