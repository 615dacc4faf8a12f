-- Each month's deflator and the worth of its USD 10,000 in February 2026.
WITH based AS (
    SELECT *, (SELECT max(tipo_cambio) FROM stage_fx WHERE periodo = 202602) AS tc_base
    FROM dim_time
    WHERE periodo IN (SELECT periodo FROM stage_fx) AND 202602 IN (SELECT periodo FROM stage_fx)
)
SELECT periodo AS periodo_ipc, ipc, ipc_fecha_max,
       round(deflation_coeff, 6)::DECIMAL(28,6) AS deflation_coeff, tc_periodo, tc_base,
       round(1e4 * tc_periodo * based.deflation_coeff / nullif(tc_base, 0), 2)
           AS ejemplo_10k_usd_homogeneo
FROM based
