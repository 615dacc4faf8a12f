-- One row per month of the price index.
SELECT periodo_ipc AS periodo,
       date_trunc('month', fecha_ipc)::DATE AS month_date,
       year(month_date)::INT AS year,
       month(month_date)::INT AS month_num,
       monthname(month_date) AS month_name,
       strftime(month_date, '%Y-%m') AS year_month_label,
       quarter(month_date)::INT AS quarter_num,
       'Q' || quarter_num || ' ' || year(month_date) AS quarter_label,
       ipc, ipc_fecha_max, coeficiente AS deflation_coeff,
       (SELECT max(tipo_cambio) FROM stage_fx fx WHERE fx.periodo = periodo_ipc) AS tc_periodo
FROM stage_cpi
WHERE periodo_ipc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY periodo_ipc
    ORDER BY ipc_fecha_max DESC NULLS LAST, ipc DESC NULLS LAST, fecha_ipc DESC NULLS LAST) = 1
