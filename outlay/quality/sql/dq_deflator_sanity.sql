-- A verdict on each index row's deflator.
SELECT periodo_ipc, ipc, ipc_fecha_max, coeficiente,
       if(coeficiente < 1, 'FAIL', if(coeficiente > 2.5, 'WARN', 'OK')) AS status
FROM stage_cpi
