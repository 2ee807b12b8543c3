SELECT user_id, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS fecha, kind AS tipo, COALESCE(category, '') AS categoria,
  COALESCE(account, '') AS cuenta, CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS monto, COALESCE(description, '') AS descripcion,
  COALESCE(member, '') AS miembro, COALESCE(destination, '') AS destino,
  CASE WHEN recurring THEN 'True' ELSE 'False' END AS recurrente, COALESCE(frequency, '') AS frecuencia
FROM transactions WHERE ts IS NOT NULL
