WITH asked AS (
    SELECT 'history' AS role, id, date, store_nbr FROM daily_sales
    UNION ALL
    SELECT 'future', id, date, store_nbr FROM future_days
),
prices AS (
    SELECT DISTINCT * FROM oil_prices WHERE NOT isnan(dcoilwtico)
),
counts AS (
    SELECT DISTINCT * FROM store_transactions WHERE transactions IS NOT NULL
)
SELECT role, id, asked.date, prices.date AS oil_date, dcoilwtico,
       counts.date AS transactions_date, transactions
FROM asked
ASOF LEFT JOIN prices ON asked.date > prices.date
ASOF LEFT JOIN counts ON asked.store_nbr = counts.store_nbr AND asked.date > counts.date
