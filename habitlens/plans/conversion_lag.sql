WITH l AS (SELECT date_trunc('month', u.created_at::DATE)::DATE AS month,
    (SELECT min(started_at) FROM subscription_periods p WHERE p.user_id = u.id AND status <> 'free')::DATE - u.created_at::DATE AS lag FROM users u),
s AS (SELECT month, count(*) AS users, count(lag) AS payers, list_sort(list(lag) FILTER (lag IS NOT NULL)) AS lags FROM l GROUP BY month)
SELECT month, users, payers, lags[(payers + 1) // 2]::INT AS median_days, lags[(9 * payers + 9) // 10]::INT AS p90_days FROM s
