"""DuckDB reference queries for the exactly reproducible jobs in :mod:`tallyfit.plans.over_time`."""

from tallyfit.plans.inputs_sql import SPLIT_CTES, fitted, rmse

_DATED_CTES = f"""{SPLIT_CTES},
dated AS (
    SELECT *, try_strptime(event_date, '%d/%m/%Y')::DATE AS day FROM split
    WHERE regexp_full_match(event_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND year(day) > 0
)"""

YEARLY_BACKTEST_SQL = f"""
WITH {SPLIT_CTES},
pasts AS (
    SELECT * REPLACE (year = tested AS is_test)
    FROM split JOIN (SELECT DISTINCT year AS tested FROM split) ON year <= tested
),
{fitted("fit", "pasts", per="tested")}
SELECT tested AS year,
    count(*) FILTER (WHERE NOT is_test) AS n_train, count(*) FILTER (WHERE is_test) AS n_test,
    min(fit.mu) AS mu, {rmse("fit.mu")} AS baseline_rmse, {rmse("pred")} AS rmse
FROM fit GROUP BY tested HAVING n_train > 0"""

MONTHLY_SERIES_SQL = f"""
WITH {_DATED_CTES},
monthly AS (SELECT country, date_trunc('month', day)::DATE AS month_start, fatalities FROM dated),
months AS (
    SELECT country,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM monthly GROUP BY country
)
SELECT country, month_start, count(fatalities) AS n, coalesce(sum(fatalities), 0)::BIGINT AS deaths,
    sum(deaths) OVER last_year / nullif(sum(n) OVER last_year, 0) AS trailing_rate
FROM months LEFT JOIN monthly USING (country, month_start)
GROUP BY country, month_start
WINDOW last_year AS (PARTITION BY country ORDER BY month_start ROWS 11 PRECEDING)"""

RECENT_LOCATION_HISTORY_SQL = f"""
WITH {_DATED_CTES}
SELECT event.row_id,
    count(earlier.row_id) FILTER (WHERE event.day - earlier.day <= 365) AS n_recent,
    avg(earlier.fatalities) FILTER (WHERE event.day - earlier.day <= 365) AS recent_mean,
    min(event.day - earlier.day)::INT AS days_since_last
FROM dated AS event
LEFT JOIN dated AS earlier
    ON earlier.country = event.country AND earlier.location = event.location
        AND earlier.day < event.day
GROUP BY event.row_id"""
