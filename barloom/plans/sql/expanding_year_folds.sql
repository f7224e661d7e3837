-- uses: load_currency_panel
WITH folds AS (
    SELECT *, make_date(2010 + fold_no, 1, 1) AS cutoff
    FROM (SELECT *, unnest(range(10))::INT AS fold_no FROM load_currency_panel WHERE price_date < DATE '2022-01-01')
)
SELECT series_id, currency, fold_no, cutoff,
       count(*) FILTER (price_date < cutoff) AS n_train, count(*) FILTER (price_date >= cutoff) AS n_valid,
       max(price_date) FILTER (price_date < cutoff) AS train_end,
       min(price_date) FILTER (price_date >= cutoff) AS valid_start,
       max(price_date) FILTER (price_date >= cutoff) AS valid_end
FROM folds
GROUP BY ALL
