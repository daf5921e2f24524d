-- uses: drop_files
WITH resolved AS (
    SELECT
        *,
        list_filter(['date', 'Date', 'as_of', 'timestamp'], lambda name: name IN header)[1]
            AS date_column,
        list_filter(['symbol', 'ticker', 'SYM', 'Symbol', 'Ticker'], lambda name: name IN header)[1]
            AS symbol_column,
        list_filter(
            ['pred_log_ret', 'pred', 'pred_ret', 'predicted', 'y_hat', 'y_pred', 'prediction'],
            lambda name: name IN header
        )[1] AS value_column
    FROM drop_files
),
misdated AS (
    SELECT path
    FROM resolved
    JOIN drop_cells USING (path)
    WHERE line > 1 AND place = list_position(header, date_column) AND text <> '' AND as_date IS NULL
)
SELECT
    path,
    universe,
    date_column,
    symbol_column,
    value_column,
    n_records,
    CASE
        WHEN date_column IS NULL THEN 'no_date_column'
        WHEN symbol_column IS NULL THEN 'no_symbol_column'
        WHEN path IN (SELECT path FROM misdated) THEN 'bad_date'
        WHEN value_column IS NULL THEN 'no_value_column'
        ELSE 'ok'
    END AS status
FROM resolved
