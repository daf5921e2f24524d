SELECT
    download_id,
    requested,
    bar_time::DATE AS date,
    cell.ticker,
    coalesce(cell.ticker, requested[1]) AS symbol,
    if(isfinite(cell.open), cell.open, NULL) AS open,
    if(isfinite(cell.high), cell.high, NULL) AS high,
    if(isfinite(cell.low), cell.low, NULL) AS low,
    if(isfinite(cell.close), cell.close, NULL) AS close,
    cell.volume
FROM (SELECT download_id, requested, bar_time, unnest(cells) AS cell FROM price_panels)
WHERE cell IS NOT NULL
