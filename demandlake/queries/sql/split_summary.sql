SELECT
    area_id,
    count(*) FILTER (NOT usable) AS warmup_rows,
    count(*) FILTER (usable AND split = 'train') AS train_rows,
    count(*) FILTER (usable AND split = 'validation') AS validation_rows,
    count(*) FILTER (usable AND split = 'test') AS test_rows,
    max(written) FILTER (usable AND split = 'train') AS train_end,
    max(written) FILTER (usable AND split = 'validation') AS validation_end,
    max(written) FILTER (usable AND split = 'test') AS test_end,
    train_rows > 0 AND validation_rows > 0 AND test_rows > 0 AS enough_history
FROM (SELECT *, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS written FROM ${split_hours})
GROUP BY area_id
