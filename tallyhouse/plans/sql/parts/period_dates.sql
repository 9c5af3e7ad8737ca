SELECT unnest(generate_series(DATE '2016-09-04', DATE '2018-10-17', INTERVAL 1 DAY))::DATE AS date
