$1 IS NULL OR $1 IN (SELECT state_code FROM state_figures)
