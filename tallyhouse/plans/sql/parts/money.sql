coalesce(try_cast($1::VARCHAR AS DECIMAL(18, 2)), 0)
