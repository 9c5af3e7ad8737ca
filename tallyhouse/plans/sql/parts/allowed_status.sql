coalesce($1 IN ('delivered', 'shipped', 'processing', 'unavailable', 'canceled', 'approved',
                'invoiced', 'created'), false)
