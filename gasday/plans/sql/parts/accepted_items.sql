-- The items of the accepted responses.
SELECT *, received_at AS created_dt FROM {items}
QUALIFY bool_and(status = 'valid') OVER (PARTITION BY response_id)
