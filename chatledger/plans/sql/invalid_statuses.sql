-- Status rows whose status is non-NULL and not one of the five known values.
SELECT * FROM raw_statuses
WHERE status IS NOT NULL AND status NOT IN ('sent', 'delivered', 'read', 'failed', 'deleted')
