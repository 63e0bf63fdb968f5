SELECT *, true AS reloaded FROM {fresh_mart} WHERE strftime(gas_day, '%Y-%m') = '2025-01'
UNION ALL
SELECT *, false FROM {stored_mart} WHERE strftime(gas_day, '%Y-%m') <> '2025-01'
