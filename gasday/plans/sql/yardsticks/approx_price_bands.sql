-- All prices of each area and month, in order.
SELECT area, month, list_sort(list(price::DOUBLE)) AS prices
FROM {daily} LEFT JOIN markets USING (market_id)
WHERE price IS NOT NULL GROUP BY ALL
