-- Each feed with the keys of its day and of its measures.
SELECT * FROM (VALUES ('prices', 'date', ['grfEur', 'grfTl', 'grfUsd', 'grfUsdMmBtu']),
                      ('volumes', 'gasDay', ['tradeVolume'])) feeds(feed, day_key, measure_keys)
