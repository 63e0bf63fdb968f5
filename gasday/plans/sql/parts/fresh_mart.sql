-- The mart of first loads.
WITH chosen AS {first_loads} SELECT * FROM {mart_of_chosen}
