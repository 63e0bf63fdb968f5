SELECT * EXCLUDE (price, month) FROM {daily}
