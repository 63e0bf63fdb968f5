SELECT * FROM {fresh_mart}
