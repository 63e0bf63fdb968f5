SELECT * FROM {unfetched}
