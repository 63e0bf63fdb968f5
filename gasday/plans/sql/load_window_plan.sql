SELECT * FROM {windows}
