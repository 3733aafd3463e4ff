"""Column expressions: time arithmetic, text normalisation, frame headers, Avro and JSON."""
