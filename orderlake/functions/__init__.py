"""Column functions used across the operators, and the Avro codec."""
