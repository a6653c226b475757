"""Column-expression helpers: clock decoding, bin arithmetic, lifecycle rules, naming."""
