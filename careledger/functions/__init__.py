"""Column expressions: cleansing, parsing, exact rounding, labels and scoring."""
