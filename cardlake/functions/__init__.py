"""Column expressions: typing of landed text, exact money arithmetic, labels."""
