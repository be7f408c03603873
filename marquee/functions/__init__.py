"""Column expressions: typing dump text, shaping JSON records and storage labels."""
