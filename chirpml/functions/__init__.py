"""Column expressions: text cleaning, message encoding and vector access."""
