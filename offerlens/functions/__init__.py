"""Column expressions: text cleaning and the price, speed and period formats."""
