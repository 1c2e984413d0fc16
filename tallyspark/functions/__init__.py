"""Column expressions: text, dates, money, formatting and distribution tails."""
