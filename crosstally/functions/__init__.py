"""Column expressions for text cleaning, naming rules, lenient parsing and comparison methods."""
