"""Column -> Column helpers: names, nested lists, language detection, display formatting."""
