"""Column expressions for text, URLs, number and date parsing, and rating arithmetic."""
