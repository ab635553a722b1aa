"""Column expressions for text, time, JSON payloads and HTML pages."""
