"""Column expressions for parsing raw text into typed values."""
