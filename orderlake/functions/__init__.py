"""Column expressions for text, dates, money and seeded random values. All of them run inside the JVM."""
