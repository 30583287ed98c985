"""Column expressions for strings, timestamps, money and business rules. All are evaluated in the JVM."""
