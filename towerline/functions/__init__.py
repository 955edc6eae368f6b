"""Column expressions for parsing, naming rules and KPI formulas, all evaluated in the JVM."""
