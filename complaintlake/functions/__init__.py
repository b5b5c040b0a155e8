"""Column-expression helpers shared by the operators (pure JVM expressions, no UDFs)."""
