"""Column builders: pure ``Column -> Column`` expressions evaluated in the JVM."""
