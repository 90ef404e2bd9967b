"""Column expressions for money, labels, order predicates, seeded random values and text."""
