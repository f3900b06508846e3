"""Column expressions: calendar periods and filters, money, stock bands, payment links."""
