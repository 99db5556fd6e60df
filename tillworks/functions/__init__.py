"""Column expressions for prices, dates, colours, CSV fields and personal identifiers."""
