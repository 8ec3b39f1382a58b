"""Transformations over the receivables tables, one module per business area."""
