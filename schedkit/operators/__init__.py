"""DataFrame operators: HTML links and tables, span expansion, carry-forward, spread."""
