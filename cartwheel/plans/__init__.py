"""Query plans: lazy DataFrame builders over orders, catalog and landed files."""
