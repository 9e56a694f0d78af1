"""DataFrame -> DataFrame steps: staging, star schema, ledger, reports and checks."""
