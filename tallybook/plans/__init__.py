"""Report plans: each builds one report shape from a ledger and a ReportSpec."""
