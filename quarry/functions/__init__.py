"""Column-level building blocks: log-line parsing, loan-text conversion, text keys."""
