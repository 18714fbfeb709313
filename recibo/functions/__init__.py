"""Column helpers: text folding, receipt cell parsers, hash ids and access keys."""
