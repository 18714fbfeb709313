"""DataFrame-in, DataFrame-out steps: cleaning, extraction, the trusted model,
merge rules, quality checks, reports and product analytics."""
