"""Query plans over the loyalty tables; each public function returns a lazy DataFrame.

- `exports`: raw activity exports (totals, tiers, audits, line validation)
- `archive`: archived customer-totals lines (the tier-report job's reading)
- `feed`: the typed activity feed, latest version of each record
- `members`: reports joined to the member master
- `reconcile`: exports against the feed
- `stand_in`: the flagship summary over a ledger derived from orders
- `jobs`: jobs that read folders and write text, typed tables and quarantines
- `merges`: replay-safe keyed merges (feed snapshot, export-file totals)
- `analytics`: percentiles, heavy customers, k-means, churn model, forecast
"""
